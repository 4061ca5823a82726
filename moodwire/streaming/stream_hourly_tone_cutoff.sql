SELECT
    hour_start,
    count(*) FILTER (delivery_time < cutoff) AS n_on_time,
    count(*) FILTER (delivery_time >= cutoff) AS n_late,
    avg(mention_doc_tone) FILTER (delivery_time < cutoff) AS avg_tone,
    avg(mention_doc_tone) AS avg_tone_with_late
FROM (
    SELECT *, date_trunc('hour', mention_time) AS hour_start, hour_start + INTERVAL 2 HOUR AS cutoff
    FROM $mention_records
    WHERE mention_time IS NOT NULL AND delivery_time IS NOT NULL
)
GROUP BY ALL
