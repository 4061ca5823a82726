SELECT
    mention_source_name,
    time_bucket(INTERVAL 15 MINUTE, mention_time) - to_minutes(earlier) AS window_start,
    count(*) AS n_mentions,
    avg(mention_doc_tone) AS avg_tone
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM $mention_records)
WHERE mention_time IS NOT NULL AND mention_source_name <> ''
GROUP BY ALL
