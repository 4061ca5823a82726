WITH timed AS (
    SELECT *, mention_time - lag(mention_time) OVER in_order AS silence
    FROM $mention_records
    WHERE global_event_id IS NOT NULL AND mention_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY global_event_id ORDER BY mention_time)
),
numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 2 HOUR) OVER so_far AS burst
    FROM timed
    WINDOW so_far AS (PARTITION BY global_event_id ORDER BY mention_time)
)
SELECT
    global_event_id,
    min(mention_time) AS first_time,
    max(mention_time) AS last_time,
    count(*) AS n_mentions,
    count(DISTINCT nullif(mention_source_name, '')) AS n_sources,
    avg(mention_doc_tone) AS avg_tone
FROM numbered
GROUP BY global_event_id, burst
