-- When each source first reported each event, and how many minutes after the very first report.
SELECT
    global_event_id,
    mention_source_name,
    min(mention_time) AS reported,
    epoch(reported - min(reported) OVER (PARTITION BY global_event_id)) / 60 AS lag
FROM $mention_records
WHERE global_event_id IS NOT NULL AND mention_time IS NOT NULL AND mention_source_name <> ''
GROUP BY global_event_id, mention_source_name
