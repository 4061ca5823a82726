WITH placed AS (
    SELECT DISTINCT
        global_event_id,
        cell_size,
        floor(lat / cell_size)::INTEGER AS cell_y,
        floor(long / cell_size)::INTEGER AS cell_x
    FROM (SELECT *, unnest([8, 2, 0.5]::DOUBLE[]) AS cell_size FROM $located_events)
)
SELECT
    cell_size,
    cell_y,
    cell_x,
    count(DISTINCT placed.global_event_id) AS n_events,
    count(mentions.global_event_id) AS n_mentions,
    avg(mention_doc_tone) AS avg_tone
FROM placed
LEFT JOIN mentions ON placed.global_event_id = mentions.global_event_id
GROUP BY ALL
