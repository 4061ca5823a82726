WITH monthly AS (
    SELECT
        actor1_name,
        actor2_name,
        date_trunc('month', mention_time_date)::DATE AS month_start,
        count(DISTINCT global_event_id) AS n_events,
        count(*) AS n_mentions,
        avg(mention_doc_tone) AS avg_tone
    FROM (SELECT DISTINCT global_event_id, actor1_name, actor2_name FROM news_events)
    JOIN mentions USING (global_event_id)
    WHERE actor1_name <> ''
        AND actor2_name <> ''
        AND actor1_name <> actor2_name
        AND mention_time_date IS NOT NULL
    GROUP BY ALL
)
SELECT forth.*, back.avg_tone AS reverse_tone
FROM monthly forth
LEFT JOIN monthly back ON back.actor1_name = forth.actor2_name
    AND back.actor2_name = forth.actor1_name
    AND back.month_start = forth.month_start
