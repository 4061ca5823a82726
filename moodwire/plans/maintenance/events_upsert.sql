WITH candidates AS (
    FROM news_events UNION ALL BY NAME FROM $event_records WHERE len(texts) >= 61
)
SELECT
    global_event_id, sql_date, actor1_name, actor2_name, event_root_code, goldstein_scale,
    num_mentions, avg_tone, action_geo_full_name, action_geo_lat, action_geo_long,
    CASE count(file_name) OVER same_event
        WHEN 0 THEN 'kept'
        WHEN count(*) OVER same_event THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM candidates
WHERE global_event_id IS NOT NULL
WINDOW same_event AS (PARTITION BY global_event_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY global_event_id
    ORDER BY
        file_name DESC NULLS LAST, num_mentions DESC NULLS LAST,
        sql_date NULLS FIRST, actor1_name NULLS FIRST, actor2_name NULLS FIRST,
        event_root_code NULLS FIRST, goldstein_scale NULLS FIRST, avg_tone NULLS FIRST,
        action_geo_full_name NULLS FIRST, action_geo_lat NULLS FIRST, action_geo_long NULLS FIRST
)
