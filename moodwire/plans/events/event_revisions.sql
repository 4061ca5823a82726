WITH delivered AS (
    SELECT
        global_event_id, sql_date, actor1_name, actor2_name, event_root_code, goldstein_scale,
        num_mentions, avg_tone, action_geo_full_name, action_geo_lat, action_geo_long,
        delivery_time
    FROM $event_records
    WHERE len(texts) >= 61 AND global_event_id IS NOT NULL AND delivery_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY global_event_id, delivery_time
        ORDER BY
            num_mentions DESC NULLS LAST,
            sql_date NULLS FIRST, actor1_name NULLS FIRST, actor2_name NULLS FIRST,
            event_root_code NULLS FIRST, goldstein_scale NULLS FIRST, avg_tone NULLS FIRST,
            action_geo_full_name NULLS FIRST, action_geo_lat NULLS FIRST,
            action_geo_long NULLS FIRST
    )
),
changes AS (
    SELECT
        *,
        row(
            sql_date, actor1_name, actor2_name, event_root_code, goldstein_scale, num_mentions,
            avg_tone, action_geo_full_name, action_geo_lat, action_geo_long
        ) AS figures
    FROM delivered
    QUALIFY figures IS DISTINCT FROM
        lag(figures) OVER (PARTITION BY global_event_id ORDER BY delivery_time)
)
SELECT
    * EXCLUDE (delivery_time, figures),
    (row_number() OVER history)::INTEGER AS version,
    delivery_time AS valid_from,
    lead(delivery_time) OVER history AS valid_until
FROM changes
WINDOW history AS (PARTITION BY global_event_id ORDER BY delivery_time)
