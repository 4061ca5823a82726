SELECT *
FROM $events_with_tone
ORDER BY
    num_mentions DESC NULLS LAST, global_event_id,
    sql_date NULLS FIRST, actor1_name NULLS FIRST, actor2_name NULLS FIRST,
    event_root_code NULLS FIRST, goldstein_scale NULLS FIRST, avg_tone NULLS FIRST,
    action_geo_full_name NULLS FIRST, action_geo_lat NULLS FIRST, action_geo_long NULLS FIRST
LIMIT 1000
