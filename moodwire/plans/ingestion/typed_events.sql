SELECT
    file_name,
    global_event_id, sql_date, actor1_name, actor2_name, event_root_code, goldstein_scale,
    num_mentions, avg_tone, action_geo_full_name, action_geo_lat, action_geo_long
FROM $event_records
