SELECT
    global_event_id, sql_date, action_geo_full_name, action_geo_lat, action_geo_long, num_mentions,
    event_avg_tone
FROM $top_events
WHERE abs(action_geo_lat) <= 90 AND abs(action_geo_long) <= 180
