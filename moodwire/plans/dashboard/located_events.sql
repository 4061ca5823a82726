SELECT global_event_id, sql_date, action_geo_lat::DOUBLE AS lat, action_geo_long::DOUBLE AS long
FROM news_events
WHERE global_event_id IS NOT NULL AND abs(action_geo_lat) <= 90 AND abs(action_geo_long) <= 180
