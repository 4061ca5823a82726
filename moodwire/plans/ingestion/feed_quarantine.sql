FROM (
    SELECT 'mentions' AS feed, file_name, raw_line, CASE
        WHEN len(texts) <> 16 THEN 'field_count'
        WHEN global_event_id IS NULL THEN 'event_id'
        WHEN mention_time IS NULL THEN 'date'
        WHEN mention_identifier = '' THEN 'identifier'
        WHEN texts[14] <> '' AND mention_doc_tone IS NULL THEN 'number'
    END AS reason
    FROM $mention_records
    UNION ALL
    SELECT 'events', file_name, raw_line, CASE
        WHEN len(texts) <> 61 THEN 'field_count'
        WHEN global_event_id IS NULL THEN 'event_id'
        WHEN sql_date IS NULL THEN 'date'
        WHEN texts[31] <> '' AND goldstein_scale IS NULL
            OR texts[32] <> '' AND num_mentions IS NULL
            OR texts[57] <> '' AND action_geo_lat IS NULL
            OR texts[58] <> '' AND action_geo_long IS NULL THEN 'number'
        WHEN abs(action_geo_lat) > 90 OR abs(action_geo_long) > 180 THEN 'coordinates'
    END
    FROM $event_records
    UNION ALL
    SELECT 'gkg', file_name, raw_line, CASE
        WHEN len(texts) <> 27 THEN 'field_count'
        WHEN gkg_date IS NULL THEN 'date'
        WHEN document_identifier = '' THEN 'identifier'
    END
    FROM $gkg_records
)
WHERE reason IS NOT NULL
