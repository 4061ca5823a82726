SELECT 'mentions' AS feed, file_name, raw_line FROM mention_lines
UNION ALL SELECT 'events', file_name, raw_line FROM event_lines
UNION ALL SELECT 'gkg', file_name, raw_line FROM gkg_lines
