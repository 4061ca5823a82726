SELECT
    feed,
    file_name,
    count(*) AS n_rows,
    count(*) FILTER (list_count(cells) = len(cells)) AS n_complete,
    min(day) AS first_date,
    max(day) AS last_date
FROM (
    SELECT 'mentions', file_name, mention_time_date, [UNPACK(COLUMNS(*)::TEXT)] FROM $typed_mentions
    UNION ALL SELECT 'events', file_name, sql_date, [UNPACK(COLUMNS(*)::TEXT)] FROM $typed_events
    UNION ALL SELECT 'gkg', file_name, gkg_date, [UNPACK(COLUMNS(*)::TEXT)] FROM $typed_gkg
) stored (feed, file_name, day, cells)
GROUP BY ALL
