SELECT feed, record_date, count(*) AS n_rows
FROM (
    SELECT 'mentions' AS feed, mention_time_date AS record_date FROM $ingest_mentions
    UNION ALL SELECT 'events', sql_date FROM $ingest_events
    UNION ALL SELECT 'gkg', gkg_date FROM $ingest_gkg
)
GROUP BY ALL
