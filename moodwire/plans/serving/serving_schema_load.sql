SELECT
    table_name,
    theme,
    mention_time_date::TIMESTAMP AS mention_time,
    mention_source_name,
    try_cast(served.n_mentions AS INTEGER) AS n_mentions,
    try_cast(round(served.avg_tone) AS DECIMAL(3, 0)) AS avg_tone,
    CASE
        WHEN length(theme) > 45 THEN 'theme_too_long'
        WHEN length(mention_source_name) > 45 THEN 'source_too_long'
        WHEN served.n_mentions > 2147483647 OR abs(served.avg_tone) >= 999.5 THEN 'out_of_range'
        ELSE 'loaded'
    END AS status
FROM (
    SELECT 'agg1' AS table_name, * FROM $theme_daily_tone
    UNION ALL BY NAME
    SELECT 'agg2' AS table_name, * FROM $theme_source_daily_tone
) served
