SELECT
    month_start,
    count(*) AS n_mentions,
    count(*) FILTER (top_theme) / count(*) AS theme_share,
    count(*) FILTER (top_source) / count(*) AS source_share,
    count(*) FILTER (top_theme AND top_source) / count(*) AS served_share,
    avg(mention_doc_tone) AS avg_tone,
    avg(mention_doc_tone) FILTER (top_theme AND top_source) AS served_tone
FROM (
    SELECT
        *,
        theme IN (SELECT theme FROM $top_themes) AS top_theme,
        mention_source_name IN (SELECT mention_source_name FROM $top_sources) AS top_source
    FROM $theme_rows
)
GROUP BY ALL
