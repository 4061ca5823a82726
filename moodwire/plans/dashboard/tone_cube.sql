SELECT
    grouping(theme, mention_source_name, month_start)::INTEGER AS total_level,
    theme,
    mention_source_name,
    month_start,
    count(*) AS n_mentions,
    count(DISTINCT mention_identifier) AS n_articles,
    avg(mention_doc_tone) AS avg_tone
FROM $listed_theme_rows
GROUP BY CUBE (theme, mention_source_name, month_start)
HAVING count(*) > 0
