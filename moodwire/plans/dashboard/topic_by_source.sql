SELECT
    theme,
    mention_source_name,
    count(*) AS n_mentions,
    avg(mention_doc_tone) AS avg_tone,
    any_value(overall) AS theme_avg_tone,
    rank() OVER (PARTITION BY theme ORDER BY count(*) DESC)::INTEGER AS volume_rank
FROM (SELECT *, avg(mention_doc_tone) OVER (PARTITION BY theme) AS overall FROM $listed_theme_rows)
GROUP BY theme, mention_source_name
