SELECT theme, mention_time_date, count(*) AS n_mentions, avg(mention_doc_tone) AS avg_tone
FROM (WITH mentions AS $typed_mentions, gkg AS $typed_gkg FROM $theme_rows)
WHERE theme IN (SELECT theme FROM $top_themes)
    AND mention_source_name IN (SELECT mention_source_name FROM $top_sources)
GROUP BY ALL
