SELECT theme, mention_time_date, count(*) AS n_mentions, avg(mention_doc_tone) AS avg_tone
FROM $legacy_mention_theme
WHERE theme IN (SELECT theme FROM $legacy_top_themes)
    AND mention_source_name IN (SELECT mention_source_name FROM $top_sources)
GROUP BY ALL
