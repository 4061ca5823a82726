SELECT *
FROM $theme_rows
WHERE theme IN (SELECT theme FROM $top_themes)
    AND mention_source_name IN (SELECT mention_source_name FROM $top_sources)
