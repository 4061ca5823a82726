-- Every mention, once for each occurrence of a theme in each crawl of its article.
SELECT mentions.*, date_trunc('month', mention_time_date)::DATE AS month_start, theme
FROM mentions
JOIN $theme_occurrences ON mention_identifier = document_identifier
