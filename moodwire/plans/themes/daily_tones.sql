SELECT theme, mention_time_date, count(*) AS n_toned, avg(mention_doc_tone) AS avg_tone
FROM $theme_rows
WHERE mention_time_date IS NOT NULL AND mention_doc_tone IS NOT NULL
GROUP BY ALL
