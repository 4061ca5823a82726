SELECT theme, mention_time_date, count(*) AS n_mentions, avg(mention_doc_tone) AS avg_tone
FROM $listed_theme_rows
GROUP BY ALL
