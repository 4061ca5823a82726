SELECT
    file_name,
    count(*) AS n_rows,
    count(mention_doc_tone) AS n_toned,
    avg(mention_doc_tone) AS avg_tone,
    min(mention_time_date) AS first_date,
    max(mention_time_date) AS last_date
FROM $typed_mentions
GROUP BY ALL
