WITH votes AS (
    SELECT mention_identifier, mention_time_date, avg(mention_doc_tone) AS tone
    FROM mentions
    WHERE mention_time_date IS NOT NULL AND mention_doc_tone IS NOT NULL
    GROUP BY ALL
)
SELECT
    theme,
    mention_time_date,
    count(*) AS n_articles,
    avg(tone) AS avg_tone,
    stddev_samp(tone) / sqrt(count(*)) AS standard_error
FROM votes
JOIN $article_themes ON mention_identifier = document_identifier
GROUP BY ALL
