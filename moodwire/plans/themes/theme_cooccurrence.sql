WITH singles AS (SELECT theme, count(*) AS n FROM $article_themes GROUP BY ALL)
SELECT
    theme_a,
    theme_b,
    n_both,
    a.n AS n_a,
    b.n AS n_b,
    n_both * (SELECT count(DISTINCT document_identifier) FROM $article_themes) / (a.n * b.n) AS lift
FROM $theme_pairs
JOIN singles a ON a.theme = theme_a
JOIN singles b ON b.theme = theme_b
WHERE n_both >= 5
