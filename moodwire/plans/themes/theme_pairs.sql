-- The number of articles that each two themes share.
WITH held AS MATERIALIZED $article_themes
SELECT a.theme AS theme_a, b.theme AS theme_b, count(*) AS n_both
FROM held a
JOIN held b ON a.document_identifier = b.document_identifier AND a.theme < b.theme
GROUP BY ALL
