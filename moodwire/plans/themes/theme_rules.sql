WITH held AS MATERIALIZED (
    SELECT
        document_identifier AS article,
        theme,
        count(*) OVER (PARTITION BY theme) AS n_theme,
        count(DISTINCT document_identifier) OVER () AS n_all
    FROM $article_themes
    QUALIFY n_theme >= 5 AND 200 * n_theme >= n_all
),
premises AS (
    SELECT *, count(*) OVER (PARTITION BY given_a, given_b) AS n_given
    FROM (
        SELECT article, theme AS given_a, NULL AS given_b FROM held
        UNION ALL
        SELECT article, a.theme, b.theme FROM held a JOIN held b USING (article)
        WHERE a.theme < b.theme
    )
    QUALIFY 200 * n_given >= (SELECT max(n_all) FROM held)
)
SELECT
    given_a,
    given_b,
    theme AS then_theme,
    count(*) AS n_articles,
    count(*) / n_given AS confidence,
    count(*) / n_given / (n_theme / n_all) AS lift
FROM premises
JOIN held USING (article)
WHERE theme <> given_a AND theme IS DISTINCT FROM given_b
GROUP BY given_a, given_b, theme, n_given, n_theme, n_all
HAVING count(*) >= 5 AND 200 * count(*) >= n_all AND 5 * count(*) >= 2 * n_given
