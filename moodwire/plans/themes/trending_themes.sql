WITH weekly AS (
    SELECT
        date_trunc('week', gkg_date)::DATE AS week_start,
        theme,
        count(DISTINCT document_identifier) AS n_articles
    FROM $theme_occurrences
    WHERE document_identifier <> ''
    GROUP BY ALL
),
compared AS (
    SELECT
        this.*,
        coalesce(prior.n_articles, 0) AS n_before,
        (this.n_articles + 10) / (n_before + 10) AS growth
    FROM weekly this
    LEFT JOIN weekly prior ON prior.theme = this.theme AND prior.week_start = this.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, theme)::INTEGER AS trend_rank,
    theme,
    n_articles,
    n_before,
    growth
FROM compared
WHERE n_articles > n_before
    AND week_start > (SELECT min(gkg_date) FROM gkg WHERE document_identifier <> '')
QUALIFY trend_rank <= 10
