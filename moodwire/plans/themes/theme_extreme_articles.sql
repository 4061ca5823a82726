WITH articles AS (
    SELECT
        theme,
        month_start,
        mention_identifier,
        unnest(['negative', 'positive']) AS side,
        unnest([min(mention_doc_tone), max(mention_doc_tone)]) AS tone
    FROM $theme_rows
    WHERE month_start IS NOT NULL
        AND mention_doc_tone IS NOT NULL
        AND theme IN (SELECT theme FROM $top_themes)
    GROUP BY theme, month_start, mention_identifier
)
SELECT
    theme,
    month_start,
    side,
    row_number() OVER (
        PARTITION BY theme, month_start, side
        ORDER BY if(side = 'negative', tone, -tone), mention_identifier
    )::INTEGER AS side_rank,
    mention_identifier,
    tone
FROM articles
QUALIFY side_rank <= 3
