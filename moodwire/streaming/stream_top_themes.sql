WITH gkg AS $typed_gkg
SELECT
    gkg_date,
    row_number() OVER (PARTITION BY gkg_date ORDER BY count(*) DESC, theme)::INTEGER AS theme_rank,
    theme,
    count(*) AS n_occurrences
FROM $theme_occurrences
WHERE gkg_date IS NOT NULL
GROUP BY gkg_date, theme
QUALIFY theme_rank <= 20
