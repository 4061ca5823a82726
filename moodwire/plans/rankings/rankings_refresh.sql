WITH occurrences AS (
    SELECT 'theme' AS list_name, 200 AS places, theme AS entry, true AS is_old
    FROM $theme_occurrences
    UNION ALL
    SELECT 'theme', 200, theme, false FROM (WITH gkg AS $typed_gkg FROM $theme_occurrences)
    UNION ALL
    SELECT 'source', 100, mention_source_name, true FROM mentions
    UNION ALL
    SELECT 'source', 100, mention_source_name, false FROM $typed_mentions
),
counts AS (
    SELECT list_name, places, entry, count(*) FILTER (is_old) AS old_count, count(*) AS new_count
    FROM occurrences
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY list_name ORDER BY -old_count, entry NULLS FIRST) AS was,
        row_number() OVER (PARTITION BY list_name ORDER BY -new_count, entry NULLS FIRST) AS now
    FROM counts
)
SELECT
    list_name,
    entry,
    CASE WHEN was <= places AND old_count > 0 THEN was::INTEGER END AS old_rank,
    CASE WHEN now <= places THEN now::INTEGER END AS new_rank,
    old_count,
    new_count
FROM ranked
WHERE old_rank IS NOT NULL OR new_rank IS NOT NULL
