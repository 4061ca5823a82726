WITH versioned AS (
    SELECT mention, mention_time_date, mention_doc_tone, themes
    FROM (SELECT *, row_number() OVER () AS mention FROM mentions)
    JOIN gkg ON document_identifier = mention_identifier AND gkg_date <= mention_time_date
    WHERE themes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mention ORDER BY gkg_date DESC, themes DESC) = 1
),
themed AS (
    SELECT DISTINCT * EXCLUDE (themes), trim(unnest(string_split(themes, ';')), ' ') AS theme
    FROM versioned
)
SELECT theme, mention_time_date, count(*) AS n_mentions, avg(mention_doc_tone) AS avg_tone
FROM themed
WHERE theme <> ''
GROUP BY ALL
