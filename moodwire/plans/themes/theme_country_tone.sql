WITH articles AS MATERIALIZED $distinct_articles,
about AS (
    SELECT DISTINCT line, tone, trim(unnest(string_split(themes, ';')), ' ') AS theme FROM articles
),
placed AS (
    SELECT DISTINCT line, split_part(unnest(string_split(texts[10], ';')), '#', 3) AS country_code
    FROM articles
)
SELECT theme, country_code, count(*) AS n_records, avg(tone) AS avg_tone
FROM about
JOIN placed USING (line)
WHERE theme <> '' AND country_code <> ''
GROUP BY ALL
