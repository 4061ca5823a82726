SELECT
    organization,
    gkg_date,
    count(*) AS n_records,
    count(*) FILTER (tone < 0) AS n_negative,
    avg(tone) AS avg_tone
FROM (
    SELECT DISTINCT
        line, gkg_date, tone, lower(trim(unnest(string_split(texts[14], ';')), ' ')) AS organization
    FROM $distinct_articles
)
WHERE organization <> '' AND gkg_date IS NOT NULL
GROUP BY ALL
