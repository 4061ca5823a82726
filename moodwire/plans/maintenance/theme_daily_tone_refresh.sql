WITH all_mentions AS (
    SELECT *, false AS new_mention FROM mentions
    UNION ALL SELECT * EXCLUDE (file_name), true FROM $typed_mentions
),
all_themes AS (
    SELECT *, false AS new_crawl FROM $theme_occurrences
    UNION ALL SELECT *, true FROM (WITH gkg AS $typed_gkg FROM $theme_occurrences)
)
SELECT
    theme,
    mention_time_date,
    count(*) AS n_mentions,
    count(mention_doc_tone) AS n_toned,
    avg(mention_doc_tone) AS avg_tone,
    count(*) FILTER (new_mention OR new_crawl) AS n_added
FROM all_mentions
JOIN all_themes ON mention_identifier = document_identifier
GROUP BY ALL
