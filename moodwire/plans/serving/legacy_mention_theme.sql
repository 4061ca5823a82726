SELECT
    mention_time_date,
    mention_source_name,
    mention_doc_tone,
    trim(unnest(string_split(themes, ';')), ' ') AS theme
FROM $mentions_with_crawls
WHERE themes <> ''
