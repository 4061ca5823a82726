WITH split AS (
    SELECT feed, string_split(raw_line, chr(9)) AS f, count(*) OVER (PARTITION BY feed) AS n_lines
    FROM $all_lines
    WHERE raw_line <> ''
)
SELECT
    feed,
    field_number::INTEGER AS field_number,
    count(*) AS n_present,
    max(n_lines) - count(*) AS n_missing,
    count(*) FILTER (value = '') AS n_empty,
    count(DISTINCT nullif(value, '')) AS n_distinct,
    max(length(value))::INTEGER AS max_length
FROM (SELECT feed, n_lines, unnest(range(len(f))) AS field_number, unnest(f) AS value FROM split)
GROUP BY ALL
