WITH codes AS (
    SELECT code, count(*) AS n_occurrences
    FROM (
        SELECT unnest(string_split(string_split(raw_line, chr(9))[8], ';')) AS code FROM gkg_lines
    )
    WHERE code <> ''
    GROUP BY ALL
),
cleaned AS (
    SELECT
        *,
        replace(replace(code, 'TAX_', ''), 'WB_', '') AS bare,
        trim(replace(regexp_replace(bare, '[0-9]+', ' ', 'g'), '_', ' '), ' ') AS theme
    FROM codes
)
SELECT code, theme, n_occurrences, count(*) OVER (PARTITION BY theme) AS n_codes
FROM cleaned
