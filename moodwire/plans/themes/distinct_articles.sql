-- Each different article line with its tone.
WITH records AS MATERIALIZED (
    SELECT DISTINCT raw_line AS line, texts, gkg_date, themes FROM $gkg_records
),
lines AS (SELECT line, '' AS file_name, split_part(texts[16], ',', 1) AS raw_line FROM records)
SELECT records.*, tone
FROM records
JOIN (SELECT line, floats[1] AS tone FROM $field_values) USING (line)
