WITH lines AS (FROM gkg_lines WHERE raw_line <> '')
FROM $gkg_values
