WITH lines AS (FROM mention_lines WHERE raw_line <> '')
FROM $mention_values
