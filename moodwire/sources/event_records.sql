WITH lines AS (FROM event_lines WHERE raw_line <> '')
FROM $event_values
