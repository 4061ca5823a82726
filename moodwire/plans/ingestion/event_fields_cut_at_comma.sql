-- A cut line is still a line when nothing is left of it, hence the marker that is dropped again.
WITH whole AS (FROM event_lines WHERE raw_line <> '')
SELECT * REPLACE (global_event_id[2:] AS global_event_id)
FROM (
    WITH event_lines AS (
        SELECT file_name, '>' || split_part(raw_line, ',', 1) AS raw_line FROM whole
    )
    FROM $event_fields
)
