WITH lines AS (SELECT DISTINCT '' AS file_name, raw_line FROM mention_lines WHERE raw_line <> ''),
incoming AS (
    SELECT
        global_event_id, mention_identifier, mention_time_date, mention_source_name,
        mention_doc_tone
    FROM $mention_values
)
SELECT *, false AS is_new FROM mentions
UNION ALL
SELECT *, true
FROM incoming i
WHERE NOT EXISTS (
    FROM mentions m
    WHERE m.global_event_id IS NOT DISTINCT FROM i.global_event_id
        AND m.mention_identifier IS NOT DISTINCT FROM i.mention_identifier
        AND m.mention_time_date IS NOT DISTINCT FROM i.mention_time_date
        AND m.mention_source_name IS NOT DISTINCT FROM i.mention_source_name
        AND m.mention_doc_tone IS NOT DISTINCT FROM i.mention_doc_tone
)
