-- The table `lines` read as mention lines.
SELECT
    *,
    wholes[1] AS global_event_id,
    texts[6] AS mention_identifier,
    stamps[3] AS mention_time,
    stamps[3]::DATE AS mention_time_date,
    texts[5] AS mention_source_name,
    try_cast(wholes[7] AS INTEGER) AS sentence_id,
    floats[14] AS mention_doc_tone
FROM $field_values
