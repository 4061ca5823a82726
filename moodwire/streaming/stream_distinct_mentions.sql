SELECT DISTINCT ON (raw_line)
    global_event_id, mention_time, mention_source_name, mention_identifier, sentence_id,
    mention_doc_tone
FROM $mention_records
WHERE global_event_id IS NOT NULL AND mention_time IS NOT NULL AND mention_identifier <> ''
