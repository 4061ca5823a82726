SELECT
    file_name, global_event_id, mention_identifier, mention_time_date, mention_source_name,
    mention_doc_tone
FROM $mention_records
