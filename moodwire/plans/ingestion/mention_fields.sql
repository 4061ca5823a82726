SELECT
    file_name, f[1] AS global_event_id, f[2] AS event_stamp, f[3] AS mention_stamp,
    f[4] AS mention_type, f[5] AS mention_source_name, f[6] AS mention_identifier,
    f[7] AS sentence_id, f[8] AS actor1_offset, f[9] AS actor2_offset, f[10] AS action_offset,
    f[11] AS in_raw_text, f[12] AS confidence, f[13] AS article_length,
    f[14] AS mention_doc_tone, f[15] AS translation_note, f[16] AS extras
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM mention_lines WHERE raw_line <> '')
