SELECT mention_time_date, mention_source_name, mention_doc_tone, theme FROM $theme_rows
