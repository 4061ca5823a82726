SELECT global_event_id, mention_source_name, avg(mention_doc_tone) AS tone
FROM mentions
WHERE global_event_id IS NOT NULL AND mention_doc_tone IS NOT NULL AND mention_source_name <> ''
GROUP BY ALL
