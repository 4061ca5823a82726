SELECT
    global_event_id,
    count(*) AS n_mentions,
    count(file_name) AS n_streamed,
    avg(mention_doc_tone) AS event_avg_tone,
    avg(mention_doc_tone) FILTER (file_name IS NULL) AS previous_tone
FROM (FROM mentions UNION ALL BY NAME FROM $typed_mentions)
WHERE global_event_id IS NOT NULL
GROUP BY ALL
