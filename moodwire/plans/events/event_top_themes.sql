SELECT
    global_event_id,
    row_number() OVER (PARTITION BY global_event_id ORDER BY count(*) DESC, theme)::INTEGER
        AS theme_rank,
    theme,
    count(*) AS n_mentions,
    avg(mention_doc_tone) AS avg_tone
FROM $theme_rows
WHERE global_event_id IN (SELECT global_event_id FROM $top_events)
GROUP BY global_event_id, theme
QUALIFY theme_rank <= 5
