WITH dated AS (
    SELECT
        global_event_id,
        mention_time_date AS day,
        mention_doc_tone,
        row_number() OVER (PARTITION BY global_event_id ORDER BY day) AS nth,
        count(*) OVER (PARTITION BY global_event_id) AS n_all,
        count(*) OVER (PARTITION BY global_event_id, day) AS n_that_day,
        day = min(day) OVER (PARTITION BY global_event_id) AS is_first_day
    FROM mentions
    WHERE global_event_id IS NOT NULL AND mention_time_date IS NOT NULL
)
SELECT
    global_event_id,
    count(*) AS n_mentions,
    min(day) AS first_day,
    max(day) AS last_day,
    first(day ORDER BY n_that_day DESC, day) AS peak_day,
    min(day) FILTER (2 * nth >= n_all) AS half_day,
    avg(mention_doc_tone) FILTER (is_first_day) AS first_day_tone,
    avg(mention_doc_tone) FILTER (NOT is_first_day) AS later_tone
FROM dated
GROUP BY ALL
