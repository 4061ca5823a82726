WITH ordered AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY global_event_id ORDER BY reported, mention_source_name) AS n
    FROM $first_reports
)
SELECT
    global_event_id,
    one.mention_source_name AS first_source,
    one.reported AS first_time,
    five.mention_source_name AS fifth_source,
    five.reported AS alert_time,
    date_diff('second', one.reported, five.reported) AS seconds_to_alert
FROM ordered one
JOIN ordered five USING (global_event_id)
WHERE one.n = 1 AND five.n = 5
