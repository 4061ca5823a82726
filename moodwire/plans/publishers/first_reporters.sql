SELECT
    mention_source_name,
    count(*) AS n_events,
    count(*) FILTER (lag = 0) AS n_first,
    count(*) FILTER (lag = 0 AND n_tied = 1) AS n_alone,
    median(lag) AS median_lag_minutes
FROM (
    SELECT *, count(*) OVER (PARTITION BY global_event_id, reported) AS n_tied
    FROM $first_reports
    QUALIFY count(*) OVER (PARTITION BY global_event_id) > 1
)
GROUP BY ALL
