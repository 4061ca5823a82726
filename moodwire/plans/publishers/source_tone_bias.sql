WITH gaps AS (
    SELECT global_event_id, own.mention_source_name, any_value(own.tone) - avg(other.tone) AS gap
    FROM $source_views own
    JOIN $source_views other USING (global_event_id)
    WHERE own.mention_source_name <> other.mention_source_name
    GROUP BY ALL
)
SELECT mention_source_name, count(*) AS n_events, avg(gap) AS bias, avg(abs(gap)) AS mean_abs_gap
FROM gaps
GROUP BY ALL
