WITH covered AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM (SELECT DISTINCT global_event_id, mention_source_name AS source FROM mentions)
    WHERE global_event_id IS NOT NULL
        AND source <> ''
        AND source IN (SELECT mention_source_name FROM $top_sources)
)
SELECT
    a.source AS source_a,
    b.source AS source_b,
    a.n AS n_a,
    b.n AS n_b,
    count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM covered a
JOIN covered b ON a.global_event_id = b.global_event_id AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
