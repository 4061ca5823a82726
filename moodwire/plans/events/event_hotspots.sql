WITH RECURSIVE dense AS MATERIALIZED (
    SELECT
        date_trunc('month', sql_date)::DATE AS month_start,
        floor(lat)::INTEGER AS cell_y,
        if(long = 180, -180, floor(long))::INTEGER AS cell_x,
        count(DISTINCT global_event_id) AS n_events
    FROM $located_events
    WHERE sql_date IS NOT NULL
    GROUP BY month_start, cell_y, cell_x
    QUALIFY n_events >= 2 AND n_events >= avg(n_events) OVER (PARTITION BY month_start)
),
reached AS (
    SELECT *, cell_y AS y, cell_x AS x, n_events AS n FROM dense
    UNION
    SELECT reached.* EXCLUDE (y, x, n), step.cell_y, step.cell_x, step.n_events
    FROM reached
    JOIN dense step ON step.month_start = reached.month_start
        AND abs(step.cell_y - y) <= 1
        AND abs(step.cell_x - x) IN (0, 1, 359)
)
SELECT
    month_start,
    cell_y,
    cell_x,
    n_events,
    min(y) AS hotspot_y,
    first(x ORDER BY y, x) AS hotspot_x,
    count(*) AS hotspot_cells,
    sum(n)::BIGINT AS hotspot_events
FROM reached
GROUP BY ALL
