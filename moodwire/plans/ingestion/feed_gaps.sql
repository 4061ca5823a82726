WITH lines AS (SELECT DISTINCT feed, file_name, '' AS raw_line FROM $all_lines),
filled AS (
    SELECT feed, time_bucket(INTERVAL 15 MINUTE, delivery_time) AS slot FROM $field_values
),
slots AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM filled
),
missing AS (
    SELECT unnest(['mentions', 'events', 'gkg']) AS feed, slot FROM slots
    EXCEPT FROM filled
),
runs AS (
    SELECT *, epoch(slot) - 900 * row_number() OVER (PARTITION BY feed ORDER BY slot) AS run
    FROM missing
)
SELECT feed, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS n_slots
FROM runs
GROUP BY feed, run
