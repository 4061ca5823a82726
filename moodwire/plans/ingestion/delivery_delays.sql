WITH delays AS (
    SELECT 'mentions' AS feed, epoch(delivery_time) - epoch(mention_time) AS seconds
    FROM $mention_records
    UNION ALL
    SELECT 'gkg', epoch(delivery_time) - epoch(stamps[2]) FROM $gkg_records
),
counts AS (
    SELECT
        feed,
        [wait FOR wait IN [15, 60, 120, 1440, 10080, 43200] IF seconds <= 60 * wait][1]
            AS within_minutes,
        count(*) AS n_lines
    FROM delays
    WHERE seconds IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(n_lines) OVER (PARTITION BY feed ORDER BY within_minutes NULLS LAST)
        / sum(n_lines) OVER (PARTITION BY feed) AS share_arrived
FROM counts
