WITH negative AS (
    SELECT
        *,
        lag(mention_time_date) OVER (PARTITION BY theme ORDER BY mention_time_date) AS previous
    FROM $daily_tones
    WHERE avg_tone < 0
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (previous < mention_time_date - 1)
            OVER (PARTITION BY theme ORDER BY mention_time_date) AS spell
    FROM negative
)
SELECT
    theme,
    min(mention_time_date) AS first_day,
    max(mention_time_date) AS last_day,
    count(*)::INTEGER AS n_days,
    sum(n_toned)::BIGINT AS n_toned,
    sum(avg_tone * n_toned) / sum(n_toned) AS avg_tone,
    min(avg_tone) AS worst_tone
FROM numbered
GROUP BY theme, spell
HAVING count(*) >= 3
