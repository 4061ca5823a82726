WITH daily AS MATERIALIZED $daily_tones,
compared AS (
    SELECT
        today.*,
        avg(past.avg_tone) AS baseline_mean,
        stddev_samp(past.avg_tone) AS baseline_sd
    FROM daily today
    JOIN daily past ON past.theme = today.theme
        AND today.mention_time_date - past.mention_time_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) >= 7 AND baseline_sd > 0.001
)
SELECT *, (avg_tone - baseline_mean) / baseline_sd AS z_score
FROM compared
WHERE abs(z_score) >= 3
