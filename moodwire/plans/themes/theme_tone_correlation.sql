WITH daily AS MATERIALIZED (FROM $daily_tones WHERE theme IN (SELECT theme FROM $top_themes))
SELECT
    a.theme AS theme_a,
    b.theme AS theme_b,
    count(*) AS n_days,
    CASE
        WHEN least(stddev_samp(a.avg_tone), stddev_samp(b.avg_tone)) >= 0.001
        THEN corr(a.avg_tone, b.avg_tone)
    END AS correlation
FROM daily a
JOIN daily b ON a.mention_time_date = b.mention_time_date AND a.theme < b.theme
GROUP BY ALL
HAVING count(*) >= 14
