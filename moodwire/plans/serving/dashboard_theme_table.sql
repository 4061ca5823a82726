SELECT
    theme AS "Themes",
    mention_time_date::TIMESTAMP AS "MentionTimeDate",
    n_mentions AS "count",
    avg_tone AS "AvgTone"
FROM $theme_daily_tone
