SELECT
    theme AS "Theme",
    mention_time_date::TIMESTAMP AS "MentionTimeDate",
    mention_source_name AS "MentionSourceName",
    n_mentions AS "count",
    avg_tone AS "AvgTone"
FROM $theme_source_daily_tone
