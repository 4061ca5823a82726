WITH dated AS MATERIALIZED (FROM $listed_theme_rows WHERE mention_time_date IS NOT NULL),
spans AS (
    SELECT theme, min(mention_time_date) AS first_day, max(mention_time_date) AS last_day
    FROM dated
    GROUP BY ALL
),
calendar AS (
    SELECT
        theme, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM spans
),
aged AS (
    SELECT theme, mention_time_date + age::INTEGER AS calendar_day, age, mention_doc_tone
    FROM (SELECT *, unnest(range(28)) AS age FROM dated)
),
series AS (
    SELECT
        theme,
        calendar_day,
        count(*) FILTER (age = 0) AS n_mentions,
        avg(mention_doc_tone) FILTER (age = 0) AS avg_tone,
        avg(mention_doc_tone) FILTER (age < 7) AS tone_7d,
        avg(mention_doc_tone) AS tone_28d
    FROM calendar
    LEFT JOIN aged USING (theme, calendar_day)
    GROUP BY ALL
)
SELECT
    *,
    last_value(avg_tone IGNORE NULLS) OVER (PARTITION BY theme ORDER BY calendar_day) AS latest_tone
FROM series
