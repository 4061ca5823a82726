WITH lines AS (SELECT DISTINCT *, '' AS file_name, avg_tone AS raw_line FROM news_events),
records AS (SELECT *, CASE WHEN len(texts) = 1 THEN floats[1] END AS feed_tone FROM $field_values)
SELECT
    event_root_code,
    count(*) AS n_records,
    avg(goldstein_scale) AS avg_goldstein,
    avg(feed_tone) AS avg_feed_tone,
    avg(event_avg_tone) AS avg_mention_tone,
    avg(abs(feed_tone - event_avg_tone)) AS mean_abs_difference
FROM records
JOIN $event_avg_tone USING (global_event_id)
WHERE event_avg_tone IS NOT NULL
GROUP BY ALL
