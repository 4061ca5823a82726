SELECT
    global_event_id,
    count(*) AS n_sources,
    avg(tone) AS mean_view,
    stddev_samp(tone) AS spread,
    min(mention_source_name) FILTER (tone <= lowest + 1e-9) AS coldest_source,
    min(mention_source_name) FILTER (tone >= highest - 1e-9) AS warmest_source
FROM $source_views
JOIN (
    SELECT global_event_id, min(tone) AS lowest, max(tone) AS highest
    FROM $source_views
    GROUP BY ALL
) USING (global_event_id)
GROUP BY ALL
HAVING count(*) >= 5
