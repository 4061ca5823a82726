WITH RECURSIVE records AS (
    FROM news_events
    WHERE global_event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY global_event_id
        ORDER BY
            num_mentions DESC NULLS LAST,
            sql_date NULLS FIRST, actor1_name NULLS FIRST, actor2_name NULLS FIRST,
            event_root_code NULLS FIRST, goldstein_scale NULLS FIRST, avg_tone NULLS FIRST,
            action_geo_full_name NULLS FIRST, action_geo_lat NULLS FIRST, action_geo_long NULLS FIRST
    )
), located AS (
    SELECT *, radians(action_geo_lat::DOUBLE) AS lat, radians(action_geo_long::DOUBLE) AS long
    FROM records
    WHERE actor1_name <> '' AND event_root_code <> ''
        AND abs(action_geo_lat) <= 90 AND abs(action_geo_long) <= 180
), matches AS (
    SELECT a.global_event_id AS a, b.global_event_id AS b
    FROM located a JOIN located b USING (actor1_name, actor2_name, event_root_code)
    WHERE abs(a.sql_date - b.sql_date) <= 1 AND 25 >= 2 * 6371 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.long - b.long) / 2) ** 2
    )))
), reached(global_event_id, other) AS (
    SELECT global_event_id, global_event_id FROM records
    UNION
    SELECT global_event_id, b FROM reached JOIN matches ON other = a
)
SELECT reached.global_event_id, min(other) AS canonical_id, count(DISTINCT other) AS group_events,
       count(mentions.global_event_id) AS group_mentions, avg(mention_doc_tone) AS group_tone
FROM reached LEFT JOIN mentions ON other = mentions.global_event_id
GROUP BY ALL
