WITH centres AS MATERIALIZED (
    SELECT DISTINCT global_event_id, sql_date, action_geo_lat, action_geo_long
    FROM $event_map
    WHERE sql_date IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT centres.*, other.global_event_id AS neighbour
    FROM centres
    JOIN $located_events other
        ON other.sql_date BETWEEN centres.sql_date - 3 AND centres.sql_date + 3
    WHERE other.global_event_id <> centres.global_event_id
        AND cos(100 / 6371) <= sin(radians(lat)) * sin(radians(action_geo_lat))
            + cos(radians(lat)) * cos(radians(action_geo_lat))
            * cos(radians(long - action_geo_long))
)
SELECT
    centres.*,
    count(DISTINCT neighbour) AS n_neighbours,
    count(mentions.global_event_id) AS n_mentions,
    avg(mention_doc_tone) AS neighbour_tone
FROM centres
LEFT JOIN neighbours USING (global_event_id, sql_date, action_geo_lat, action_geo_long)
LEFT JOIN mentions ON mentions.global_event_id = neighbour
GROUP BY ALL
