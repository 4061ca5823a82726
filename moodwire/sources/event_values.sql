-- The table `lines` read as event lines.
SELECT
    *,
    wholes[1] AS global_event_id,
    days[2] AS sql_date,
    texts[7] AS actor1_name,
    texts[17] AS actor2_name,
    texts[29] AS event_root_code,
    floats[31] AS goldstein_scale,
    try_cast(wholes[32] AS INTEGER) AS num_mentions,
    texts[35] AS avg_tone,
    texts[53] AS action_geo_full_name,
    floats[57] AS action_geo_lat,
    floats[58] AS action_geo_long
FROM $field_values
