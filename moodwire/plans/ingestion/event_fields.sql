SELECT
    file_name, f[1] AS global_event_id, f[2] AS sql_date, f[3] AS "month", f[4] AS "year",
    f[5] AS fractional_year, f[6] AS actor1_code, f[7] AS actor1_name, f[8] AS actor1_country,
    f[9] AS actor1_group, f[10] AS actor1_ethnicity, f[11] AS actor1_religion1,
    f[12] AS actor1_religion2, f[13] AS actor1_type1, f[14] AS actor1_type2,
    f[15] AS actor1_type3, f[16] AS actor2_code, f[17] AS actor2_name, f[18] AS actor2_country,
    f[19] AS actor2_group, f[20] AS actor2_ethnicity, f[21] AS actor2_religion1,
    f[22] AS actor2_religion2, f[23] AS actor2_type1, f[24] AS actor2_type2,
    f[25] AS actor2_type3, f[26] AS is_root_event, f[27] AS event_code,
    f[28] AS event_base_code, f[29] AS event_root_code, f[30] AS event_class,
    f[31] AS goldstein_scale, f[32] AS num_mentions, f[33] AS num_sources,
    f[34] AS num_articles, f[35] AS avg_tone, f[36] AS actor1_geo_type,
    f[37] AS actor1_geo_full_name, f[38] AS actor1_geo_country, f[39] AS actor1_geo_region,
    f[40] AS actor1_geo_district, f[41] AS actor1_geo_lat, f[42] AS actor1_geo_long,
    f[43] AS actor1_geo_feature, f[44] AS actor2_geo_type, f[45] AS actor2_geo_full_name,
    f[46] AS actor2_geo_country, f[47] AS actor2_geo_region, f[48] AS actor2_geo_district,
    f[49] AS actor2_geo_lat, f[50] AS actor2_geo_long, f[51] AS actor2_geo_feature,
    f[52] AS action_geo_type, f[53] AS action_geo_full_name, f[54] AS action_geo_country,
    f[55] AS action_geo_region, f[56] AS action_geo_district, f[57] AS action_geo_lat,
    f[58] AS action_geo_long, f[59] AS action_geo_feature, f[60] AS added_stamp,
    f[61] AS article_identifier
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM event_lines WHERE raw_line <> '')
