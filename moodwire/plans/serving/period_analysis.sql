WITH quarter_mentions AS (
    SELECT *, date_trunc('quarter', mention_time_date)::DATE AS period_start
    FROM mentions WHERE mention_time_date IS NOT NULL
), quarter_themes AS (
    SELECT *, date_trunc('quarter', gkg_date)::DATE AS period_start,
           document_identifier AS mention_identifier
    FROM $theme_occurrences WHERE gkg_date IS NOT NULL
), themes AS (
    SELECT period_start, theme, count(*) AS volume
    FROM quarter_themes
    GROUP BY period_start, theme
    QUALIFY row_number() OVER (PARTITION BY period_start ORDER BY volume DESC, theme) <= 200
), sources AS (
    SELECT period_start, mention_source_name, count(*) AS volume
    FROM quarter_mentions
    GROUP BY period_start, mention_source_name
    QUALIFY 100 >= row_number() OVER (
        PARTITION BY period_start ORDER BY volume DESC, mention_source_name NULLS FIRST
    )
), tones AS (
    SELECT period_start, theme, mention_time_date, mention_source_name,
           if(grouping(mention_source_name) = 1, 'theme_daily_tone', 'theme_source_daily_tone')
               AS result_name,
           count(*) AS volume, avg(mention_doc_tone) AS tone
    FROM quarter_mentions
    JOIN quarter_themes USING (period_start, mention_identifier)
    SEMI JOIN themes USING (period_start, theme)
    SEMI JOIN sources USING (period_start, mention_source_name)
    GROUP BY period_start, theme, mention_time_date, ROLLUP (mention_source_name)
), events AS (
    SELECT period_start, global_event_id, num_mentions AS volume, tone
    FROM news_events
    JOIN (
        SELECT period_start, global_event_id, avg(mention_doc_tone) AS tone
        FROM quarter_mentions GROUP BY ALL
    ) USING (global_event_id)
    QUALIFY 1000 >= row_number() OVER (
        PARTITION BY period_start
        ORDER BY
            num_mentions DESC NULLS LAST, global_event_id,
            sql_date NULLS FIRST, actor1_name NULLS FIRST, actor2_name NULLS FIRST,
            event_root_code NULLS FIRST, goldstein_scale NULLS FIRST, avg_tone NULLS FIRST,
            action_geo_full_name NULLS FIRST, action_geo_lat NULLS FIRST, action_geo_long NULLS FIRST
    )
)
SELECT period_start, result_name, theme, mention_source_name, mention_time_date, global_event_id,
       volume, tone
FROM (
    FROM tones
    UNION ALL BY NAME SELECT *, 'top_themes' AS result_name FROM themes
    UNION ALL BY NAME SELECT *, 'top_sources' AS result_name FROM sources
    UNION ALL BY NAME SELECT *, 'top_events' AS result_name FROM events
)
