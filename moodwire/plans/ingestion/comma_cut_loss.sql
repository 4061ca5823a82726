WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line FROM $all_lines WHERE raw_line <> ''
    -- An unnumbered row per feed keeps the columns of a feed without lines in the result.
    UNION ALL SELECT unnest(['mentions', 'events', 'gkg']), '', '', NULL
),
variants AS (
    SELECT *, false AS is_cut FROM numbered
    UNION ALL SELECT * REPLACE (split_part(raw_line, ',', 1) AS raw_line), true FROM numbered
),
cells AS (
    FROM (
        WITH lines AS (FROM variants WHERE feed = 'mentions')
        FROM (
            SELECT feed, line, is_cut, COLUMNS([
                'global_event_id', 'mention_identifier', 'mention_time_date',
                'mention_source_name', 'mention_doc_tone'
            ])::VARCHAR
            FROM $mention_values
        )
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (feed, line, is_cut)))
    )
    UNION ALL
    FROM (
        WITH lines AS (FROM variants WHERE feed = 'events')
        FROM (
            SELECT feed, line, is_cut, COLUMNS([
                'global_event_id', 'sql_date', 'actor1_name', 'actor2_name', 'event_root_code',
                'goldstein_scale', 'num_mentions', 'avg_tone', 'action_geo_full_name',
                'action_geo_lat', 'action_geo_long'
            ])::VARCHAR
            FROM $event_values
        )
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (feed, line, is_cut)))
    )
    UNION ALL
    FROM (
        WITH lines AS (FROM variants WHERE feed = 'gkg')
        FROM (
            SELECT feed, line, is_cut, COLUMNS([
                'document_identifier', 'gkg_date', 'source_common_name', 'themes'
            ])::VARCHAR
            FROM $gkg_values
        )
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (feed, line, is_cut)))
    )
)
SELECT
    feed,
    column_name,
    count(line) AS n_lines,
    count(*) FILTER (whole IS NOT NULL AND cut IS NULL) AS n_lost,
    count(*) FILTER (cut IS NOT NULL AND cut IS DISTINCT FROM whole) AS n_changed
FROM (
    SELECT
        feed, column_name, line,
        max(value) FILTER (NOT is_cut) AS whole,
        max(value) FILTER (is_cut) AS cut
    FROM cells
    GROUP BY ALL
)
GROUP BY ALL
