WITH linked AS (
    SELECT
        mention_time_date,
        m AS mention,
        (SELECT count(*) FROM gkg WHERE document_identifier = m.mention_identifier) AS n_matches,
        EXISTS (FROM news_events e WHERE e.global_event_id = m.global_event_id) AS has_event
    FROM mentions m
)
SELECT
    mention_time_date,
    count(*) AS n_mentions,
    count(*) - count(DISTINCT mention) AS n_repeats,
    count(*) FILTER (n_matches = 0) AS n_no_article,
    count(*) FILTER (n_matches > 1) AS n_many_articles,
    sum(n_matches)::BIGINT AS n_joined,
    count(*) FILTER (NOT has_event) AS n_no_event
FROM linked
GROUP BY ALL
