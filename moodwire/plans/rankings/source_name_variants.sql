SELECT
    own.mention_source_name,
    own.n_mentions,
    first(other.mention_source_name ORDER BY other.n_mentions DESC, other.mention_source_name)
        AS usual_name,
    sum(other.n_mentions)::BIGINT AS n_all_spellings
FROM $source_counts own
JOIN $source_counts other
    ON lower(trim(own.mention_source_name, ' ')) = lower(trim(other.mention_source_name, ' '))
GROUP BY ALL
HAVING count(*) > 1
