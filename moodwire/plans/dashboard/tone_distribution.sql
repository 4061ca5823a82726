SELECT
    tone_bin,
    count(*) AS n_mentions,
    count(*) / sum(count(*)) OVER () AS share,
    sum(count(*)) OVER (ORDER BY tone_bin) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT floor(mention_doc_tone)::BIGINT AS tone_bin FROM mentions)
WHERE tone_bin IS NOT NULL
GROUP BY tone_bin
