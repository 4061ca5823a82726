SELECT
    mention_source_name,
    count(*) AS n_toned,
    min(tone) AS min_tone,
    quantile_cont(tone, 0.25) AS q1,
    quantile_cont(tone, 0.5) AS q2,
    quantile_cont(tone, 0.75) AS q3,
    max(tone) AS max_tone
FROM (SELECT mention_source_name, mention_doc_tone::DOUBLE AS tone FROM mentions)
WHERE tone IS NOT NULL
GROUP BY ALL
