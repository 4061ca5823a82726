SELECT
    theme,
    month_start,
    count(*) AS n_toned,
    quantile_cont(mention_doc_tone::DOUBLE, 0.05) AS p05,
    quantile_cont(mention_doc_tone::DOUBLE, 0.5) AS p50,
    quantile_cont(mention_doc_tone::DOUBLE, 0.95) AS p95
FROM $theme_rows
WHERE month_start IS NOT NULL AND mention_doc_tone IS NOT NULL
GROUP BY ALL
