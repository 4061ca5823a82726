SELECT trim(piece, ' ') AS theme, count(*) AS n_occurrences
FROM (SELECT unnest(string_split(themes, ';')) AS piece FROM gkg)
WHERE piece <> ''
GROUP BY ALL
ORDER BY n_occurrences DESC, theme
LIMIT 200
