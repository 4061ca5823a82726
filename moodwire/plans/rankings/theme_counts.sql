SELECT theme, count(*) AS n_occurrences FROM $theme_occurrences GROUP BY ALL
