SELECT * FROM $theme_counts ORDER BY n_occurrences DESC, theme LIMIT 200
