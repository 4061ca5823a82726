SELECT * FROM $source_counts ORDER BY n_mentions DESC, mention_source_name NULLS FIRST LIMIT 100
