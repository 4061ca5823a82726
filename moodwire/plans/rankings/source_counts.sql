SELECT mention_source_name, count(*) AS n_mentions FROM mentions GROUP BY ALL
