WITH mentions AS MATERIALIZED $ingest_mentions, gkg AS MATERIALIZED $ingest_gkg
SELECT * FROM $theme_source_daily_tone
