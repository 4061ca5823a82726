"""Registry of jobs that run on a directory of tables, called as ``report(spark, data_dir)``."""

from moodwire.models import (
    article_tone,
    backtest,
    completion,
    follow_up,
    market,
    segments,
    tone_series,
    topics,
)
from moodwire.plans.dashboard import cube, maps, views
from moodwire.plans.events import (
    actions,
    coverage,
    duplicates,
    places,
    revisions,
    stories,
)
from moodwire.plans.ingestion import (
    delays,
    entity_tables,
    links,
    load,
    preview,
    quality,
    resume,
)
from moodwire.plans.maintenance import daily_tone, tables
from moodwire.plans.publishers import reporting, slant
from moodwire.plans.rankings import blind_spots, heavy_hitters, lists, refresh
from moodwire.plans.serving import (
    analysis,
    dashboard_names,
    declared_types,
    detail,
    event_tone,
    periods,
    sync,
    theme_tone,
    workflow,
)
from moodwire.plans.themes import associations, entities, highlights, monthly, series
from moodwire.streaming import events, ingestion, themes, windows

REPORT_JOBS = (
    # Ingestion
    load.ingest_feeds,
    load.ingest_mentions,
    load.ingest_events,
    load.ingest_gkg,
    load.reload_drill,
    resume.ingest_resume,
    preview.mention_fields,
    preview.event_fields,
    preview.event_fields_cut_at_comma,
    preview.gkg_fields,
    preview.typed_mentions,
    preview.typed_events,
    preview.typed_gkg,
    preview.theme_cleaning,
    quality.feed_quarantine,
    quality.feed_gaps,
    quality.feed_field_profile,
    quality.comma_cut_loss,
    quality.theme_dictionary,
    links.link_audit,
    entity_tables.gkg_entity_tables,
    delays.delivery_delays,
    # Rankings
    lists.top_themes,
    lists.top_sources,
    lists.legacy_top_themes,
    lists.theme_occurrences,
    lists.theme_counts,
    lists.source_counts,
    refresh.rankings_refresh,
    heavy_hitters.approx_top_mentions,
    blind_spots.list_coverage,
    blind_spots.source_name_variants,
    # Analysis and serving
    theme_tone.theme_daily_tone,
    theme_tone.theme_source_daily_tone,
    theme_tone.legacy_theme_daily_tone,
    event_tone.top_events,
    event_tone.event_avg_tone,
    event_tone.events_with_tone,
    detail.mentions_with_crawls,
    detail.mention_theme,
    detail.legacy_mention_theme,
    detail.mention_theme_filtered,
    detail.mention_theme_sample,
    analysis.analysis_publish,
    dashboard_names.dashboard_theme_table,
    dashboard_names.dashboard_theme_source_table,
    declared_types.serving_schema_load,
    sync.serving_database_sync,
    periods.period_analysis,
    workflow.feeds_to_dashboard,
    # Table maintenance
    tables.mentions_merge,
    tables.events_upsert,
    tables.gkg_compact,
    daily_tone.theme_daily_tone_refresh,
    # Dashboard
    views.topic_by_source,
    views.tone_evolution,
    views.tone_distribution,
    cube.tone_cube,
    maps.event_map,
    maps.event_map_grid,
    # Themes
    series.theme_tone_shocks,
    series.negative_tone_spells,
    series.theme_tone_correlation,
    series.theme_tone_as_of,
    series.theme_daily_article_tone,
    highlights.trending_themes,
    highlights.theme_extreme_articles,
    associations.theme_cooccurrence,
    associations.theme_rules,
    associations.theme_communities,
    entities.organization_daily_tone,
    entities.theme_country_tone,
    monthly.approx_theme_reach,
    monthly.theme_tone_quantiles,
    # Sources
    slant.source_tone_bias,
    slant.source_tone_quartiles,
    slant.adjusted_source_tone,
    reporting.source_overlap,
    reporting.first_reporters,
    reporting.source_influence,
    # Events
    coverage.event_tone_spread,
    coverage.event_lifespan,
    coverage.event_top_themes,
    actions.actor_pair_tone,
    actions.event_type_tone,
    places.event_surroundings,
    places.event_hotspots,
    stories.story_clusters,
    revisions.event_revisions,
    duplicates.duplicate_events,
    # Streaming
    ingestion.stream_ingest_feeds,
    ingestion.stream_distinct_mentions,
    windows.stream_sliding_tone,
    windows.stream_hourly_tone_cutoff,
    themes.stream_theme_daily_tone,
    themes.stream_top_themes,
    events.stream_event_tone,
    events.stream_event_bursts,
    events.stream_breaking_events,
    # Models
    article_tone.theme_tone_weights,
    article_tone.article_tone_prediction,
    completion.source_theme_tone_completion,
    follow_up.event_follow_up_model,
    tone_series.theme_tone_forecast,
    tone_series.tone_regimes,
    segments.source_segments,
    topics.theme_topics,
    market.tone_return_signal,
    backtest.tone_strategy_backtest,
)
