"""Event coverage reports: lifespan, tone spread across sources and top themes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev_samp, when

from moodwire.functions.tone import pooled_mean_tone, pooled_tone, tone_totals
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.theme_join import filter_by_allowlist, aggregate_theme_totals
from moodwire.operators.top import top_per_group
from moodwire.plans.publishers.slant import aggregate_source_event_tone
from moodwire.plans.serving.event_tone import TOP_EVENTS, rank_events
from moodwire.sources.tables import read_events, read_gkg, read_mentions

EVENT_KEY = "global_event_id"
# Source tones within this tolerance count as tied, to allow for floating-point summation error.
TIE_MARGIN = 1e-9


def event_tone_spread(
    spark: SparkSession, data_dir: str, min_sources: int = 5
) -> DataFrame:
    """Return each event's tone spread across sources, and its lowest- and highest-tone sources."""
    event_window = Window.partitionBy(EVENT_KEY)
    source_tone = col("view")

    def find_source_with_tone(tone_col: str) -> Column:
        is_tied = F.abs(source_tone - col(tone_col)) <= TIE_MARGIN
        return F.min(when(is_tied, col("mention_source_name")))

    source_tones = aggregate_source_event_tone(
        read_mentions(spark, data_dir)
    ).withColumns(
        {
            "n_sources": count("*").over(event_window),
            "lowest": F.min(source_tone).over(event_window),
            "highest": F.max(source_tone).over(event_window),
        }
    )
    return (
        source_tones.filter(col("n_sources") >= min_sources)
        .groupBy(EVENT_KEY)
        .agg(
            count("*").alias("n_sources"),
            avg(source_tone).alias("mean_view"),
            stddev_samp(source_tone).alias("spread"),
            find_source_with_tone("lowest").alias("coldest_source"),
            find_source_with_tone("highest").alias("warmest_source"),
        )
    )


def event_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's first, peak, median and last mention date, and first-day and later tone.

    The windows run over one row per day, so a hot event costs no more than any long-lived one.
    """
    event_window = Window.partitionBy(EVENT_KEY)
    day = col("mention_time_date")
    n_mentions = col("n_mentions")
    daily_totals = (
        read_mentions(spark, data_dir)
        .filter(col(EVENT_KEY).isNotNull() & day.isNotNull())
        .groupBy(EVENT_KEY, day)
        .agg(*tone_totals())
        .withColumns(
            {
                "n_so_far": F.sum(n_mentions).over(event_window.orderBy(day)),
                "n_all": F.sum(n_mentions).over(event_window),
            }
        )
    )
    is_first_day = col("n_so_far") == n_mentions
    return (
        daily_totals.withColumn("n_peak", F.max(n_mentions).over(event_window))
        .groupBy(EVENT_KEY)
        .agg(
            F.sum(n_mentions).alias("n_mentions"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.min(when(n_mentions == col("n_peak"), day)).alias("peak_day"),
            F.min(when(2 * col("n_so_far") >= col("n_all"), day)).alias("half_day"),
            pooled_tone(is_first_day).alias("first_day_tone"),
            pooled_tone(~is_first_day).alias("later_tone"),
        )
    )


def event_top_themes(
    spark: SparkSession, data_dir: str, per_event: int = 5
) -> DataFrame:
    """Return the ``per_event`` most-mentioned themes for each top event."""
    mentions = read_mentions(spark, data_dir)
    top_ids = rank_events(read_events(spark, data_dir), mentions).select(EVENT_KEY)
    top_event_mentions = filter_by_allowlist(
        mentions, broadcast_if_small(top_ids, TOP_EVENTS)
    )
    totals = aggregate_theme_totals(
        top_event_mentions, read_gkg(spark, data_dir), [EVENT_KEY]
    )
    top_themes = top_per_group(
        totals, [EVENT_KEY], [desc("n_mentions"), "theme"], per_event, "theme_rank"
    )
    return top_themes.select(
        EVENT_KEY,
        "theme_rank",
        "theme",
        "n_mentions",
        pooled_mean_tone().alias("avg_tone"),
    )
