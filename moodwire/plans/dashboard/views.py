"""The dashboard's charts of tone by source, over time and overall."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    rank,
    sequence,
    try_divide,
    when,
)

from moodwire.functions.tone import TOTALS_COLUMNS, pooled_mean_tone
from moodwire.plans.serving.theme_tone import listed_totals
from moodwire.sources.tables import read_mentions


def _mean_tone_over(window: WindowSpec) -> Column:
    return try_divide(F.sum("tone_sum").over(window), F.sum("n_toned").over(window))


def topic_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and tone per top source and top theme, along with the theme's overall tone."""
    theme_window = Window.partitionBy("theme")
    return listed_totals(spark, data_dir, "mention_source_name").select(
        "theme",
        "mention_source_name",
        "n_mentions",
        pooled_mean_tone().alias("avg_tone"),
        _mean_tone_over(theme_window).alias("theme_avg_tone"),
        rank().over(theme_window.orderBy(desc("n_mentions"))).alias("volume_rank"),
    )


def compute_moving_average_tone(daily_totals: DataFrame) -> DataFrame:
    """Fill in each theme's missing dates and add mention-weighted moving averages of tone."""
    day = col("mention_time_date")
    theme_window = Window.partitionBy("theme")
    fill_end_date = coalesce(
        date_sub(lead(day).over(theme_window.orderBy(day)), 1), day
    )
    gap_filled = (
        daily_totals.filter(day.isNotNull())
        .withColumn("until", fill_end_date)
        .withColumn("calendar_day", explode(sequence(day, "until")))
        .withColumns(
            {
                name: when(col("calendar_day") == day, col(name))
                for name in TOTALS_COLUMNS
            }
        )
    )
    running_window = theme_window.orderBy("calendar_day")
    return gap_filled.select(
        "theme",
        "calendar_day",
        coalesce("n_mentions", lit(0)).alias("n_mentions"),
        pooled_mean_tone().alias("avg_tone"),
        _mean_tone_over(running_window.rowsBetween(-6, 0)).alias("tone_7d"),
        _mean_tone_over(running_window.rowsBetween(-27, 0)).alias("tone_28d"),
        last(pooled_mean_tone(), ignorenulls=True)
        .over(running_window)
        .alias("latest_tone"),
    )


def tone_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily tone series per top theme, with 7- and 28-day moving averages."""
    return compute_moving_average_tone(
        listed_totals(spark, data_dir, "mention_time_date")
    )


def tone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unit-width histogram of mention tone. The global windows see only one row per bin."""
    mentions_with_tone = read_mentions(spark, data_dir).dropna(
        subset="mention_doc_tone"
    )
    bins = mentions_with_tone.groupBy(
        floor("mention_doc_tone").alias("tone_bin")
    ).count()
    total_count = F.sum("count").over(Window.partitionBy())
    return bins.select(
        "tone_bin",
        col("count").alias("n_mentions"),
        (col("count") / total_count).alias("share"),
        (F.sum("count").over(Window.orderBy("tone_bin")) / total_count).alias(
            "cumulative_share"
        ),
    )
