"""Daily tone time series per theme: anomalies, negative streaks, correlation, point-in-time tone.

Each series has one row per day regardless of mention volume, so windows partitioned by theme stay
small. If ``tone_dir`` (the output directory of the daily tone refresh) is given, reports read the
precomputed series from there instead of joining mentions and articles again.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    last,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
)

from moodwire.functions.themes import distinct_items
from moodwire.functions.tone import pooled_mean_tone, pooled_tone, tone_totals
from moodwire.operators.correlation import pairwise_correlation
from moodwire.operators.joins import union_all
from moodwire.operators.theme_join import (
    ARTICLE_KEY,
    filter_by_allowlist,
    collect_theme_sets,
    aggregate_theme_totals,
)
from moodwire.plans.maintenance.daily_tone import get_totals_table
from moodwire.plans.rankings.lists import THEMES
from moodwire.sources.tables import read_gkg, read_mentions

DATE_COLUMN = "mention_time_date"
# A series with a standard deviation at or below this threshold is treated as constant.
MIN_STDDEV = 0.001


def compute_daily_tones(
    spark: SparkSession,
    data_dir: str,
    tone_dir: str | None = None,
    top_only: bool = False,
) -> DataFrame:
    """Return ``n_toned``, ``tone_sum`` and ``avg_tone`` per theme and day, across all sources."""
    gkg = read_gkg(spark, data_dir)
    themes = THEMES.members(gkg) if top_only else None
    if tone_dir is None:
        mentions = read_mentions(spark, data_dir).dropna(
            subset=[DATE_COLUMN, "mention_doc_tone"]
        )
        totals = aggregate_theme_totals(mentions, gkg, [DATE_COLUMN], themes)
    else:
        totals_table = get_totals_table(spark, tone_dir)
        if not totals_table.commits():
            raise ValueError(f"{tone_dir} holds no daily tone table")
        valid_totals = totals_table.read().filter(
            col(DATE_COLUMN).isNotNull() & (col("n_toned") > 0)
        )
        totals = filter_by_allowlist(valid_totals, themes)
    return totals.select(
        "theme",
        DATE_COLUMN,
        "n_toned",
        "tone_sum",
        pooled_mean_tone().alias("avg_tone"),
    )


def theme_daily_article_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's daily mean tone and its standard error, weighting articles equally.

    The serving tables count an article once per mentioned event and per crawl, so a single
    live-updated page can dominate a day's tone. Averaging per article first prevents that.
    """
    article_tones = (
        read_mentions(spark, data_dir)
        .dropna(subset=[DATE_COLUMN, "mention_doc_tone"])
        .groupBy(ARTICLE_KEY, DATE_COLUMN)
        .agg(avg("mention_doc_tone").alias("tone"))
    )
    return (
        article_tones.join(
            collect_theme_sets(read_gkg(spark, data_dir)).toDF(ARTICLE_KEY, "themes"),
            ARTICLE_KEY,
        )
        .withColumn("theme", explode("themes"))
        .groupBy("theme", DATE_COLUMN)
        .agg(
            count("*").alias("n_articles"),
            avg("tone").alias("avg_tone"),
            (stddev_samp("tone") / sqrt(count("*"))).alias("standard_error"),
        )
    )


def detect_tone_anomalies(
    daily_tones: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days with an absolute z-score of at least ``z_threshold`` against a trailing window."""
    baseline_window = Window.partitionBy("theme").orderBy(unix_date(DATE_COLUMN))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    with_baseline = daily_tones.select(
        "theme",
        DATE_COLUMN,
        "n_toned",
        "avg_tone",
        avg("avg_tone").over(baseline_window).alias("baseline_mean"),
        stddev_samp("avg_tone").over(baseline_window).alias("baseline_sd"),
        count("*").over(baseline_window).alias("n_days"),
    )
    z_score = try_divide(col("avg_tone") - col("baseline_mean"), "baseline_sd")
    return (
        with_baseline.filter(
            (col("n_days") >= min_days) & (col("baseline_sd") > MIN_STDDEV)
        )
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") >= z_threshold)
        .drop("n_days")
    )


def theme_tone_shocks(
    spark: SparkSession, data_dir: str, tone_dir: str | None = None
) -> DataFrame:
    """Report days on which a theme's tone deviates sharply from its previous four weeks."""
    return detect_tone_anomalies(compute_daily_tones(spark, data_dir, tone_dir))


def find_negative_streaks(daily_tones: DataFrame, min_days: int = 3) -> DataFrame:
    """Return maximal streaks of at least ``min_days`` consecutive days with negative tone."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date(DATE_COLUMN) - row_number().over(
        Window.partitionBy("theme").orderBy(DATE_COLUMN)
    )
    streaks = (
        daily_tones.filter(col("avg_tone") < 0)
        .withColumn("run", streak_id)
        .groupBy("theme", "run")
        .agg(
            F.min(DATE_COLUMN).alias("first_day"),
            F.max(DATE_COLUMN).alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("n_toned").alias("n_toned"),
            pooled_tone().alias("avg_tone"),
            F.min("avg_tone").alias("worst_tone"),
        )
    )
    return streaks.filter(col("n_days") >= min_days).drop("run")


def negative_tone_spells(
    spark: SparkSession, data_dir: str, tone_dir: str | None = None
) -> DataFrame:
    """Report streaks of at least three consecutive days on which a theme's tone is negative."""
    return find_negative_streaks(compute_daily_tones(spark, data_dir, tone_dir))


def theme_tone_correlation(
    spark: SparkSession, data_dir: str, tone_dir: str | None = None, min_days: int = 14
) -> DataFrame:
    """Compute the daily tone correlation for each pair of top themes over their shared days."""
    daily_tones = compute_daily_tones(spark, data_dir, tone_dir, top_only=True)
    pairs = pairwise_correlation(
        daily_tones, "theme", DATE_COLUMN, "avg_tone", MIN_STDDEV
    )
    correlations = pairs.toDF("theme_a", "theme_b", "n_days", "correlation")
    return correlations.filter(col("n_days") >= min_days)


def compute_point_in_time_tone(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Compute daily theme tone, matching each mention to the latest crawl on or before its date.

    The as-of join avoids materializing mention-crawl pairs. Both inputs are aggregated to one row
    per article and day and unioned, then the theme list is forward-filled within each article.
    """
    has_keys = col(ARTICLE_KEY).isNotNull() & col(DATE_COLUMN).isNotNull()
    crawls = (
        gkg.withColumnsRenamed(
            {"document_identifier": ARTICLE_KEY, "gkg_date": DATE_COLUMN}
        )
        .filter(has_keys)
        .groupBy(ARTICLE_KEY, DATE_COLUMN)
        .agg(F.max("themes").alias("themes"))
    )
    mention_totals = (
        mentions.filter(has_keys).groupBy(ARTICLE_KEY, DATE_COLUMN).agg(*tone_totals())
    )
    as_of_window = Window.partitionBy(ARTICLE_KEY).orderBy(DATE_COLUMN)
    return (
        union_all([crawls, mention_totals])
        .withColumn("themes", last("themes", ignorenulls=True).over(as_of_window))
        .filter(col("n_mentions").isNotNull())
        .withColumn("theme", explode(distinct_items("themes")))
        .groupBy("theme", DATE_COLUMN)
        .agg(F.sum("n_mentions").alias("n_mentions"), pooled_tone().alias("avg_tone"))
    )


def theme_tone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily theme tone for backtesting, without look-ahead bias from later crawls."""
    return compute_point_in_time_tone(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
