"""Test whether a theme's tone is a leading indicator of market returns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atanh,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    cume_dist,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from moodwire.functions.tone import (
    pooled_mean_tone,
    pooled_tone,
    sum_totals,
    tone_totals,
)
from moodwire.operators.joins import materialize_lookup_table
from moodwire.operators.theme_join import ARTICLE_KEY, explode_themes, with_theme_lists
from moodwire.plans.themes.series import DATE_COLUMN, compute_daily_tones
from moodwire.sources.tables import read_gkg, read_mentions, read_returns
from moodwire.workspace import checkpoint

TEST_KEY = ["theme", "lag"]
TRAINING_SHARE = 0.7
# A series with variance below this threshold is treated as constant.
MIN_VARIANCE = 1e-12
MAX_CORRELATION = 1 - 1e-12


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean return across securities for each ``trading_day``."""
    grouped_returns = returns.dropna().distinct().groupBy("trading_day", "security_id")
    security_returns = grouped_returns.agg(avg("daily_return").alias("own_return"))
    return security_returns.groupBy("trading_day").agg(
        avg("own_return").alias("market_return")
    )


def compute_tone_changes(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Compute each theme's day-over-day change in mean tone (``move``), using calendar days.

    To avoid look-ahead bias, a mention only gets themes crawled on or before its own date.
    """
    valid_mentions = mentions.dropna(subset=[DATE_COLUMN, "mention_doc_tone"])
    joined = with_theme_lists(
        valid_mentions.groupBy(ARTICLE_KEY, DATE_COLUMN).agg(*tone_totals()),
        gkg,
        by=["gkg_date"],
    )
    as_of_themes = explode_themes(joined.filter(col("gkg_date") <= col(DATE_COLUMN)))
    theme_window = Window.partitionBy("theme").orderBy(DATE_COLUMN)
    is_consecutive = datediff(DATE_COLUMN, F.lag(DATE_COLUMN).over(theme_window)) == 1
    tone_change = when(
        is_consecutive,
        pooled_mean_tone() - F.lag(pooled_mean_tone()).over(theme_window),
    )
    daily_totals = as_of_themes.groupBy("theme", DATE_COLUMN).agg(
        *sum_totals(weight="copies")
    )
    return daily_totals.select("theme", DATE_COLUMN, tone_change.alias("move")).dropna()


def tone_return_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which themes' daily tone changes lead the mean return of all securities.

    Uses only the change on the calendar day before a trading day, because changes over a weekend
    would cancel out.
    """
    market_returns = compute_market_returns(read_returns(spark, data_dir))
    market_returns = materialize_lookup_table(
        market_returns.toDF("trading_day", "daily_return")
    )
    tone_changes = compute_tone_changes(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
    prior_day_changes = tone_changes.join(
        market_returns, date_add(DATE_COLUMN, 1) == col("trading_day"), "left_semi"
    )
    daily_totals = prior_day_changes.withColumns(
        {"tone_sum": col("move"), "n_toned": lit(1)}
    )
    return run_tone_lead_tests(daily_totals, market_returns)


def tone_before_returns(
    spark: SparkSession, data_dir: str, returns_path: str, tone_dir: str | None = None
) -> DataFrame:
    """Test which themes' daily tone leads the returns of an index or a stock.

    ``returns_path`` is a Parquet table with a ``daily_return`` per ``trading_day``.
    """
    return run_tone_lead_tests(
        compute_daily_tones(spark, data_dir, tone_dir), spark.read.parquet(returns_path)
    )


def run_tone_lead_tests(
    daily_totals: DataFrame,
    returns: DataFrame,
    lags: Sequence[int] = (1, 2, 3),
    min_days: int = 30,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test whether tone predicts a future return, for each theme and lag in trading days.

    ``daily_totals`` holds tone totals per ``theme`` and ``mention_time_date``. ``returns`` is a
    single index or stock series with a ``daily_return`` per ``trading_day``.

    The return is regressed on lagged tone, controlling for the return at the same lag so that news
    that only reflects the market is not counted as predictive. The fit uses the first 70% of a
    theme's days. ``q_value`` corrects for multiple testing (Benjamini and Hochberg, 1995), and
    ``predicts`` also requires the effect to have the same sign in the holdout period.

    Themes share articles, so many are predictive only through correlation with another theme.
    ``leads`` marks the strongest predictor and those still significant after controlling for it.
    """
    observations = checkpoint(
        _build_observations(
            daily_totals, _map_trading_sessions(returns, lags), min_days
        )
    )
    is_significant = col("q_value") <= false_discovery_rate
    has_same_sign = col("slope") * col("holdout_correlation") > 0
    tests = with_q_values(_fit_regressions(observations)).withColumn(
        "predicts", is_significant & has_same_sign
    )
    tests = checkpoint(tests)
    strongest = (
        tests.filter("predicts").orderBy(F.abs("t_statistic").desc(), *TEST_KEY).first()
    )
    if strongest is None:
        return tests.withColumn("leads", lit(False))

    is_strongest = (col("theme") == strongest.theme) & (col("lag") == strongest.lag)
    controlled_tests = with_q_values(
        _fit_controlled_regressions(observations, observations.filter(is_strongest))
    )
    controlled_significance = controlled_tests.select(
        *TEST_KEY, is_significant.alias("adds")
    )
    is_leading = col("predicts") & (is_strongest | coalesce("adds", lit(False)))
    return (
        tests.join(controlled_significance, TEST_KEY, "left")
        .withColumn("leads", is_leading)
        .drop("adds")
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the minimum false discovery rate at which each ``p_value`` is significant.

    The unpartitioned windows process one row per test, which is only a few rows per theme.
    """
    adjusted_p_value = col("p_value") / cume_dist().over(Window.orderBy("p_value"))
    adjusted = tests.withColumn("q_value", adjusted_p_value)
    return adjusted.withColumn(
        "q_value", F.min("q_value").over(Window.orderBy(desc("p_value")))
    )


def _map_trading_sessions(returns: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Map each calendar day to a trading day, its return and its forward returns (``later``)."""
    trading_day = col("trading_day")
    # The unpartitioned window stays small because there is one row per trading day.
    date_window = Window.orderBy(trading_day)

    def build_forward_return(lag: int) -> Column:
        return struct(
            lit(lag).alias("lag"),
            lead(trading_day, lag).over(date_window).alias("later_day"),
            lead("own_return", lag).over(date_window).alias("later_return"),
        )

    return (
        returns.dropna(subset=["trading_day", "daily_return"])
        .groupBy(trading_day)
        .agg(avg("daily_return").alias("own_return"))
        .withColumn("later", array(*map(build_forward_return, lags)))
        .withColumn(
            "until", coalesce(lead(trading_day).over(date_window) - 1, trading_day)
        )
        # Map weekends and holidays to the previous session: their news also precedes the next one.
        .withColumn(DATE_COLUMN, explode(sequence(trading_day, "until")))
    )


def _build_observations(
    daily_totals: DataFrame, sessions: DataFrame, min_days: int
) -> DataFrame:
    """Build a row per theme, lag and trading day with ``tone``, both returns and a holdout flag."""
    test_window = Window.partitionBy(*TEST_KEY)
    day_number = row_number().over(test_window.orderBy("trading_day"))
    return (
        daily_totals.join(materialize_lookup_table(sessions), DATE_COLUMN)
        .groupBy("theme", "trading_day", "own_return", "later")
        .agg(pooled_tone().alias("tone"))
        .select("theme", "trading_day", "own_return", "tone", inline("later"))
        .dropna(subset="later_return")
        .withColumn("n_days", count("*").over(test_window).cast("int"))
        .filter(col("n_days") >= min_days)
        .withColumn("is_held_out", day_number > col("n_days") * TRAINING_SHARE)
    )


def _fit_regressions(observations: DataFrame) -> DataFrame:
    """Fit each test's regression on the training period and compute its holdout correlation."""
    holdout_correlation = lead("correlation").over(
        Window.partitionBy(*TEST_KEY).orderBy("is_held_out")
    )
    r = col("correlation")
    t_statistic = (r * sqrt((col("n") - 3) / (1 - r * r))).alias("t_statistic")
    return (
        observations.groupBy(*TEST_KEY, "n_days", "is_held_out")
        .agg(*_partial_regression("later_return", "tone", control="own_return"))
        .withColumn("holdout_correlation", coalesce(holdout_correlation, lit(0.0)))
        .filter(~col("is_held_out") & r.isNotNull())
        .select(
            *TEST_KEY, "n_days", "slope", t_statistic, _p_value(), "holdout_correlation"
        )
    )


def _fit_controlled_regressions(
    observations: DataFrame, control_observations: DataFrame
) -> DataFrame:
    """Compute each test's ``p_value``, controlling for the tone of a single reference test."""
    control_tones = materialize_lookup_table(
        control_observations.select("later_day", col("tone").alias("rival_tone"))
    )
    return (
        observations.join(control_tones, "later_day")
        .groupBy(*TEST_KEY)
        .agg(*_partial_regression("later_return", "tone", control="rival_tone"))
        .dropna(subset="correlation")
        .select(*TEST_KEY, _p_value())
    )


def _partial_regression(y: str, x: str, control: str) -> list[Column]:
    """Return count, slope and correlation aggregates of ``y`` on ``x``, adjusted for ``control``."""

    def partial_covariance(a: str, b: str) -> Column:
        explained_covariance = try_divide(
            covar_pop(a, control) * covar_pop(b, control), var_pop(control)
        )
        return covar_pop(a, b) - coalesce(explained_covariance, lit(0.0))

    var_x = partial_covariance(x, x)
    cov_xy = partial_covariance(x, y)
    var_y = partial_covariance(y, y)
    is_defined = (least(var_x, var_y) >= MIN_VARIANCE) & (count("*") > 4)
    correlation = (
        MAX_CORRELATION * cov_xy / greatest(sqrt(var_x * var_y), F.abs(cov_xy))
    )
    return [
        count("*").alias("n"),
        when(is_defined, cov_xy / var_x).alias("slope"),
        when(is_defined, correlation).alias("correlation"),
    ]


def _p_value() -> Column:
    """Compute the two-sided p-value using Fisher's z-transformation.

    The normal tail approximation is accurate to within 0.3% (Börjesson and Sundberg, 1979).
    """
    z = F.abs(atanh("correlation")) * sqrt(col("n") - 4)
    density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail_probability = density / (0.661 * z + 0.339 * sqrt(z * z + 5.51))
    return least(2 * tail_probability, lit(1.0)).alias("p_value")
