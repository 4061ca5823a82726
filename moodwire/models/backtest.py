"""Walk-forward backtest of a news tone trading strategy, without look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    date_add,
    explode,
    expr,
    isnull,
    least,
    lit,
    product,
    sequence,
    signum,
    stddev,
    unix_date,
)

from moodwire.functions.periods import month_start
from moodwire.models.market import compute_market_returns, compute_tone_changes
from moodwire.operators.joins import materialize_lookup_table
from moodwire.operators.top import top_per_group
from moodwire.plans.themes.series import DATE_COLUMN
from moodwire.sources.tables import read_gkg, read_mentions, read_returns
from moodwire.workspace import checkpoint

# A series with a standard deviation at or below this threshold is treated as constant.
MIN_SPREAD = 1e-6


def fit_monthly_regressions(
    observations: DataFrame, n_themes: int, min_pairs: int
) -> DataFrame:
    """Regress return on tone change for each month's most correlated themes, using prior data."""
    last_month = lit(observations.agg(F.max("month").cast("string")).first()[0]).cast(
        "date"
    )
    months = sequence(F.min("month"), last_month, expr("INTERVAL 1 MONTH"))
    # A theme remains a candidate in every later month, even months where it has no observations.
    theme_months = observations.groupBy("theme").agg(explode(months).alias("month"))
    theme_window = Window.partitionBy("theme").orderBy(unix_date("month"))
    history_window = theme_window.rangeBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "n": count("move"),
        "mean_move": avg("move"),
        "mean_return": avg("market_return"),
        "move_spread": stddev("move"),
        "return_spread": stddev("market_return"),
        "covariance": covar_samp("move", "market_return"),
    }
    covariance = col("covariance")
    tone_change_stddev = col("move_spread")
    eligible_themes = (
        observations.unionByName(theme_months, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate.over(history_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(isnull("move") & (col("n") >= min_pairs))
        .filter(least(tone_change_stddev, "return_spread") > MIN_SPREAD)
    )
    abs_correlation = F.round(
        F.abs(covariance / (tone_change_stddev * col("return_spread"))), 9
    )
    slope = covariance / (tone_change_stddev * tone_change_stddev)
    return top_per_group(
        eligible_themes, ["month"], [abs_correlation.desc(), "theme"], n_themes
    ).select(
        "month",
        "theme",
        slope.alias("slope"),
        (col("mean_return") - slope * col("mean_move")).alias("intercept"),
    )


def tone_strategy_backtest(
    spark: SparkSession, data_dir: str, n_themes: int = 5, min_pairs: int = 60
) -> DataFrame:
    """Backtest a daily long/short market strategy based on the previous day's tone changes.

    Each month uses the ``n_themes`` themes that have best predicted next-day returns so far, over
    at least ``min_pairs`` days. ``equity`` is the compounded value of one unit, excluding costs.
    """
    market_returns = materialize_lookup_table(
        compute_market_returns(read_returns(spark, data_dir))
    )
    tone_changes = compute_tone_changes(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
    lagged_changes = tone_changes.select(
        "theme", date_add(DATE_COLUMN, 1).alias("trading_day"), "move"
    )
    observations = checkpoint(
        lagged_changes.join(market_returns, "trading_day").withColumn(
            "month", month_start("trading_day")
        )
    )
    forecasts = (
        observations.join(
            materialize_lookup_table(
                fit_monthly_regressions(observations, n_themes, min_pairs)
            ),
            ["month", "theme"],
        )
        .groupBy("trading_day")
        .agg(
            count("*").cast("int").alias("n_themes"),
            avg(col("intercept") + col("slope") * col("move")).alias("forecast"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per trading day.
    cumulative_window = Window.orderBy("trading_day")
    return (
        market_returns.join(materialize_lookup_table(forecasts), "trading_day", "left")
        .withColumn("position", signum("forecast").cast("int"))
        .fillna(0, ["n_themes", "position"])
        .withColumn("strategy_return", col("position") * col("market_return"))
        .withColumn(
            "equity", product(1 + col("strategy_return")).over(cumulative_window)
        )
    )
