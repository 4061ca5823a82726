"""Per-theme time series models of daily tone. Each theme has at most one row per day."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
)

from moodwire.operators.top import top_per_group
from moodwire.plans.themes.series import DATE_COLUMN, compute_daily_tones

SMOOTHING_RATES = (0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
# RMSE values within this tolerance are tied; ties resolve to the lowest smoothing rate.
TIE_MARGIN = 1e-9


def smoothed_forecast(
    daily_tones: DataFrame,
    smoothing_rates: Sequence[float] = SMOOTHING_RATES,
    min_days: int = 10,
) -> DataFrame:
    """Forecast each theme by exponential smoothing, choosing ``alpha`` by lowest one-step RMSE."""
    tones = sort_array(collect_list(struct(DATE_COLUMN, "avg_tone")))["avg_tone"]
    series = daily_tones.groupBy("theme").agg(
        count("*").alias("n_days"),
        F.max(DATE_COLUMN).alias("last_day"),
        tones.alias("tones"),
    )

    def build_state(level: Column, squared_error_sum: Column) -> Column:
        return struct(level.alias("level"), squared_error_sum.alias("squares"))

    def update_state(state: Column, tone: Column) -> Column:
        error = tone - state["level"]
        return build_state(
            state["level"] + col("alpha") * error, state["squares"] + error * error
        )

    fits = (
        series.where(col("n_days") >= min_days)
        .withColumn("alpha", explode(lit(list(smoothing_rates))))
        .withColumn(
            "fit",
            aggregate("tones", build_state(get("tones", 0), lit(0.0)), update_state),
        )
        .withColumn("rmse", sqrt(col("fit.squares") / (col("n_days") - 1)))
        .withColumn("least", F.min("rmse").over(Window.partitionBy("theme")))
    )
    tied_fits = fits.where(col("rmse") <= col("least") + TIE_MARGIN)
    best_fits = top_per_group(tied_fits, ["theme"], ["alpha"], 1)
    forecast = col("fit.level").alias("forecast_tone")
    return best_fits.select("theme", "n_days", "last_day", "alpha", "rmse", forecast)


def theme_tone_forecast(
    spark: SparkSession, data_dir: str, tone_dir: str | None = None
) -> DataFrame:
    """Forecast the next daily tone of every theme with at least ten days of history."""
    return smoothed_forecast(compute_daily_tones(spark, data_dir, tone_dir))


def find_change_points(values: np.ndarray, penalty: float) -> list[int]:
    """Return the segment boundaries that minimise squared error plus ``penalty`` per segment.

    Finds the exact solution by optimal partitioning (Jackson et al., 2005).
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    cost = np.zeros(len(prefix_sums))
    best_start = np.zeros(len(prefix_sums), dtype=int)
    for end in range(1, len(prefix_sums)):
        # The total sum of squares is constant, so only the part explained by segment means matters.
        candidate_costs = cost[:end] - (
            prefix_sums[end] - prefix_sums[:end]
        ) ** 2 / np.arange(end, 0, -1)
        best_start[end] = candidate_costs.argmin()
        cost[end] = candidate_costs[best_start[end]] + penalty
    bounds = [len(values)]
    while bounds[-1]:
        bounds.append(int(best_start[bounds[-1]]))
    return bounds[::-1]


def detect_regimes(daily_tones: DataFrame, penalty: float = 50.0) -> DataFrame:
    """Segment each theme's daily tones into consecutive regimes with a constant mean."""

    def segment_series(theme_pdf: pd.DataFrame) -> pd.DataFrame:
        theme_pdf = theme_pdf.sort_values(DATE_COLUMN)
        dates = theme_pdf[DATE_COLUMN].to_numpy()
        tones = theme_pdf["avg_tone"].to_numpy()
        bounds = np.array(find_change_points(tones, penalty))
        return pd.DataFrame(
            {
                "theme": theme_pdf["theme"].iloc[0],
                "first_day": dates[bounds[:-1]],
                "last_day": dates[bounds[1:] - 1],
                "n_days": np.diff(bounds),
                "regime_tone": np.add.reduceat(tones, bounds[:-1]) / np.diff(bounds),
            }
        )

    schema = (
        "theme string, first_day date, last_day date, n_days int, regime_tone double"
    )
    return (
        daily_tones.select("theme", DATE_COLUMN, "avg_tone")
        .groupBy("theme")
        .applyInPandas(segment_series, schema)
    )


def tone_regimes(
    spark: SparkSession, data_dir: str, tone_dir: str | None = None
) -> DataFrame:
    """Return the date range and mean tone of each regime for every top theme."""
    return detect_regimes(compute_daily_tones(spark, data_dir, tone_dir, top_only=True))
