"""Pairwise Pearson correlations for a bounded number of time series with missing observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    sqrt,
    struct,
    try_divide,
    when,
)

MOMENTS = ("n", "a", "b", "aa", "bb", "ab")


def pairwise_correlation(
    df: DataFrame,
    series_column: str,
    time_column: str,
    value_column: str,
    min_stddev: float,
) -> DataFrame:
    """Compute ``n_common`` and ``correlation`` for each pair ``series_a`` < ``series_b``.

    Only timestamps present in both series are used. Each task computes partial moments with matrix
    products, and Spark sums them by pair. The correlation is null if either standard deviation is
    below ``min_stddev``.
    """
    point = struct(col(series_column).alias("series"), col(value_column).alias("value"))
    schema = "series_a string, series_b string, " + ", ".join(
        f"{m} double" for m in MOMENTS
    )
    moment_sums = (
        df.groupBy(time_column)
        .agg(collect_list(point).alias("points"))
        .select("points")
        .mapInArrow(_compute_moments, schema)
        .groupBy("series_a", "series_b")
        .agg(*(F.sum(moment).alias(moment) for moment in MOMENTS))
    )

    def covariance(x: str, y: str) -> Column:
        return try_divide(col(x + y) - col(x) * col(y) / col("n"), col("n") - 1)

    variance_a = covariance("a", "a")
    variance_b = covariance("b", "b")
    correlation = covariance("a", "b") / sqrt(variance_a * variance_b)
    return moment_sums.select(
        "series_a",
        "series_b",
        col("n").cast("bigint").alias("n_common"),
        when(least(variance_a, variance_b) >= min_stddev**2, correlation).alias(
            "correlation"
        ),
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points_by_time = batch.column("points")
        series, values = points_by_time.flatten().flatten()
        names = series.unique().sort()
        indices = (
            points_by_time.value_parent_indices().to_numpy(),
            pc.index_in(series, names).to_numpy(),
        )
        observed_mask, x = np.zeros((2, len(points_by_time), len(names)))
        observed_mask[indices], x[indices] = 1, values.to_numpy()
        n = observed_mask.T @ observed_mask
        sums = x.T @ observed_mask
        sum_squares = (x * x).T @ observed_mask
        a, b = np.nonzero(np.triu(n, 1))
        moments = (
            n[a, b],
            sums[a, b],
            sums[b, a],
            sum_squares[a, b],
            sum_squares[b, a],
            (x.T @ x)[a, b],
        )
        yield pa.record_batch(
            [names.take(a), names.take(b), *moments],
            names=["series_a", "series_b", *MOMENTS],
        )
