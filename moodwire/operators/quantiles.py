"""Exact quantiles of groups that are too large to sort in one task.

Values are first counted in order-preserving buckets, which allows map-side aggregation. The counts
alone identify the buckets that contain a quantile position. Only those buckets are read again, and
each is sorted independently.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, signum, struct, when

from moodwire.operators.joins import materialize_lookup_table

# A bucket's width is about 9% of its values' magnitude, or at most 2**21 distinct 32-bit floats.
BUCKETS_PER_DOUBLING = 8
# Offset that keeps log2 positive even for the smallest positive double.
EXPONENT_SHIFT = 1100


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``total`` of ``n`` and an interpolated quantile for each probability.

    Each row represents ``n`` occurrences of a finite value in ``value_col``. ``df`` is read twice.
    """
    value = col(value_col).cast("double")
    start = col("start")
    n = col("n")
    positions = {
        name: (col("total") - 1) * prob for name, prob in probabilities.items()
    }
    # A bucket or value covers ``n`` consecutive positions beginning at ``start``.
    borders_quantile = {
        name: (start - 1 < pos) & (pos < start + n) for name, pos in positions.items()
    }

    def interpolate_quantile(name: str) -> Column:
        neighbour = when(borders_quantile[name], value)
        lower, upper = F.min(neighbour), F.max(neighbour)
        return (lower + (upper - lower) * (positions[name] % 1)).alias(name)

    # Nulls compare equal inside a struct, which makes the join on the group key null-safe.
    group_key = struct(*by).alias("group")
    bucketed = df.withColumn("bucket", _log_bucket(value))
    target_buckets = (
        bucketed.groupBy(*by, "bucket")
        .agg(F.sum(n).alias("n"))
        .withColumn("start", _preceding_count(by, "bucket"))
        .withColumn("total", F.sum(n).over(Window.partitionBy(*by)))
        .filter(reduce(or_, borders_quantile.values()))
        .select(group_key, "bucket", "start", "total")
    )
    return (
        bucketed.select("*", group_key)
        .join(materialize_lookup_table(target_buckets), ["group", "bucket"])
        .groupBy(*by, "bucket", "start", "total", value_col)
        .agg(F.sum(n).alias("n"))
        .withColumn("start", start + _preceding_count([*by, "bucket"], value_col))
        .groupBy(*by, "total")
        .agg(*map(interpolate_quantile, probabilities))
    )


def _log_bucket(value: Column) -> Column:
    magnitude = floor((log2(F.abs(value)) + EXPONENT_SHIFT) * BUCKETS_PER_DOUBLING)
    return coalesce(signum(value) * magnitude, lit(0)).cast("int")


def _preceding_count(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*partition_by).orderBy(order_by)) - col(
        "n"
    )
