"""Hot key detection and skew handling for joins and aggregations.

Hot keys are detected from a sample, at the cost of one scan of the key column. Sampling affects
only the execution strategy: each row takes exactly one path, and all paths give the same result.
"""

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    xxhash64,
)

log = logging.getLogger(__name__)

# Hot keys are hashed to slots of this many bits, which bounds the size of the broadcast table.
# A cold key that collides with a hot one is simply treated as hot.
SLOT_BITS = 20
# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS = 16
ROWS_PER_PART = 100_000
# More salt buckets than this per shuffle partition would only replicate more lookup rows.
PARTS_PER_PARTITION = 4


def _slot(key_hash: Column | str) -> Column:
    return shiftrightunsigned(key_hash, 64 - SLOT_BITS)


class HotKeys:
    """The values of ``key`` estimated to have over ``max_rows`` rows; falsy if there are none."""

    def __init__(self, df: DataFrame, key: str, max_rows: int | None = None):
        spark = df.sparkSession
        max_rows = max_rows or ROWS_PER_PART
        sample_threshold = min(max_rows, SAMPLED_ROWS)
        max_salts = PARTS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        slots = (
            df.sample(sample_threshold / max_rows, seed=0)
            .groupBy(xxhash64(key).alias("hash"))
            .count()
            .filter(col("count") > sample_threshold)
            .groupBy(_slot("hash"))
            .agg(least(ceil(F.max("count") / sample_threshold), lit(max_salts)))
            .toDF("_slot", "_parts")
            .toArrow()
        )
        log.info(
            "about %d values of %s have over %d rows", slots.num_rows, key, max_rows
        )
        self.key = key
        self._slots = (
            broadcast(spark.createDataFrame(slots)) if slots.num_rows else None
        )

    def __bool__(self) -> bool:
        return self._slots is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into cold-key rows and hot-key rows, in that order."""
        if not self:
            return df, df.limit(0)
        return self._with_slots(df, "left_anti"), self._with_slots(df, "left_semi")

    def aggregate(
        self, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_fn``, a chain of increasingly coarse aggregations that all group by the key.

        Cold keys are shuffled once for the whole chain. Hot keys are shuffled for each aggregation,
        which distributes them across all tasks.
        """
        cold_df, hot_df = self.split(df)
        cold_result = agg_fn(cold_df.repartition(self.key))
        return cold_result.unionByName(agg_fn(hot_df)) if self else cold_result

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join ``df`` with ``lookup``, which has a bounded number of rows per key.

        Each hot key is salted in proportion to its size, and only its lookup rows are replicated.
        AQE cannot handle this skew when ``lookup`` is aggregated by the key, or when a key has few
        input rows but a large join output. The salt hashes the row and its input partition id, so
        duplicate rows are distributed too and a retried task assigns the same salts.
        """
        if not self:
            return df.join(lookup, self.key)
        n_salts = coalesce("_parts", lit(1))
        salt = pmod(xxhash64(spark_partition_id(), *df.columns), n_salts).alias("_salt")
        all_salts = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
        salted = self._with_slots(df, "left").select(*df.columns, salt)
        replicated_lookup = self._with_slots(lookup, "left").select(
            *lookup.columns, all_salts
        )
        return salted.join(replicated_lookup, [self.key, "_salt"]).drop("_salt")

    def _with_slots(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._slots, _slot(xxhash64(self.key)) == col("_slot"), how)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with two-dimensional salting, splitting keys skewed on either side across tasks.

    AQE sees only input size, not join output size. A key with too many output rows gets a salt
    grid: each left row is replicated across one grid row, and each right row across one column.
    """
    spark = left.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_grids = _build_salt_grids(
        left, right, key, PARTS_PER_PARTITION * n_partitions
    ).toArrow()
    if not salt_grids.num_rows:
        return left.join(right, key)
    salt_grids = broadcast(spark.createDataFrame(salt_grids))
    join_keys = [key, "_line", "_column"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts, n_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_col, replica_col)
        )
        salted = df.join(
            salt_grids, _slot(xxhash64(key)) == col("_slot"), "left"
        ).select(
            *df.columns,
            pmod(xxhash64(spark_partition_id(), *df.columns), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_replicas - 1)).alias(replica_col),
        )
        # An explicit partition count stops AQE from coalescing small cells back into one task.
        return salted.repartition(n_partitions, *join_keys)

    salted_left = salt_and_replicate(left.dropna(subset=key), "_line", "_column")
    return salted_left.join(
        salt_and_replicate(right.dropna(subset=key), "_column", "_line"), join_keys
    ).drop(*join_keys[1:])


def _build_salt_grids(
    left: DataFrame, right: DataFrame, key: str, max_cells: int
) -> DataFrame:
    """Size a salt grid for each slot of skewed keys, balancing left and right rows per cell."""
    sample_rate = min(1.0, SAMPLED_ROWS / math.sqrt(ROWS_PER_PART))
    left_sample, right_sample = (
        df.select(key)
        .dropna()
        .sample(sample_rate, seed=0)
        .select(xxhash64(key), lit(side))
        for side, df in enumerate((left, right))
    )
    n_left, n_right = (
        greatest(count_if(col("side") == n) / sample_rate, lit(1)) for n in (0, 1)
    )
    n_cells = least(ceil(n_left * n_right / ROWS_PER_PART), lit(max_cells))
    n_grid_rows = least(ceil(sqrt(n_cells * n_left / n_right)), n_cells)
    return (
        left_sample.union(right_sample)
        .toDF("hash", "side")
        .groupBy("hash")
        .agg(n_grid_rows.alias("lines"), ceil(n_cells / n_grid_rows).alias("columns"))
        .filter(col("lines") * col("columns") > 1)
        .groupBy(_slot("hash"))
        .agg(F.max("lines"), F.max("columns"))
        .toDF("_slot", "_lines", "_columns")
    )
