"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from moodwire.workspace import checkpoint

# For narrow rows (IDs, names, a few numeric columns) this is tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of 64-bit words in a Bloom filter. Each value sets BITS_PER_VALUE bits in one word.
FILTER_WORDS = 1 << 20
BITS_PER_VALUE = 4


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if its row count is within the broadcast limit.

    ``row_count_bound`` is an exact count or a guaranteed upper bound. Larger inputs fall back to a
    shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow ``df``, and add a broadcast hint if it is small enough."""
    df = checkpoint(df)
    return broadcast_if_small(df, df.count())


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a null-safe match in ``right`` on all ``columns``."""
    return _null_safe_join(left, right, columns, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` that :func:`null_safe_semi_join` excludes."""
    return _null_safe_join(left, right, columns, "left_anti")


def apply_bloom_filter(
    df: DataFrame, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Pre-filter ``df`` to rows whose ``columns`` may match a row of ``keys``, without shuffling it.

    The Bloom filter's size is bounded regardless of the number and length of the keys, so a large
    table is always filtered map-side. There are no false negatives. The false positive rate is
    about 1 in 300 at three million keys and 1 in 16 at ten million, so an exact join must follow.
    """
    value_hash = col("_hash")
    word_index = shiftrightunsigned(value_hash, 32) % FILTER_WORDS
    bloom_filter = (
        keys.select(xxhash64(*keys.columns).alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(_bloom_bitmask(value_hash)).alias("_bits"))
    )
    all_bits_set = _bloom_bitmask(value_hash).bitwiseAND(bitwise_not("_bits")) == 0
    # Word indices are unique, so the inner join cannot duplicate rows. The optimiser would push a
    # semi-join below the hash projection and recompute the hash for each bit.
    return (
        df.withColumn("_hash", xxhash64(*columns))
        .join(broadcast(bloom_filter), (word_index == col("_word")) & all_bits_set)
        .drop("_hash", "_word", "_bits")
    )


def _bloom_bitmask(value_hash: Column) -> Column:
    """Build a 64-bit mask, using each of the hash's lowest six-bit groups as a bit position."""
    bit_positions = (
        shiftright(value_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_VALUE)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _null_safe_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    right = right.select(*(col(name).alias(f"_other_{name}") for name in columns))
    join_conditions = [col(name).eqNullSafe(col(f"_other_{name}")) for name in columns]
    return left.join(right, join_conditions, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
