"""Sliding-window (n-gram) expressions over word arrays, compatible with whole-stage codegen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode_outer, xxhash64


def explode_positions(df: DataFrame, words_col: str) -> DataFrame:
    """Return one row per ``position`` in ``words_col``. An empty array yields one null position.

    Generated code passes the array by reference, so the cost is linear as long as the array is
    dropped before the next shuffle. Using ``posexplode_outer`` also stops the optimiser from
    inferring a filter that would split each text a second time.
    """
    return df.select("*", posexplode_outer(words_col).alias("position", "_word")).drop(
        "_word"
    )


def window_words(words_col: str, width: int) -> list[Column]:
    """Return the ``width`` words starting at ``position``, with nulls past the end of the array."""
    return [get(words_col, col("position") + offset) for offset in range(width)]


def window_hash(words_col: str, width: int) -> Column:
    """Hash a window's words with its ``width``, so a truncated window differs from a narrower one."""
    return xxhash64(lit(width), *window_words(words_col, width))
