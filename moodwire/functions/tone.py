"""Additive tone aggregates that can be rolled up without averaging averages.

``n_mentions`` is the row count, ``n_toned`` the non-null tone count, and ``tone_sum`` the sum of
tones. Jobs pre-aggregate mentions to these totals before any join and compute the mean last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

TOTALS_COLUMNS = ("n_mentions", "n_toned", "tone_sum")
TOTALS_SCHEMA = "n_mentions bigint, n_toned bigint, tone_sum double"


def tone_totals() -> list[Column]:
    """Return aggregate expressions that compute tone totals from mention rows."""
    return [
        count("*").alias("n_mentions"),
        count("mention_doc_tone").alias("n_toned"),
        F.sum("mention_doc_tone").alias("tone_sum"),
    ]


def sum_totals(weight: str | None = None) -> list[Column]:
    """Return aggregate expressions that sum totals, weighted by the ``weight`` column if given."""
    return [
        F.sum(col(name) * col(weight) if weight else name).alias(name)
        for name in TOTALS_COLUMNS
    ]


def pooled_mean_tone() -> Column:
    """Compute the mean tone from one row of totals, or null if no mention has a tone."""
    return try_divide("tone_sum", "n_toned")


def pooled_tone(condition: Column | None = None) -> Column:
    """Aggregate a group's totals into a mean tone, optionally filtered by ``condition``."""
    tone_sum = col("tone_sum")
    n_toned = col("n_toned")
    if condition is not None:
        tone_sum = when(condition, tone_sum)
        n_toned = when(condition, n_toned)
    return try_divide(F.sum(tone_sum), F.sum(n_toned))


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(count_col), lit(0))
