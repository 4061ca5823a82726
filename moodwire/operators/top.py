"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return each group's first ``n`` rows sorted by ``order_by``, ranked from 1 in ``rank_col``.

    For ``n`` up to 1000 Spark applies the limit before the shuffle too, so a skewed group shuffles
    at most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
