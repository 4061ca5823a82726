"""Approximate heavy hitters among articles, events and sources, in one pass with bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, inline, spark_partition_id

from moodwire.sources.tables import read_mentions

DIMENSIONS = {
    "article": "mention_identifier",
    "event": "global_event_id",
    "source": "mention_source_name",
}
# Number of per-partition sketches combined by each intermediate merge, before the final merge.
MERGE_FAN_IN = 512


def approx_top_mentions(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return all values in at least ``1 / one_in`` of mentions, and none below half that frequency.

    A frequent-items sketch that tracks ``k`` values has an error below ``3.5 / k`` of the rows.
    With ``k = 16 * one_in`` that is less than a quarter of the target frequency, so a threshold at
    three quarters of the target satisfies both guarantees.
    """
    max_items_tracked = 16 * one_in
    dimension_values = read_mentions(spark, data_dir).select(
        *(col(column).cast("string").alias(name) for name, column in DIMENSIONS.items())
    )
    partial_sketches = (
        dimension_values.unpivot([], list(DIMENSIONS), "dimension", "item")
        .filter(col("item").isNotNull())
        .groupBy("dimension", floor(spark_partition_id() / MERGE_FAN_IN))
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("n"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    return (
        merged_sketches.select("dimension", top_items, "n_total")
        .filter(col("count") >= 0.75 * col("n_total") / one_in)
        .withColumnRenamed("count", "n_estimated")
    )
