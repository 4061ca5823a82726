"""Monthly theme summaries: approximate reach and tone distribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    when,
    xxhash64,
)

from moodwire.functions.periods import month_start
from moodwire.operators.quantiles import exact_quantiles
from moodwire.operators.skew import HotKeys
from moodwire.operators.theme_join import (
    explode_themes,
    compact_theme_lists,
    with_themes,
)
from moodwire.sources.tables import read_gkg, read_mentions, write_result
from moodwire.workspace import checkpoint

SKETCHES_TABLE = "reach_sketches"
# 2**13 registers give a standard error of 1.15% in at most 8 KB.
SKETCH_BITS = 13
REACH_COLUMNS = {
    "articles": "mention_identifier",
    "sources": "mention_source_name",
    "events": "global_event_id",
}
TONE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Approximate number of mentions per salt bucket when joining an article's tones to its themes.
MENTIONS_PER_PART = 10_000


def _with_month_start(mentions: DataFrame) -> DataFrame:
    dated_mentions = mentions.filter(col("mention_time_date").isNotNull())
    return dated_mentions.withColumn("month_start", month_start("mention_time_date"))


def build_reach_sketches(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Compute ``n_mentions`` and article, source and event HyperLogLog sketches per theme and month.

    Mentions are pre-aggregated into sketches per article, so a live page that mentions millions of
    events enters the join as one row of bounded size.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, SKETCH_BITS)

    article_sketches = (
        _with_month_start(mentions)
        .groupBy("mention_identifier", "month_start")
        .agg(
            count("*").alias("n"),
            *(build_sketch(REACH_COLUMNS[name]).alias(name) for name in REACH_COLUMNS),
        )
    )
    return (
        with_themes(article_sketches, gkg)
        .groupBy("theme", "month_start")
        .agg(
            F.sum(col("n") * col("copies")).alias("n_mentions"),
            *(hll_union_agg(name).alias(name) for name in REACH_COLUMNS),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Replace the three sketch columns with their distinct count estimates."""
    # Union each sketch with itself to make the estimate independent of insertion order.
    estimates = {
        f"n_{name}": hll_sketch_estimate(hll_union(name, name))
        for name in REACH_COLUMNS
    }
    return sketches.withColumns(estimates).drop(*REACH_COLUMNS)


def estimate_reach_between(
    sketches: DataFrame, first_month: date = date.min, last_month: date = date.max
) -> DataFrame:
    """Estimate each theme's reach over a range of months, using only the stored sketches."""
    merged_sketches = (
        sketches.filter(col("month_start").between(str(first_month), str(last_month)))
        .groupBy("theme")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            *(hll_union_agg(name).alias(name) for name in REACH_COLUMNS),
        )
    )
    return estimate_reach(merged_sketches)


def approx_theme_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the monthly sketches and estimate theme reach per month and overall (null month)."""
    sketches = build_reach_sketches(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
    stored = write_result(sketches, SKETCHES_TABLE, output_dir)
    return estimate_reach(stored).unionByName(
        estimate_reach_between(stored), allowMissingColumns=True
    )


def stored_theme_reach(
    spark: SparkSession, sketches_dir: str, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each theme's reach over a range of months from the reach job's output directory."""
    return estimate_reach_between(
        spark.read.parquet(f"{sketches_dir}/{SKETCHES_TABLE}"), first_month, last_month
    )


def theme_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail tone quantiles per theme and month, to show the spread a mean hides.

    Spark's quantile sketches do not support weights and would require materializing every theme
    row. Instead, exact quantiles are computed from each article's distinct tones, weighted by
    count. A live page can have any number of distinct tones, so hot keys are split across tasks.
    """
    group_cols = ["mention_identifier", "month_start"]
    tone_col = "mention_doc_tone"
    mentions = _with_month_start(read_mentions(spark, data_dir)).dropna(
        subset=[*group_cols, tone_col]
    )
    tone_counts = mentions.groupBy(*group_cols, tone_col).agg(count("*").alias("n"))
    joined = (
        HotKeys(mentions, "mention_identifier", MENTIONS_PER_PART)
        .join(tone_counts, compact_theme_lists(read_gkg(spark, data_dir)))
        .select(
            "month_start", tone_col, "themes", (col("n") * col("copies")).alias("n")
        )
    )
    exploded = explode_themes(checkpoint(joined))
    quantiles = exact_quantiles(
        exploded, ["theme", "month_start"], tone_col, TONE_QUANTILES
    )
    return quantiles.withColumnRenamed("total", "n_toned")
