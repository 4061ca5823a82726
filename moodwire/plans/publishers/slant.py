"""Tone bias and tone distribution per news source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from moodwire.functions.tone import pooled_mean_tone, tone_totals
from moodwire.operators.effects import fit_rater_effects
from moodwire.operators.quantiles import exact_quantiles
from moodwire.sources.tables import read_mentions

BOX_PLOT_QUANTILES = {
    "min_tone": 0.0,
    "q1": 0.25,
    "q2": 0.5,
    "q3": 0.75,
    "max_tone": 1.0,
}


def aggregate_source_event_tone(mentions: DataFrame) -> DataFrame:
    """Aggregate tone totals and mean tone (``view``) per event and non-empty source name.

    Even a hot event has only one row per source here, so per-event window partitions stay small.
    """
    valid_mentions = mentions.filter(
        col("global_event_id").isNotNull()
        & col("mention_doc_tone").isNotNull()
        & (col("mention_source_name") != "")
    )
    totals = valid_mentions.groupBy("global_event_id", "mention_source_name").agg(
        *tone_totals()
    )
    return totals.withColumn("view", pooled_mean_tone())


def source_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's average tone deviation from other sources covering the same events.

    The leave-one-out mean subtracts the source's tone from the event total, avoiding a self-join.
    """
    event_window = Window.partitionBy("global_event_id")
    source_tone = col("view")
    leave_one_out_mean = try_divide(
        F.sum(source_tone).over(event_window) - source_tone,
        count("*").over(event_window) - 1,
    )
    return (
        aggregate_source_event_tone(read_mentions(spark, data_dir))
        .withColumn("gap", source_tone - leave_one_out_mean)
        .filter(col("gap").isNotNull())
        .groupBy("mention_source_name")
        .agg(
            count("*").alias("n_events"),
            avg("gap").alias("bias"),
            avg(F.abs("gap")).alias("mean_abs_gap"),
        )
    )


def adjusted_source_tone(
    spark: SparkSession, data_dir: str, penalty: float = 5.0, tolerance: float = 0.005
) -> DataFrame:
    """Estimate each source's effect on tone, controlling for the events it covers."""
    ratings = (
        aggregate_source_event_tone(read_mentions(spark, data_dir))
        .select("global_event_id", "mention_source_name", "n_toned", "tone_sum")
        .toDF("subject", "rater", "n", "score_sum")
    )
    return fit_rater_effects(ratings, penalty, tolerance).select(
        col("rater").alias("mention_source_name"),
        col("n").alias("n_toned"),
        (col("score_sum") / col("n")).alias("avg_tone"),
        col("effect").alias("source_effect"),
    )


def source_tone_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of tone for every source, however large."""
    mentions_with_tone = read_mentions(spark, data_dir).dropna(
        subset="mention_doc_tone"
    )
    quantiles = exact_quantiles(
        mentions_with_tone.withColumn("n", lit(1)),
        ["mention_source_name"],
        "mention_doc_tone",
        BOX_PLOT_QUANTILES,
    )
    return quantiles.withColumnRenamed("total", "n_toned")
