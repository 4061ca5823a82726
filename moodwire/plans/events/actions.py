"""Coverage tone by directed actor pair and by event type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lag, lead, least

from moodwire.functions.parsing import read_float
from moodwire.functions.periods import month_start
from moodwire.functions.tone import pooled_tone, tone_totals
from moodwire.operators.skew import HotKeys
from moodwire.plans.serving.event_tone import compute_event_avg_tone
from moodwire.sources.tables import read_events, read_mentions


def actor_pair_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly coverage per directed actor pair, along with the tone of the reverse pair."""
    actor1 = col("actor1_name")
    actor2 = col("actor2_name")
    events = read_events(spark, data_dir)
    actor_pairs = (
        events.filter((actor1 != "") & (actor2 != "") & (actor1 != actor2))
        .select("global_event_id", actor1, actor2)
        .distinct()
    )
    coverage = (
        read_mentions(spark, data_dir)
        .filter(col("mention_time_date").isNotNull())
        .groupBy(
            "global_event_id", month_start("mention_time_date").alias("month_start")
        )
        .agg(*tone_totals())
    )
    monthly_stats = (
        HotKeys(events, "global_event_id")
        .join(actor_pairs, coverage)
        .groupBy(actor1, actor2, "month_start")
        .agg(
            count("*").alias("n_events"),
            F.sum("n_mentions").alias("n_mentions"),
            pooled_tone().alias("avg_tone"),
        )
    )
    pair_window = Window.partitionBy(
        least(actor1, actor2), greatest(actor1, actor2), "month_start"
    )
    direction_window = pair_window.orderBy(actor1)
    reverse_tone = coalesce(
        lead("avg_tone").over(direction_window), lag("avg_tone").over(direction_window)
    )
    return monthly_stats.withColumn("reverse_tone", reverse_tone)


def event_type_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's initial tone and Goldstein score to overall mention tone by event type."""
    events = read_events(spark, data_dir)
    records = events.distinct().select(
        "global_event_id",
        "event_root_code",
        "goldstein_scale",
        read_float(col("avg_tone")).alias("feed_tone"),
    )
    mentions_with_tone = read_mentions(spark, data_dir).filter(
        col("mention_doc_tone").isNotNull()
    )
    return (
        HotKeys(events, "global_event_id")
        .join(records, compute_event_avg_tone(mentions_with_tone))
        .groupBy("event_root_code")
        .agg(
            count("*").alias("n_records"),
            avg("goldstein_scale").alias("avg_goldstein"),
            avg("feed_tone").alias("avg_feed_tone"),
            avg("event_avg_tone").alias("avg_mention_tone"),
            avg(F.abs(col("feed_tone") - col("event_avg_tone"))).alias(
                "mean_abs_difference"
            ),
        )
    )
