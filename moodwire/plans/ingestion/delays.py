"""Delivery latency of feed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from moodwire.functions.parsing import parse_delivery_time
from moodwire.functions.periods import MINUTE, seconds_between
from moodwire.operators.joins import union_all
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import GKG, MENTIONS

# Timestamp column of each feed whose records include a time of day.
RECORD_TIME_COLUMNS = {MENTIONS: "mention_time", GKG: "crawl_time"}
# 15 minutes, 1 hour, 2 hours, 1 day, 1 week and 30 days.
DELAY_THRESHOLDS_MINUTES = (15, 60, 120, 1440, 10_080, 43_200)


def delivery_delays(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = DELAY_THRESHOLDS_MINUTES
) -> DataFrame:
    """Compute each feed's cumulative delay distribution, to help choose when to publish.

    The delay is the time from a line's record timestamp to its file timestamp. Each line is
    bucketed under the smallest threshold in ``waits`` (minutes) that covers its delay, or under
    null if none does. Lines missing either timestamp are excluded.
    """
    record_times = union_all(
        feed.parse(read_archive(spark, data_dir, feed), time_column, keep=["file_name"])
        .toDF("file_name", "time")
        .withColumn("feed", lit(feed.name))
        for feed, time_column in RECORD_TIME_COLUMNS.items()
    )
    delay = col("delay")
    delay_bucket = coalesce(
        *(when(delay <= minutes * MINUTE, minutes) for minutes in sorted(waits))
    )
    feed_window = Window.partitionBy("feed")
    cumulative_count = F.sum("n_lines").over(
        feed_window.orderBy(asc_nulls_last("within_minutes"))
    )
    return (
        record_times.withColumn("delay", seconds_between("time", parse_delivery_time()))
        .filter(delay.isNotNull())
        .groupBy("feed", delay_bucket.alias("within_minutes"))
        .agg(count("*").alias("n_lines"))
        .withColumn(
            "share_arrived", cumulative_count / F.sum("n_lines").over(feed_window)
        )
    )
