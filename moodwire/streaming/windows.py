"""Streaming tone aggregations over time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when, window
from pyspark.sql.streaming import DataStreamWriter

from moodwire.functions.parsing import parse_delivery_time
from moodwire.functions.periods import HOUR, period_start, seconds_between
from moodwire.sources.commits import UpsertTable
from moodwire.sources.feeds import LINES_SCHEMA, MENTIONS
from moodwire.streaming.job import (
    StreamingJob,
    OpenFeed,
    build_foreach_batch_sink,
    build_parquet_sink,
)
from moodwire.streaming.replay import replay
from moodwire.workspace import make_unique_path


class SlidingTone(StreamingJob):
    """Maintains each source's volume and tone over one-hour windows sliding every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark,
            f"{folder}/sliding_tone",
            "mention_source_name string, window_start timestamp, n_mentions bigint, "
            "avg_tone double",
            key=["mention_source_name", "window_start"],
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        source = "mention_source_name"
        time = "mention_time"
        tone = "mention_doc_tone"
        window_stats = (
            MENTIONS.parse(open_feed(MENTIONS), source, time, tone)
            .filter(col(source) != "")
            .groupBy(source, window(time, "1 hour", "15 minutes"))
            .agg(count("*").alias("n_mentions"), avg(tone).alias("avg_tone"))
            .withColumn("window_start", col("window.start"))
        )
        return {
            "windows": build_foreach_batch_sink(
                window_stats, self.table, self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyTone(StreamingJob):
    """Maintains a global hourly tone that is final ``grace`` seconds after the hour ends.

    Lateness is based on the file's delivery timestamp rather than processing time, so replays are
    deterministic. Late records are counted separately and written to their own table.
    """

    def __init__(self, spark: SparkSession, folder: str, grace: int = HOUR):
        super().__init__(spark, folder)
        self.grace = grace
        self.table = UpsertTable(
            spark,
            f"{folder}/hourly_tone",
            "hour_start timestamp, n_on_time bigint, n_late bigint, avg_tone double, "
            "avg_tone_with_late double",
            key=["hour_start"],
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        lines = open_feed(MENTIONS)
        is_late = col("is_late")
        tone = col("mention_doc_tone")
        delay = seconds_between("hour_start", parse_delivery_time())
        flagged_mentions = (
            MENTIONS.parse(
                lines, "mention_time", "mention_doc_tone", keep=lines.columns
            )
            .withColumn("hour_start", period_start("mention_time", HOUR))
            .withColumn("is_late", delay >= HOUR + self.grace)
            .filter(is_late.isNotNull())
        )
        hourly_stats = flagged_mentions.groupBy("hour_start").agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(is_late).alias("n_late"),
            avg(when(~is_late, tone)).alias("avg_tone"),
            avg(tone).alias("avg_tone_with_late"),
        )
        late_lines = flagged_mentions.filter(is_late).select(*lines.columns)
        return {
            "hours": build_foreach_batch_sink(
                hourly_stats, self.table, self.table.upsert
            ),
            "late_lines": build_parquet_sink(late_lines, f"{self.folder}/late_lines"),
        }

    def late_lines(self) -> DataFrame:
        return self.spark.read.schema(LINES_SCHEMA).parquet(f"{self.folder}/late_lines")

    def result(self) -> DataFrame:
        return self.table.read()


def stream_sliding_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions and return the one-hour moving average tone per source."""
    return replay(SlidingTone(spark, make_unique_path(spark, "live")), data_dir)


def stream_hourly_tone_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions and return the hourly tone, with and without late records."""
    return replay(HourlyTone(spark, make_unique_path(spark, "live")), data_dir)
