"""Streaming ingestion of the feeds."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from moodwire.operators.joins import union_all
from moodwire.sources.feeds import FEEDS, MENTIONS, Feed
from moodwire.sources.tables import table_path
from moodwire.streaming.job import StreamingJob, OpenFeed, build_parquet_sink
from moodwire.streaming.replay import replay
from moodwire.workspace import make_unique_path


class FeedIngestion(StreamingJob):
    """Parses all three feeds and appends each record, with its file name, to Parquet tables."""

    feeds = FEEDS

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        return {
            feed.name: build_parquet_sink(
                feed.parse(open_feed(feed), keep=["file_name"]),
                table_path(self.folder, feed),
            )
            for feed in self.feeds
        }

    def result(self) -> DataFrame:
        """Return the row count, count of rows without nulls and date range per feed and file."""
        return union_all(map(self._file_summary, self.feeds))

    def _file_summary(self, feed: Feed) -> DataFrame:
        reader = self.spark.read.schema(f"file_name string, {feed.schema}")
        is_complete = reduce(and_, (col(name).isNotNull() for name in feed.columns))
        return (
            reader.parquet(table_path(self.folder, feed))
            .groupBy(lit(feed.name).alias("feed"), "file_name")
            .agg(
                count("*").alias("n_rows"),
                count_if(is_complete).alias("n_complete"),
                F.min(feed.date_column).alias("first_date"),
                F.max(feed.date_column).alias("last_date"),
            )
        )


class DistinctMentions(StreamingJob):
    """Deduplicates mentions and appends the valid ones, with full timestamps, to a table."""

    COLUMNS = {
        "global_event_id": "bigint",
        "mention_time": "timestamp",
        "mention_source_name": "string",
        "mention_identifier": "string",
        "sentence_id": "int",
        "mention_doc_tone": "float",
    }

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        distinct_mentions = MENTIONS.parse_distinct(
            open_feed(MENTIONS), *self.COLUMNS
        ).filter(
            col("global_event_id").isNotNull()
            & col("mention_time").isNotNull()
            & (col("mention_identifier") != "")
        )
        return {
            "mentions": build_parquet_sink(
                distinct_mentions, f"{self.folder}/distinct_mentions"
            )
        }

    def result(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.COLUMNS.items()
        )
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/distinct_mentions"
        )


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive through streaming ingestion and return statistics for each file."""
    return replay(FeedIngestion(spark, make_unique_path(spark, "live")), data_dir)


def stream_distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions and return the valid records, deduplicated."""
    return replay(DistinctMentions(spark, make_unique_path(spark, "live")), data_dir)
