"""Base class and sinks for streaming jobs: startup, checkpoint recovery and exactly-once writes.

Records can arrive months late and must not be dropped, so no job sets a watermark. State is stored
off-heap in RocksDB, and every result is independent of arrival order and batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.session import default_settings
from moodwire.sources.commits import CommitLog
from moodwire.sources.feeds import MENTIONS, Feed

# Opens a feed as a streaming DataFrame of raw lines.
OpenFeed = Callable[[Feed], DataFrame]

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Chained stateful operators only drop rows when there is a watermark, and no job sets one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}
# Jobs share the session config, so one job must not restore it while another is starting.
_START_LOCK = Lock()


class StreamingJob(ABC):
    """A group of streaming queries that store their tables and checkpoints under ``folder``."""

    feeds: tuple[Feed, ...] = (MENTIONS,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name and ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def start(
        self, open_feed: OpenFeed, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _START_LOCK, default_settings(self.spark, STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in self.writers(open_feed).items()
            ]

    def run(self, open_feed: OpenFeed, every: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped too."""
        queries = self.start(open_feed, every)
        try:
            while not all([query.awaitTermination(5) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


def build_foreach_batch_sink(
    stream: DataFrame, table: CommitLog, write_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build an idempotent sink that commits to ``table`` through ``write_fn(batch, label)``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label in table.labels():
            # The batch is being retried after a failure. It must still run to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_fn(batch, label)

    return stream.writeStream.outputMode("update").foreachBatch(write_batch)


def build_parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    return stream.writeStream.format("parquet").option("path", path)
