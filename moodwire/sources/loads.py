"""Incremental loads into typed tables, with a ledger that tracks loaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.commits import COMPACT_AFTER, CommitLog
from moodwire.sources.feeds import Feed
from moodwire.sources.folders import HadoopFolder
from moodwire.workspace import checkpoint

ROWS, LEDGER = "rows", "ledger"


class IncrementalLoader:
    """Loads each file of a feed exactly once.

    A load writes its rows first, then records its files in the ledger under the same commit label.
    The ledger commit atomically makes the rows visible and marks the files as loaded, so a load
    that fails between the two steps is safely retried.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        if set(HadoopFolder(spark, path).names()) - {ROWS, LEDGER}:
            raise ValueError(f"{path} holds rows that its ledger does not know")
        self.feed = feed
        self.rows = CommitLog(
            spark, f"{path}/{ROWS}", f"file_name string, {feed.schema}"
        )
        self.ledger = CommitLog(spark, f"{path}/{LEDGER}", "file_name string")

    def load(
        self,
        lines: DataFrame,
        max_files: int | None = None,
        listing: DataFrame | None = None,
    ) -> int:
        """Load all pending files, or the oldest ``max_files``, and return the number loaded.

        Pass a ``listing`` of file names to avoid scanning ``lines`` just to discover them.
        """
        files = self.pending_files(lines if listing is None else listing, max_files)
        n_files = files.count()
        if n_files:
            self.record(files, self.store(lines, files))
        return n_files

    def pending_files(
        self, listing: DataFrame, max_files: int | None = None
    ) -> DataFrame:
        file_names = listing.select("file_name").distinct()
        pending = file_names.join(self.ledger.read(), "file_name", "left_anti")
        if max_files is not None:
            pending = pending.orderBy("file_name").limit(max_files)
        return checkpoint(pending)

    def store(self, lines: DataFrame, files: DataFrame) -> str:
        """Parse and write the lines of ``files``, and return the commit label.

        File names start with the delivery timestamp, so a range filter skips older files.
        """
        file_name = col("file_name")
        n_files, min_name, max_name = files.agg(
            count("*"), F.min(file_name), F.max(file_name)
        ).first()
        lines_in_range = lines.filter(file_name.between(min_name, max_name))
        batch_lines = lines_in_range.join(
            broadcast_if_small(files, n_files), "file_name", "left_semi"
        )
        label = f"load-{len(self.rows.commits())}"
        self.rows.append(self.feed.parse(batch_lines, keep=["file_name"]), label)
        return label

    def record(self, files: DataFrame, label: str) -> None:
        """Commit a load to the ledger, compacting periodically to limit the directories read."""
        self.ledger.append(files, label)
        self.ledger.compact(COMPACT_AFTER)

    def table(self) -> DataFrame:
        return self.rows.written_as(self.ledger.labels())
