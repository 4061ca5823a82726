"""Incremental ingestion that can be safely interrupted and resumed at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import MENTIONS, get_feed
from moodwire.sources.files import list_files, read_files
from moodwire.sources.loads import IncrementalLoader
from moodwire.sources.tables import table_path
from moodwire.workspace import make_unique_path

FILES_PER_DAY = 96


def load_new_files(
    spark: SparkSession,
    feed: str,
    input_dir: str,
    output_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Load a feed's raw files that have not been ingested yet, and return the table.

    All other jobs can use ``output_dir`` as their ``data_dir`` and will see only committed loads.
    """
    feed_spec = get_feed(feed)
    loader = IncrementalLoader(spark, table_path(output_dir, feed_spec), feed_spec)
    lines = read_files(spark, input_dir, feed_spec)
    listing = list_files(spark, input_dir, feed_spec)
    loader.load(lines, max_files, listing)
    return loader.table()


def summarise_files(mentions: DataFrame) -> DataFrame:
    """Return the row counts, average tone and date range of each loaded mention file."""
    return mentions.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count("mention_doc_tone").alias("n_toned"),
        avg("mention_doc_tone").alias("avg_tone"),
        F.min("mention_time_date").alias("first_date"),
        F.max("mention_time_date").alias("last_date"),
    )


def ingest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: load all mention files with a simulated failure, and report on each.

    The first run loads one day of files, then writes another day and stops before committing it.
    The second run resumes, and the third is a no-op.
    """
    path = output_dir or make_unique_path(spark, "mentions")
    lines = read_archive(spark, data_dir, MENTIONS)

    interrupted_loader = IncrementalLoader(spark, path, MENTIONS)
    interrupted_loader.load(lines, FILES_PER_DAY)
    interrupted_loader.store(
        lines, interrupted_loader.pending_files(lines, FILES_PER_DAY)
    )

    IncrementalLoader(spark, path, MENTIONS).load(lines)

    rerun_loader = IncrementalLoader(spark, path, MENTIONS)
    rerun_loader.load(lines)
    return summarise_files(rerun_loader.table())
