"""Ingest one year of raw feed files into three typed Parquet tables.

Loading is a scan and a write with no shuffle. No line is rejected: unparseable values become null
and duplicates are preserved, so the tables account for everything that was delivered.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from moodwire.operators.joins import union_all
from moodwire.session import default_settings
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import EVENTS, FEEDS, GKG, MENTIONS, Feed, get_feed
from moodwire.sources.files import read_files
from moodwire.sources.publisher_names import read_with_publisher_names
from moodwire.sources.tables import read_table, write_year
from moodwire.workspace import make_unique_path, run_concurrently

DEFAULT_YEAR = 2018
# Reads the raw lines from one feed's files for a given year.
LineReader = Callable[[Feed, int], DataFrame]

# Feed files are small and shrink to about a tenth of their size on load. Pack hundreds of them into
# each task to avoid writing small files.
SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "256k",
}


def run_ingestion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    year: int,
    replace: bool = False,
    cut_at_comma: bool = False,
) -> DataFrame:
    """Load one year of all three feeds and return the stored row counts per feed and date.

    The year is determined by the file name only. Rows are appended unless ``replace`` is set, which
    overwrites the year. ``cut_at_comma`` truncates lines at the first comma, as legacy loads did.
    """
    read_lines = partial(read_files, spark, input_dir)
    return ingest_year(spark, read_lines, output_dir, year, replace, cut_at_comma)


def ingest_year(
    spark: SparkSession,
    read_lines: LineReader,
    output_dir: str,
    year: int,
    replace: bool = False,
    cut_at_comma: bool = False,
) -> DataFrame:
    """Load one year like :func:`run_ingestion`, using ``read_lines`` as the source."""

    def load_feed(feed: Feed) -> None:
        rows = feed.parse(read_lines(feed, year), cut_at_comma=cut_at_comma)
        write_year(rows, output_dir, feed, year, replace)

    with default_settings(spark, SCAN_SETTINGS):
        run_concurrently(spark, load_feed, FEEDS)
    dates = union_all(
        read_table(spark, output_dir, feed).select(
            lit(feed.name).alias("feed"), col(feed.date_column).alias("record_date")
        )
        for feed in FEEDS
    )
    return dates.groupBy("feed", "record_date").agg(count("*").alias("n_rows"))


def import_table(
    spark: SparkSession, feed: str, path: str, output_dir: str, year: int
) -> None:
    """Import one year's legacy Parquet table, written with the publisher's column names."""
    feed_spec = get_feed(feed)
    write_year(
        read_with_publisher_names(spark, path, feed_spec),
        output_dir,
        feed_spec,
        year,
        False,
    )


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the ingestion job on the year's files in the archive."""
    output_dir = output_dir or make_unique_path(spark, "tables")
    return ingest_year(spark, partial(read_archive, spark, data_dir), output_dir, year)


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    year: int,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load one year of a feed from the archive into its table, and return the table."""
    output_dir = output_dir or make_unique_path(spark, "tables")
    rows = feed.parse(read_archive(spark, data_dir, feed, year))
    write_year(rows, output_dir, feed, year, replace)
    return read_table(spark, output_dir, feed)


def ingest_mentions(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a year's archived mention lines into the typed mentions table."""
    return ingest_archive(spark, data_dir, MENTIONS, year, output_dir)


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a year's archived event lines into the typed events table."""
    return ingest_archive(spark, data_dir, EVENTS, year, output_dir)


def ingest_gkg(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a year's archived article lines into the typed gkg table, with cleaned themes."""
    return ingest_archive(spark, data_dir, GKG, year, output_dir)


def reload_mentions(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite one year of the mentions table from the archive, leaving other years unchanged."""
    return ingest_archive(spark, data_dir, MENTIONS, year, output_dir, replace=True)


def reload_drill(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Run a recovery drill: load two years of mentions into a new table, then reload the first.

    The reload is idempotent, so the returned table contains each year exactly once.
    """
    output_dir = make_unique_path(spark, "tables")
    for load_year in (year, year + 1):
        ingest_mentions(spark, data_dir, load_year, output_dir)
    return reload_mentions(spark, data_dir, year, output_dir)
