"""Feed archives: Parquet tables that store every raw line with its source file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.sources.feeds import FEEDS, LINES_SCHEMA, Feed
from moodwire.sources.files import read_files
from moodwire.workspace import run_concurrently


def _path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.archive}.parquet"


def read_archive(
    spark: SparkSession, data_dir: str, feed: Feed, year: int | None = None
) -> DataFrame:
    """Read a feed's archived lines, optionally filtered by the ``year`` in the file name."""
    lines = spark.read.schema(LINES_SCHEMA).parquet(_path(data_dir, feed))
    if year is None:
        return lines
    file_name = col("file_name")
    return lines.filter(
        file_name.startswith(str(year)) & file_name.endswith(feed.suffix)
    )


def archive_files(
    spark: SparkSession, input_dir: str, data_dir: str, year: int | None = None
) -> None:
    """Append the lines of raw feed files to the three archives used by raw-line reports."""

    def archive_feed(feed: Feed) -> None:
        read_files(spark, input_dir, feed, year).write.parquet(
            _path(data_dir, feed), "append"
        )

    run_concurrently(spark, archive_feed, FEEDS)
