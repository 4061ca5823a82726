"""Read headerless feed files from a local directory or an object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodwire.sources.feeds import Feed

STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": str(8 * 1024**3),
    # By default, a stream ignores files modified more than a week before the newest file.
    "maxFileAge": "36500d",
}


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", col("value").alias("raw_line"))


def read_files(
    spark: SparkSession, folder: str, feed: Feed, year: int | None = None
) -> DataFrame:
    """Read a feed's lines recursively from ``folder``, opening only files for ``year`` if given."""
    reader = spark.read.options(
        pathGlobFilter=feed.file_pattern(year), recursiveFileLookup=True
    )
    return _select_raw_lines(reader.text(folder))


def list_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Recursively list the ``file_name`` of each feed file in ``folder`` without opening it."""
    reader = spark.read.options(
        pathGlobFilter=feed.file_pattern(), recursiveFileLookup=True
    )
    return reader.load(folder, "binaryFile").select("_metadata.file_name")


def stream_files(
    spark: SparkSession, folder: str, feed: Feed, **options: str
) -> DataFrame:
    """Stream the lines of a feed's files as they arrive under ``folder``."""
    options = {"pathGlobFilter": feed.file_pattern(), **STREAM_OPTIONS, **options}
    return _select_raw_lines(spark.readStream.options(**options).text(folder))
