"""Readers and writers for the typed Parquet tables shared by ingestion and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodwire.functions.periods import ALL_TIME, Period
from moodwire.sources.commits import MARKERS, CommitLog, UpsertTable
from moodwire.sources.feeds import EVENTS, GKG, MENTIONS, Feed
from moodwire.sources.folders import HadoopFolder
from moodwire.sources.loads import LEDGER, IncrementalLoader
from moodwire.workspace import make_unique_path

YEAR_COLUMN = "delivery_year"
RETURNS_TABLE = "stock_returns"
RETURNS_SCHEMA = "security_id bigint, trading_day date, daily_return double"

# These options make CSV round trips lossless: null, '' and ' a' all stay distinct.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, feed: Feed) -> str:
    return f"{data_dir}/{feed.table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, feed: Feed, period: Period = ALL_TIME
) -> DataFrame:
    """Read a feed's typed table, whether plain Parquet, incrementally loaded or commit-log based.

    Row groups whose dates all fall outside ``period`` are skipped.
    """
    path = table_path(data_dir, feed)
    folder = HadoopFolder(spark, path)
    if folder.holds(LEDGER):
        df = IncrementalLoader(spark, path, feed).table()
    elif not folder.holds(MARKERS):
        df = spark.read.schema(feed.schema).parquet(path)
    elif feed is EVENTS:
        df = UpsertTable(spark, path, feed.schema, ["global_event_id"]).read()
    else:
        df = CommitLog(spark, path, feed.schema).read()
    if period != ALL_TIME:
        df = df.filter(period.holds(col(feed.date_column)))
    return df.select(*feed.columns)


def read_mentions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the mentions table: one row per mention of an event in an article."""
    return read_table(spark, data_dir, MENTIONS, period)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events table: one row per delivered record, so event IDs may repeat."""
    return read_table(spark, data_dir, EVENTS)


def read_gkg(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the GKG table: one row per article crawl, with its list of themes."""
    return read_table(spark, data_dir, GKG, period)


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock returns table: one row per reported daily return of a security."""
    return spark.read.schema(RETURNS_SCHEMA).parquet(
        f"{data_dir}/{RETURNS_TABLE}.parquet"
    )


def write_year(
    rows: DataFrame, data_dir: str, feed: Feed, year: int, replace: bool
) -> None:
    """Append to a table's partition for ``year``, or overwrite it if ``replace`` is set.

    Tables are partitioned by delivery year rather than record date. Records arrive months late,
    so overwriting by record date would delete rows from other deliveries.
    """
    path = table_path(data_dir, feed)
    if any(map(HadoopFolder(rows.sparkSession, path).holds, (LEDGER, MARKERS))):
        raise ValueError(
            f"{path} is loaded file by file or merged into, and cannot take a year"
        )
    writer = rows.withColumn(YEAR_COLUMN, lit(year)).write.partitionBy(YEAR_COLUMN)
    if replace:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite" if replace else "append").parquet(path)


def write_result(
    rows: DataFrame, name: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``rows`` to the table ``name``, overwriting any existing data, and read it back.

    ``output_dir`` defaults to a new directory under the session's shared directory.
    """
    spark = rows.sparkSession
    path = f"{output_dir or make_unique_path(spark, 'result')}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
