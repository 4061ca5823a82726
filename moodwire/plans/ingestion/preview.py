"""Preview each ingestion step on the archived lines without writing any output."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import (
    EVENTS,
    FIELDS_COLUMN,
    GKG,
    MENTIONS,
    Feed,
    extract_line_text,
    drop_empty_lines,
)


def parse_raw_fields(
    lines: DataFrame, feed: Feed, cut_at_comma: bool = False
) -> DataFrame:
    """Split non-empty lines into string columns, including fields that the typed table omits."""
    split_lines = drop_empty_lines(lines).withColumn(
        FIELDS_COLUMN, feed.split(extract_line_text(cut_at_comma), feed.fields)
    )
    return split_lines.select("file_name", *map(feed.text, feed.fields)).toDF(
        "file_name", *feed.fields
    )


def mention_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 16 fields of the mention lines as named columns."""
    return parse_raw_fields(read_archive(spark, data_dir, MENTIONS), MENTIONS)


def event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 61 fields of the event lines as named columns."""
    return parse_raw_fields(read_archive(spark, data_dir, EVENTS), EVENTS)


def event_fields_cut_at_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event fields after truncating each line at its first comma."""
    return parse_raw_fields(
        read_archive(spark, data_dir, EVENTS), EVENTS, cut_at_comma=True
    )


def gkg_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 27 fields of the article lines as named columns."""
    return parse_raw_fields(read_archive(spark, data_dir, GKG), GKG)


def typed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mention lines of all years into typed rows with their source file name."""
    return MENTIONS.parse(read_archive(spark, data_dir, MENTIONS), keep=["file_name"])


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event lines of all years into typed rows with their source file name."""
    return EVENTS.parse(read_archive(spark, data_dir, EVENTS), keep=["file_name"])


def typed_gkg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the article lines of all years into typed rows with their source file name."""
    return GKG.parse(read_archive(spark, data_dir, GKG), keep=["file_name"])


def theme_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw theme codes and cleaned themes of each article line."""
    lines = read_archive(spark, data_dir, GKG)
    return GKG.parse(lines, "document_identifier", "theme_codes", "themes")
