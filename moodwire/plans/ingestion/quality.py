"""Data quality checks on raw feeds: invalid lines, missing files, schema drift, lossy cleaning."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    timestamp_seconds,
    trim,
    when,
)

from moodwire.functions.parsing import parse_delivery_time
from moodwire.functions.periods import QUARTER_HOUR, period_number
from moodwire.functions.themes import clean_codes, split_entries
from moodwire.functions.tone import total
from moodwire.operators.joins import union_all
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import (
    FEEDS,
    FIELDS_COLUMN,
    GKG,
    TAB,
    Feed,
    extract_line_text,
    drop_empty_lines,
)
from moodwire.workspace import make_unique_path

# Maximum absolute value of each coordinate, in degrees.
COORDINATE_LIMITS = {"action_geo_lat": 90, "action_geo_long": 180}
# Values up to this length are not hashed, as they are not much larger than their digest.
MAX_PLAIN_LENGTH = 128


def _read_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_archive(spark, data_dir, feed).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )


def _build_rejection_checks(feed: Feed) -> dict[str, list[Column]]:
    """Map each rejection reason to its predicates on a line's raw fields and typed columns."""

    def get_columns_by_type(*dtypes: str) -> list[str]:
        return [name for name, dtype in feed.columns.items() if dtype in dtypes]

    limits = {
        name: limit for name, limit in COORDINATE_LIMITS.items() if name in feed.columns
    }
    return {
        "field_count": [size(FIELDS_COLUMN) != len(feed.fields)],
        "event_id": [isnull(name) for name in get_columns_by_type("bigint")],
        "date": [isnull(name) for name in get_columns_by_type("date")],
        "identifier": [
            col(name) == "" for name in feed.columns if name.endswith("identifier")
        ],
        "number": [
            isnull(name) & (feed.text(name) != "")
            for name in get_columns_by_type("float", "int")
        ],
        "coordinates": [F.abs(name) > limit for name, limit in limits.items()],
    }


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Tag each non-empty line with its first rejection ``reason``, or null if it is valid."""
    reasons = [
        when(reduce(or_, checks), name)
        for name, checks in _build_rejection_checks(feed).items()
        if checks
    ]
    return (
        drop_empty_lines(lines)
        .withColumn(FIELDS_COLUMN, split("raw_line", TAB))
        .withColumns({name: feed.value(name) for name in feed.columns})
        .select(lit(feed.name), "file_name", "raw_line", coalesce(*reasons))
        .toDF("feed", "file_name", "raw_line", "reason")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the lines of all feeds into accepted and quarantined tables, and return the latter.

    Both are written in one pass, as ``verdict=accepted`` and ``verdict=quarantined`` partitioned
    by feed, so together they always contain exactly the non-empty input lines.
    """
    path = f"{output_dir or make_unique_path(spark, 'result')}/checked_lines"
    validated = union_all(
        validate_lines(read_archive(spark, data_dir, feed), feed) for feed in FEEDS
    )
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    classified = validated.withColumn("verdict", verdict)
    classified.write.partitionBy("verdict", "feed").mode("overwrite").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    return stored.filter(col("verdict") == "quarantined").select(*validated.columns)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of 15-minute slots in which a feed delivered no file, for backfilling.

    Every feed is expected from the first to the last delivery of any feed. Sentinel slots just
    outside that range allow leading and trailing gaps to be detected like any other.
    """
    files = _read_all_feeds(spark, data_dir).select("feed", "file_name").distinct()
    slot = col("slot")
    delivered_slots = files.select(
        "feed", period_number(parse_delivery_time(), QUARTER_HOUR).alias("slot")
    )
    bounds = delivered_slots.agg(array(F.min(slot) - 1, F.max(slot) + 1).alias("ends"))
    sentinels = bounds.select(explode("ends").alias("slot")).withColumn(
        "feed", explode(lit([feed.name for feed in FEEDS]))
    )
    previous_slot = lag(slot).over(Window.partitionBy("feed").orderBy(slot))
    gaps = delivered_slots.unionByName(sentinels).select(
        "feed",
        timestamp_seconds((previous_slot + 1) * QUARTER_HOUR).alias("first_slot"),
        timestamp_seconds((slot - 1) * QUARTER_HOUR).alias("last_slot"),
        (slot - previous_slot - 1).alias("n_slots"),
    )
    return gaps.filter(col("n_slots") > 0)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present, empty and distinct values per field position to detect schema drift.

    Pre-aggregating by value distributes each position across all tasks. Long values account for
    most of the bytes, so they are replaced by their length and SHA-256 digest before that shuffle.
    """
    fields = drop_empty_lines(_read_all_feeds(spark, data_dir)).select(
        "feed", posexplode(split("raw_line", TAB)).alias("field_number", "value")
    )
    length, value = col("length"), col("value")
    value_key = when(length > MAX_PLAIN_LENGTH, sha2(value, 256)).otherwise(value)
    value_counts = (
        fields.withColumn("length", F.length(value))
        .groupBy("feed", "field_number", length, value_key)
        .count()
    )
    profile = value_counts.groupBy("feed", "field_number").agg(
        F.sum("count").alias("n_present"),
        total(when(length == 0, col("count"))).alias("n_empty"),
        count_if(length > 0).alias("n_distinct"),
        F.max(length).alias("max_length"),
    )
    n_lines = F.max("n_present").over(Window.partitionBy("feed"))
    return profile.withColumn("n_missing", n_lines - col("n_present")).select(
        "feed",
        "field_number",
        "n_present",
        "n_missing",
        "n_empty",
        "n_distinct",
        "max_length",
    )


def count_truncation_losses(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the values lost or changed per typed column by truncating lines at the first comma."""
    split_lines = drop_empty_lines(lines).select(
        feed.split(extract_line_text(), feed.columns).alias("whole"),
        feed.split(extract_line_text(cut_at_comma=True), feed.columns).alias("cut"),
    )
    parsed = split_lines.withColumns(
        {
            f"{variant}_{name}": feed.value(name, variant)
            for variant in split_lines.columns
            for name in feed.columns
        }
    )

    def count_losses(name: str) -> Column:
        original = col(f"whole_{name}")
        truncated = col(f"cut_{name}")
        return struct(
            lit(feed.name).alias("feed"),
            lit(name).alias("column_name"),
            count("*").alias("n_lines"),
            count_if(original.isNotNull() & truncated.isNull()).alias("n_lost"),
            count_if(truncated.isNotNull() & ~truncated.eqNullSafe(original)).alias(
                "n_changed"
            ),
        )

    return parsed.agg(array(*map(count_losses, feed.columns)).alias("losses")).select(
        inline("losses")
    )


def comma_cut_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss caused by ``cut_at_comma`` for each column of the three tables."""
    return union_all(
        count_truncation_losses(read_archive(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def theme_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw theme code to its cleaned theme, showing which codes collide or become empty."""
    code_lists = GKG.parse(read_archive(spark, data_dir, GKG), "theme_codes")
    codes = code_lists.select(
        explode(split_entries("theme_codes")).alias("code")
    ).filter(col("code") != "")
    counts = codes.groupBy("code").agg(count("*").alias("n_occurrences"))
    return counts.select(
        "code", trim(clean_codes(col("code"))).alias("theme"), "n_occurrences"
    ).withColumn("n_codes", count("*").over(Window.partitionBy("theme")))
