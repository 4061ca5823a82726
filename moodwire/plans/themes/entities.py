"""Tone by organization and by country, from raw GKG fields that are not in the typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lower,
    split,
    transform,
)

from moodwire.functions.themes import distinct_items, split_entries
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import GKG

# Location format: type#name#country code#region#latitude#longitude#feature.
COUNTRY_POSITION = 2


def organization_daily_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article record counts and average tone by organization and day."""
    lines = read_archive(spark, data_dir, GKG)
    return (
        GKG.parse_distinct(lines, "gkg_date", "organizations", "tone")
        .filter(col("gkg_date").isNotNull())
        .withColumn("organization", explode(distinct_items(lower("organizations"))))
        .groupBy("organization", "gkg_date")
        .agg(
            count("*").alias("n_records"),
            count_if(col("tone") < 0).alias("n_negative"),
            avg("tone").alias("avg_tone"),
        )
    )


def theme_country_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article record counts and average tone by theme and mentioned country."""
    records = GKG.parse_distinct(
        read_archive(spark, data_dir, GKG), "themes", "locations", "tone"
    )
    country_codes = transform(
        split_entries("locations"),
        lambda location: get(split(location, "#"), COUNTRY_POSITION),
    )
    return (
        records.withColumn("themes", distinct_items("themes"))
        .withColumn("country_code", explode(array_distinct(country_codes)))
        .filter(col("country_code") != "")
        .withColumn("theme", explode("themes"))
        .groupBy("theme", "country_code")
        .agg(count("*").alias("n_records"), avg("tone").alias("avg_tone"))
    )
