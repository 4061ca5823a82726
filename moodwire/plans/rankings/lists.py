"""Ranking jobs for the most frequent themes and the sources with the most mentions."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, explode, trim

from moodwire.functions.periods import ALL_TIME, Period
from moodwire.functions.themes import split_entries
from moodwire.operators.joins import broadcast_if_small, materialize_lookup_table
from moodwire.operators.theme_join import explode_themes
from moodwire.sources.feeds import GKG, MENTIONS, Feed
from moodwire.sources.tables import CSV_OPTIONS, read_gkg, read_mentions, write_result
from moodwire.workspace import make_unique_path, run_concurrently


@dataclass(frozen=True)
class Ranking:
    """A top-N list of the ``length`` most frequent values of ``key`` in one of the typed tables."""

    name: str
    feed: Feed
    # The only column of the feed's table that the ranking reads.
    column: str
    key: str
    measure: str
    length: int
    # Transforms the table into one row per occurrence of a value.
    occurrences: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def schema(self) -> str:
        return f"{self.key} string, {self.measure} bigint"

    @property
    def table(self) -> str:
        return f"top_{self.name}.parquet"

    @property
    def order(self) -> list[Column]:
        """Sort order: count descending, then key ascending as a deterministic tie-breaker."""
        return [desc(self.measure), asc_nulls_first(self.key)]

    def of_length(self, length: int) -> "Ranking":
        return replace(self, length=length)

    def counts(self, df: DataFrame) -> DataFrame:
        return (
            self.occurrences(df).groupBy(self.key).agg(count("*").alias(self.measure))
        )

    def top(self, counts: DataFrame) -> DataFrame:
        return counts.orderBy(*self.order).limit(self.length)

    def numbered(self, counts: DataFrame, rank_col: str = "rank") -> DataFrame:
        """Return the top-N rows with a 1-based rank column."""
        row_number = F.row_number().over(Window.orderBy(*self.order))
        return self.top(counts).withColumn(rank_col, row_number)

    def members(self, df: DataFrame, lists_dir: str | None = None) -> DataFrame:
        """Return the top-N keys as an allowlist, from ``lists_dir`` if given, else from ``df``."""
        if lists_dir is not None:
            return self.published_members(df.sparkSession, lists_dir)
        return broadcast_if_small(
            self.top(self.counts(df)).select(self.key), self.length
        )

    def names(self, df: DataFrame) -> list[str]:
        """Collect the top-N keys in rank order, for models that need a fixed vocabulary."""
        return [row[self.key] for row in self.top(self.counts(df)).collect()]

    def publish(
        self,
        counts: DataFrame,
        lists_dir: str | None = None,
        edition: str | None = None,
    ) -> DataFrame:
        """Overwrite the top-N Parquet table and append the same rows to a sibling CSV directory.

        If ``edition`` is given, overwrite that edition's CSV partition instead of appending.
        """
        lists_dir = lists_dir or make_unique_path(counts.sparkSession, "lists")
        published = write_result(self.top(counts), self.table, lists_dir)
        writer = published.write.options(**CSV_OPTIONS)
        csv_dir = f"{lists_dir}/top_{self.name}.csv"
        if edition is None:
            writer.csv(csv_dir, "append")
        else:
            writer.csv(f"{csv_dir}/edition={edition}", "overwrite")
        return published

    def published_members(self, spark: SparkSession, lists_dir: str) -> DataFrame:
        """Materialize the published keys as an allowlist that is unaffected by later overwrites."""
        published = spark.read.schema(self.schema).parquet(f"{lists_dir}/{self.table}")
        return materialize_lookup_table(published.select(self.key))


def _explode_then_trim_themes(gkg: DataFrame) -> DataFrame:
    entries = gkg.select(explode(split_entries("themes")).alias("piece")).filter(
        col("piece") != ""
    )
    return entries.select(trim("piece").alias("theme"))


THEMES = Ranking(
    name="theme",
    feed=GKG,
    column="themes",
    key="theme",
    measure="n_occurrences",
    length=200,
    occurrences=explode_themes,
)
SOURCES = Ranking(
    name="source",
    feed=MENTIONS,
    column="mention_source_name",
    key="mention_source_name",
    measure="n_mentions",
    length=100,
)
LEGACY_THEMES = replace(THEMES, occurrences=_explode_then_trim_themes)


def top_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = THEMES.length,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Publish the most frequent themes, counting every occurrence in every crawl."""
    counts = THEMES.counts(read_gkg(spark, data_dir, period))
    return THEMES.of_length(length).publish(counts, output_dir)


def top_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = SOURCES.length,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Publish the sources with the most mentions. Null and empty names are ranked too."""
    counts = SOURCES.counts(read_mentions(spark, data_dir, period))
    return SOURCES.of_length(length).publish(counts, output_dir)


def publish_lists(spark: SparkSession, data_dir: str, period: Period = ALL_TIME) -> str:
    """Publish both rankings to a new directory and return its path."""
    lists_dir = make_unique_path(spark, "lists")
    jobs = [top_themes, top_sources]
    run_concurrently(
        spark, lambda job: job(spark, data_dir, lists_dir, period=period), jobs
    )
    return lists_dir


def legacy_top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top themes with legacy parsing, which counts space-only entries as ``''``."""
    return LEGACY_THEMES.top(LEGACY_THEMES.counts(read_gkg(spark, data_dir)))


def theme_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows of the theme ranking: one per occurrence of a theme in a crawl."""
    return explode_themes(read_gkg(spark, data_dir))


def theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per theme, including the long tail outside the top N."""
    return THEMES.counts(read_gkg(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per source, including the long tail outside the top N."""
    return SOURCES.counts(read_mentions(spark, data_dir))
