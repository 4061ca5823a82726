"""Streaming jobs that maintain theme tables."""

from collections.abc import Iterable
from itertools import chain, product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    nullif,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from moodwire.functions.tone import TOTALS_SCHEMA, sum_totals
from moodwire.operators.joins import union_all
from moodwire.operators.theme_join import (
    ARTICLE_KEY,
    explode_themes,
    filter_by_allowlist,
)
from moodwire.operators.top import top_per_group
from moodwire.plans.rankings.lists import SOURCES, THEMES, publish_lists
from moodwire.plans.serving.theme_tone import THEME_TABLE, volume_and_tone
from moodwire.sources.commits import UpsertTable
from moodwire.sources.feeds import GKG, MENTIONS
from moodwire.streaming.job import StreamingJob, OpenFeed, build_foreach_batch_sink
from moodwire.streaming.replay import replay
from moodwire.streaming.state import summarise_by_key
from moodwire.workspace import make_unique_path

DAY = "mention_time_date"
TONE = "mention_doc_tone"
# Facts cannot contain nulls, so sentinels mark a missing theme (mention facts) or a missing date.
NO_THEME, NO_DAY = "", -(2**31)


class StreamingThemeTone(StreamingJob):
    """Maintains the daily tone of allowlisted themes in allowlisted sources.

    A mention can arrive months before or after its article, so the state store keeps each article's
    *facts*: mention totals per day and occurrence counts per theme. Each batch looks up its own
    articles and adds only the day-theme pairs that involve a new fact. A frequently updated page
    therefore costs days x themes, whereas a stream-stream join would cost mentions x crawls.
    """

    feeds = (MENTIONS, GKG)

    def __init__(self, spark: SparkSession, folder: str, lists_dir: str):
        super().__init__(spark, folder)
        self.themes = THEMES.published_members(spark, lists_dir)
        self.sources = SOURCES.published_members(spark, lists_dir)
        schema = f"theme string, {DAY} date, {TOTALS_SCHEMA}"
        self.table = UpsertTable(
            spark, f"{folder}/{THEME_TABLE}", schema, key=["theme", DAY]
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        mentions = MENTIONS.parse(
            open_feed(MENTIONS), ARTICLE_KEY, SOURCES.key, DAY, TONE
        )
        crawls = GKG.parse(open_feed(GKG), "document_identifier", "themes").toDF(
            ARTICLE_KEY, "themes"
        )
        allowlisted = union_all(
            [
                filter_by_allowlist(mentions, self.sources),
                filter_by_allowlist(explode_themes(crawls), self.themes),
            ]
        )
        facts = allowlisted.dropna(subset=ARTICLE_KEY).select(
            ARTICLE_KEY,
            coalesce("theme", lit(NO_THEME)).alias("theme"),
            coalesce(unix_date(DAY), lit(NO_DAY)).alias("day"),
            lit(1).cast("bigint").alias("n"),
            isnotnull(TONE).cast("bigint").alias("n_toned"),
            coalesce(TONE, lit(0.0)).alias("tone_sum"),
        )
        increment_schema = f"theme string, day int, {TOTALS_SCHEMA}"
        totals = (
            summarise_by_key(
                facts, _aggregate_facts, _update_article_state, increment_schema
            )
            .withColumn(DAY, date_from_unix_date(nullif("day", lit(NO_DAY))))
            .groupBy(*self.table.key)
            .agg(*sum_totals())
        )
        return {
            "theme_tone": build_foreach_batch_sink(
                totals, self.table, self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return volume_and_tone(self.table.read())


def _aggregate_facts(facts: pd.DataFrame) -> pd.DataFrame:
    return facts.groupby(
        [ARTICLE_KEY, "theme", "day"], as_index=False, sort=False
    ).sum()


def _merge_facts(facts: Iterable[tuple]) -> list[tuple]:
    totals_by_key = {}
    for theme, day, *totals in facts:
        totals_by_key[theme, day] = [
            a + b for a, b in zip(totals, totals_by_key.get((theme, day), (0, 0, 0)))
        ]
    return [(*key, *totals) for key, totals in totals_by_key.items()]


def _cross_join_facts(
    mention_facts: list[tuple], crawl_facts: list[tuple]
) -> list[tuple]:
    daily_totals = [fact[1:] for fact in mention_facts if fact[0] == NO_THEME]
    theme_counts = [
        (theme, count) for theme, _, count, _, _ in crawl_facts if theme != NO_THEME
    ]
    return [
        (theme, day, *(count * value for value in totals))
        for (day, *totals), (theme, count) in product(daily_totals, theme_counts)
    ]


def _update_article_state(
    known: list[tuple], new: Iterable[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return an article's merged facts and the increments to its totals per theme and day."""
    new = _merge_facts(new)
    all_facts = _merge_facts(chain(known, new))
    return all_facts, _cross_join_facts(new, all_facts) + _cross_join_facts(known, new)


class StreamingTopThemes(StreamingJob):
    """Maintains the top ``length`` themes for each day.

    The streaming state holds a count for every theme. Counts only increase, so a day's ranking can
    be recomputed from its previous top themes and those the batch updated, without reading the rest.
    """

    feeds = (GKG,)

    def __init__(self, spark: SparkSession, folder: str, length: int = 20):
        super().__init__(spark, folder)
        self.length = length
        schema = "gkg_date date, theme_rank int, theme string, n_occurrences bigint"
        self.table = UpsertTable(
            spark, f"{folder}/top_themes", schema, key=["gkg_date"]
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        crawls = GKG.parse(open_feed(GKG), "gkg_date", "themes").where(
            col("gkg_date").isNotNull()
        )
        counts = (
            explode_themes(crawls)
            .groupBy("gkg_date", "theme")
            .agg(F.count("*").alias("n_occurrences"))
        )

        def merge_top_themes(updated_counts: DataFrame, label: str) -> None:
            self.table.merge(updated_counts, label, self._leaders)

        return {
            "top_themes": build_foreach_batch_sink(counts, self.table, merge_top_themes)
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        max_count = F.max("n_occurrences").alias("n_occurrences")
        latest_counts = counts.groupBy("gkg_date", "theme").agg(max_count)
        return top_per_group(
            latest_counts, ["gkg_date"], THEMES.order, self.length, "theme_rank"
        )


def stream_theme_daily_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive and return daily tone for the stored history's top themes and sources."""
    job = StreamingThemeTone(
        spark, make_unique_path(spark, "live"), publish_lists(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_top_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived articles and return the top 20 themes for each day."""
    return replay(StreamingTopThemes(spark, make_unique_path(spark, "live")), data_dir)
