"""Merge, upsert and compaction jobs for the three typed tables.

The jobs never modify ``data_dir``. When they share an ``output_dir``, it becomes a standalone data
directory that all other jobs can read. A delivery is the archive in ``delivery_dir``, which
defaults to ``data_dir``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from moodwire.operators.joins import null_safe_anti_join, apply_bloom_filter
from moodwire.operators.skew import HotKeys
from moodwire.operators.top import top_per_group
from moodwire.plans.serving.event_tone import build_event_sort_order
from moodwire.sources.archive import read_archive
from moodwire.sources.commits import CommitLog, UpsertTable
from moodwire.sources.feeds import EVENTS, GKG, MENTIONS
from moodwire.sources.tables import read_events, read_gkg, read_mentions, table_path
from moodwire.workspace import cached, make_unique_path


class MergedMentions:
    """An insert-only mentions table that skips previously delivered mentions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = CommitLog(spark, path, MENTIONS.schema)

    def start(self, history: DataFrame) -> None:
        self.table.append(history, "history")

    def merge(self, lines: DataFrame) -> DataFrame:
        """Deduplicate and parse ``lines``, then insert the rows not already in the table.

        Distinct lines can parse to identical rows, such as two sentences of one article; all of
        them are inserted. The stored table is pre-filtered with a Bloom filter of the incoming
        rows, so only the few candidate matches are shuffled and compared in full.

        Returns the whole table, with ``is_new`` flagging the rows that this call inserted.
        """
        columns = list(MENTIONS.columns)
        label = f"merge-{uuid.uuid4().hex}"
        with cached(MENTIONS.parse_distinct(lines)) as incoming:
            candidates = apply_bloom_filter(self.table.read(), columns, incoming)
            new_rows = null_safe_anti_join(
                incoming, candidates.select(*columns).distinct(), columns
            )
            self.table.append(new_rows, label)
        existing_rows = self.table.read(before=label).withColumn("is_new", lit(False))
        return existing_rows.union(
            self.table.written_as([label]).withColumn("is_new", lit(True))
        )


def mentions_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Merge a delivery's mention lines into a copy of the mentions table, and return it."""
    output_dir = output_dir or make_unique_path(spark, "tables")
    mentions = MergedMentions(spark, table_path(output_dir, MENTIONS))
    mentions.start(read_mentions(spark, data_dir))
    return mentions.merge(read_archive(spark, delivery_dir or data_dir, MENTIONS))


class CurrentEvents:
    """A table holding the latest revision of each event.

    Each row tracks its source file, so upserts are idempotent and independent of how deliveries
    are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EVENTS.schema}, file_name string, in_history boolean"
        self.table = UpsertTable(spark, path, schema, ["global_event_id"])

    def start(self, history: DataFrame) -> None:
        lineage_columns = {
            "file_name": lit(None).cast("string"),
            "in_history": lit(True),
        }
        self.table.merge(
            history.withColumns(lineage_columns), "history", _get_latest_revisions
        )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert event lines, skipping truncated ones because they would null out valid values."""
        records = EVENTS.parse(EVENTS.whole(lines), keep=["file_name"])
        self.table.merge(
            records.withColumn("in_history", lit(False)), None, _get_latest_revisions
        )

    def read(self) -> DataFrame:
        outcome = (
            when(col("file_name").isNull(), "kept")
            .when(col("in_history"), "replaced")
            .otherwise("inserted")
        )
        return self.table.read().select(*EVENTS.columns, outcome.alias("outcome"))


def _get_latest_revisions(records: DataFrame) -> DataFrame:
    """Return one record per event, ranked by latest file, most mentions, then the other columns.

    Each task first reduces an event to two candidates: its top-ranked record and the one whose
    ``in_history`` flag shows whether the event existed in the history.
    """
    keys = ["global_event_id"]
    sort_order = [desc_nulls_last("file_name"), *build_event_sort_order()]
    valid_records = records.dropna(subset=keys)
    candidates = top_per_group(
        valid_records, keys, [desc("in_history"), *sort_order], 2
    )
    in_history = bool_or("in_history").over(Window.partitionBy(*keys))
    return top_per_group(
        candidates.withColumn("in_history", in_history), keys, sort_order, 1
    )


def events_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert a delivery's event lines into a copy of the events, leaving one row per event."""
    output_dir = output_dir or make_unique_path(spark, "tables")
    events = CurrentEvents(spark, table_path(output_dir, EVENTS))
    events.start(read_events(spark, data_dir))
    events.upsert(read_archive(spark, delivery_dir or data_dir, EVENTS))
    return events.read()


def get_latest_crawls(gkg: DataFrame) -> DataFrame:
    """Return the latest crawl per non-empty article ID, with total and distinct row counts."""
    article_key = "document_identifier"

    def aggregate_crawls(crawls: DataFrame) -> DataFrame:
        versions = crawls.groupBy(*GKG.columns).count()
        return versions.groupBy(article_key).agg(
            F.max(struct("gkg_date", "themes", "source_common_name")).alias("latest"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
        )

    valid_crawls = gkg.filter(col(article_key) != "")
    articles = HotKeys(valid_crawls, article_key).aggregate(
        valid_crawls, aggregate_crawls
    )
    return articles.select("*", "latest.*").select(*GKG.columns, "n_rows", "n_versions")


def gkg_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a gkg table deduplicated by article, so re-crawls do not fan out mention joins."""
    path = table_path(output_dir or make_unique_path(spark, "tables"), GKG)
    table = CommitLog(spark, path, f"{GKG.schema}, n_rows bigint, n_versions bigint")
    table.replace(get_latest_crawls(read_gkg(spark, data_dir)))
    return table.read()
