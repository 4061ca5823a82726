"""Incremental refresh of the top-N lists from persisted counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moodwire.functions.tone import total
from moodwire.operators.joins import union_all
from moodwire.plans.rankings.lists import SOURCES, THEMES, Ranking
from moodwire.sources.archive import read_archive
from moodwire.sources.commits import UpsertTable
from moodwire.sources.deliveries import select_new_file_lines
from moodwire.sources.tables import read_table
from moodwire.workspace import checkpoint, make_unique_path, run_concurrently


class StoredRanking:
    """Persisted counts for all keys, not just the top N, so that new entries get an exact rank."""

    def __init__(self, spark: SparkSession, lists_dir: str, ranking: Ranking):
        self.ranking = ranking
        self.lists_dir = lists_dir
        path = f"{lists_dir}/{ranking.name}_counts"
        self.counts = UpsertTable(spark, path, ranking.schema, [ranking.key])

    def start(self, history: DataFrame) -> None:
        """Initialize the counts from ``history``, which is read only once. Later calls are no-ops."""
        self.counts.replace(self.ranking.counts(history), "history")

    def refresh(self, delivery: DataFrame, commit_label: str) -> DataFrame:
        """Apply a delivery idempotently, republish the list and return the rank changes."""
        self.counts.add(self.ranking.counts(delivery), commit_label)
        new_counts = checkpoint(self.counts.read())
        self.ranking.publish(new_counts, self.lists_dir)
        return self._movements(self.counts.read(before=commit_label), new_counts)

    def _movements(self, old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        ranking = self.ranking
        ranks_and_counts = union_all(
            [
                ranking.numbered(old_counts, "old_rank").drop(ranking.measure),
                ranking.numbered(new_counts, "new_rank").drop(ranking.measure),
                old_counts.withColumnRenamed(ranking.measure, "old_count"),
                new_counts.withColumnRenamed(ranking.measure, "new_count"),
            ]
        )
        entries = ranks_and_counts.groupBy(col(ranking.key).alias("entry")).agg(
            F.max("old_rank").alias("old_rank"),
            F.max("new_rank").alias("new_rank"),
            total("old_count").alias("old_count"),
            total("new_count").alias("new_count"),
        )
        ranked_entries = entries.dropna(how="all", subset=["old_rank", "new_rank"])
        return ranked_entries.select(lit(ranking.name).alias("list_name"), "*")


def rankings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Apply a delivery to both top-N lists and report which keys entered, left or changed rank.

    The delivery is the archive in ``delivery_dir``, defaulting to ``data_dir``. Redelivered files
    are counted only once. If no file is new, the latest delivery's changes are returned again.
    """
    lists_dir = output_dir or make_unique_path(spark, "lists")

    def refresh_ranking(ranking: Ranking) -> DataFrame:
        feed = ranking.feed
        stored_ranking = StoredRanking(spark, lists_dir, ranking)
        stored_ranking.start(read_table(spark, data_dir, feed))
        lines_by_feed = {feed: read_archive(spark, delivery_dir or data_dir, feed)}
        (new_lines,), commit_label = select_new_file_lines(
            stored_ranking.counts, lines_by_feed
        )
        return stored_ranking.refresh(
            feed.parse(new_lines, ranking.column), commit_label
        )

    return union_all(run_concurrently(spark, refresh_ranking, [THEMES, SOURCES]))
