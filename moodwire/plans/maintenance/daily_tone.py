"""Incrementally refresh the daily tone table for all themes so that it matches a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from moodwire.functions.tone import TOTALS_SCHEMA, pooled_mean_tone
from moodwire.operators.joins import apply_bloom_filter
from moodwire.operators.theme_join import aggregate_theme_totals
from moodwire.sources.archive import read_archive
from moodwire.sources.commits import CommitLog, UpsertTable
from moodwire.sources.deliveries import select_new_file_lines
from moodwire.sources.feeds import GKG, MENTIONS
from moodwire.sources.tables import read_gkg, read_mentions
from moodwire.workspace import checkpoint, make_unique_path, run_concurrently

TOTALS_KEY = ["theme", "mention_time_date"]


def get_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the refresh job's table of tone totals per theme and day, stored under ``path``."""
    schema = f"theme string, mention_time_date date, {TOTALS_SCHEMA}"
    return UpsertTable(spark, f"{path}/totals", schema, TOTALS_KEY)


class DailyThemeTone:
    """Tone totals per theme and day over the typed history and every delivery applied since.

    Each delivery adds only its join delta: new mentions joined to all crawls, plus existing
    mentions joined to new crawls. Existing rows are scanned for the delivery's articles, but only
    the matches are joined, and only the groups that change are written.
    """

    def __init__(
        self, spark: SparkSession, path: str, mentions: DataFrame, gkg: DataFrame
    ):
        self.spark = spark
        self.mentions, self.gkg = mentions, gkg
        self.later_mentions = CommitLog(spark, f"{path}/mentions", MENTIONS.schema)
        self.later_gkg = CommitLog(spark, f"{path}/gkg", GKG.schema)
        self.totals = get_totals_table(spark, path)

    def start(self) -> None:
        self.totals.replace(_aggregate_daily_totals(self.mentions, self.gkg), "history")

    def apply(
        self, mention_lines: DataFrame, gkg_lines: DataFrame, delivery_label: str
    ) -> None:
        """Apply a delivery idempotently.

        It takes effect, and is visible to later deliveries, only once its totals are committed.
        """
        applied_labels = self.totals.labels()
        if delivery_label in applied_labels:
            return
        rows_by_log = {
            self.later_mentions: MENTIONS.parse(mention_lines),
            self.later_gkg: GKG.parse(gkg_lines),
        }
        run_concurrently(
            self.spark,
            lambda log: log.append(rows_by_log[log], delivery_label),
            rows_by_log,
        )
        new_mentions, new_gkg = (
            log.written_as([delivery_label]) for log in rows_by_log
        )
        old_mentions = self.mentions.unionByName(
            self.later_mentions.written_as(applied_labels)
        )
        old_gkg = self.gkg.unionByName(self.later_gkg.written_as(applied_labels))

        mention_key = "mention_identifier"
        document_key = "document_identifier"
        candidate_gkg = apply_bloom_filter(
            old_gkg, [document_key], new_mentions.select(mention_key)
        )
        candidate_mentions = apply_bloom_filter(
            old_mentions, [mention_key], new_gkg.select(document_key)
        )
        delta = _aggregate_daily_totals(
            new_mentions, checkpoint(candidate_gkg).unionByName(new_gkg)
        )
        self.totals.add(
            delta.unionByName(_aggregate_daily_totals(candidate_mentions, new_gkg)),
            delivery_label,
        )


def _aggregate_daily_totals(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    return aggregate_theme_totals(mentions, gkg, ["mention_time_date"])


def theme_daily_tone_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Apply a delivery and return the daily tone of all themes with the number of mentions added.

    The delivery is the archive in ``delivery_dir``, which defaults to ``data_dir``. Each file is
    counted once, even if redelivered. If no file is new, the latest delivery is reported again.
    """
    path = output_dir or make_unique_path(spark, "theme-tone")
    table = DailyThemeTone(
        spark, path, read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
    table.start()
    source_dir = delivery_dir or data_dir
    lines_by_feed = {
        feed: read_archive(spark, source_dir, feed) for feed in (MENTIONS, GKG)
    }
    new_lines, delivery_label = select_new_file_lines(table.totals, lines_by_feed)
    table.apply(*new_lines, delivery_label)

    join_key = struct(*TOTALS_KEY).alias("group")
    previous_counts = table.totals.read(before=delivery_label).select(
        join_key, col("n_mentions").alias("n_before")
    )
    return (
        table.totals.read()
        .select("*", join_key)
        .join(previous_counts, "group", "left")
        .select(
            *TOTALS_KEY,
            "n_mentions",
            "n_toned",
            pooled_mean_tone().alias("avg_tone"),
            (col("n_mentions") - coalesce("n_before", lit(0))).alias("n_added"),
        )
    )
