"""Track which feed files have been ingested into a running totals table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from moodwire.operators.joins import broadcast_if_small, union_all
from moodwire.sources.commits import CommitLog
from moodwire.sources.feeds import Feed


def select_new_file_lines(
    table: CommitLog, lines_by_feed: Mapping[Feed, DataFrame]
) -> tuple[list[DataFrame], str]:
    """Return the lines of files not yet ingested into ``table``, and their commit label.

    The label identifies a manifest, written next to the table, of all ingested and new files.
    A manifest takes effect only when the table commits its label, so the file list and totals
    are updated atomically. If there are no new files, the latest delivery's label is returned.
    """
    manifests = CommitLog(
        table.spark, f"{table.path}_files", "feed string, file_name string"
    )
    manifest_labels = manifests.labels()
    committed_labels = [
        commit.label for commit in table.commits() if commit.label in manifest_labels
    ]
    ingested_files = manifests.written_as(committed_labels[-1:])

    feed_dfs = [
        df.select(lit(feed.name).alias("feed"), "*")
        for feed, df in lines_by_feed.items()
    ]
    all_files = (
        union_all([ingested_files, *feed_dfs]).select(ingested_files.columns).distinct()
    )
    n_files, digest = all_files.agg(
        count("*"), F.hex(bit_xor(xxhash64(*ingested_files.columns)))
    ).first()
    label = f"files-{n_files}-{digest or 0}"
    manifests.replace(all_files, label)
    ingested_lookup = broadcast_if_small(ingested_files, n_files)
    return [
        df.join(ingested_lookup, ingested_files.columns, "left_anti").drop("feed")
        for df in feed_dfs
    ], label
