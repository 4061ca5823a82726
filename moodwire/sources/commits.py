"""Parquet tables with atomic, idempotent writes.

Each write goes to its own directory and is committed by creating an empty marker file. The marker
name includes the directory and the write's *label* (identifying a delivery or micro-batch), so a
rerun skips writes that are already committed. Data is never overwritten or deleted. Concurrent
writers are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.types import DateType, LongType, StructType

from moodwire.operators.joins import (
    broadcast_if_small,
    null_safe_semi_join,
    null_safe_anti_join,
    union_all,
)
from moodwire.sources.folders import HadoopFolder
from moodwire.workspace import cached

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
CHANGES = "changes"
# Subdirectories of a table.
MARKERS, DATA = "commits", "data"
# One day of writes at 15-minute intervals.
COMPACT_AFTER = 96


class Commit(NamedTuple):
    folder: str
    kind: str
    label: str


class CommitLog:
    """A table stored as an append-only log of labelled commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._markers = HadoopFolder(spark, f"{path}/{MARKERS}")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit(*name.split(".", 2)) for name in self._markers.names()]

    def labels(self) -> set[str]:
        return {commit.label for commit in self.commits()}

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless ``label`` is already committed."""
        self._write(df, CHANGES, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df`` unless ``label`` is already committed."""
        self._write(df, SNAPSHOT, label)

    def compact(self, max_commits: int) -> None:
        """Compact the table to one snapshot if it has more than ``max_commits`` active commits."""
        if len(self._current()) > max_commits:
            self.replace(self.read())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or the version preceding the commit labelled ``before``."""
        return self._scan(self._current(before)).drop("commit")

    def written_as(self, labels: Collection[str]) -> DataFrame:
        """Read the rows written by the commits with the given labels."""
        return self._scan([c for c in self.commits() if c.label in labels]).drop(
            "commit"
        )

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned paths, which a retention job may delete between writes."""
        active_paths = {self._data_path(commit.folder) for commit in self._current()}
        folder_names = HadoopFolder(self.spark, f"{self.path}/{DATA}").names()
        return sorted(
            {f"{self.path}/{DATA}/{name}" for name in folder_names} - active_paths
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label is not None and not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            log.info("%s already holds %s", self.path, label)
            return
        if not commits and set(HadoopFolder(self.spark, self.path).names()) - {
            MARKERS,
            DATA,
        }:
            raise ValueError(f"{self.path} already holds another kind of table")
        folder = f"{len(commits):010d}-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(self._data_path(folder))
        self._markers.touch(".".join(Commit(folder, kind, label or folder)))

    def _data_path(self, folder: str) -> str:
        return f"{self.path}/{DATA}/commit={folder}"

    def _current(self, before: str | None = None) -> list[Commit]:
        """Return the active commits: the latest snapshot and all later commits."""
        commits = list(takewhile(lambda commit: commit.label != before, self.commits()))
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("commit", "string")
        reader = self.spark.read.schema(schema)
        if commits:
            reader = reader.option("basePath", f"{self.path}/{DATA}")
        return reader.parquet(*(self._data_path(commit.folder) for commit in commits))


class UpsertTable(CommitLog):
    """A merge-on-read table in which the latest rows for a key replace its earlier rows.

    An upsert writes only the affected keys. Reads merge those changes with the base commit, and
    after ``compact_after`` upserts the table is compacted into a new snapshot. Key matching is
    null-safe, and a key may have multiple rows, which are replaced together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = COMPACT_AFTER,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def read(self, before: str | None = None) -> DataFrame:
        active_commits = self._current(before)
        base_df = self._latest(active_commits[:1])
        if len(active_commits) <= 1:
            return base_df
        unchanged_df = null_safe_anti_join(
            base_df, self._scan(active_commits[1:]), self.key
        )
        return unchanged_df.unionByName(self._latest(active_commits[1:]))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        self.append(df, label)
        self.compact(self.compact_after)

    def merge(
        self,
        changes: DataFrame,
        label: str | None,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``combine`` to ``changes`` and the existing rows for their keys, then upsert.

        The changes are pre-aggregated with ``combine`` so that hot keys do not skew the join.
        """
        if label in self.labels():
            return
        changes = combine(changes).select(*self.schema.names)
        active_commits = self._current()
        if not active_commits:
            self.upsert(changes, label)
            return
        with cached(changes):
            existing_df = self._latest(active_commits, touched_by=changes)
            self.upsert(combine(union_all([existing_df, changes])), label)

    def add(self, changes: DataFrame, label: str) -> None:
        """Increment the stored totals for each key by the values in ``changes``."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        self.merge(changes, label, lambda df: df.groupBy(*self.key).agg(*sums))

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        super()._write(df.sortWithinPartitions(self.key[0]), kind, label)

    def _touched(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose key appears in ``changes``."""
        leading_key = col(self.key[0])
        key_type = self.schema[self.key[0]].dataType
        bound_exprs = F.min(leading_key).cast("string"), F.max(leading_key).cast(
            "string"
        )
        n_changes, *bounds = changes.agg(count("*"), *bound_exprs).first()
        if isinstance(key_type, LongType | DateType):
            # IDs and dates increase over time, so a range filter skips most historical data.
            lower_bound, upper_bound = (lit(bound).cast(key_type) for bound in bounds)
            df = df.filter(
                leading_key.between(lower_bound, upper_bound) | leading_key.isNull()
            )
        return null_safe_semi_join(df, broadcast_if_small(changes, n_changes), self.key)

    def _latest(
        self, commits: Sequence[Commit], touched_by: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(commits)
        if touched_by is not None:
            df = self._touched(df, touched_by)
        if len(commits) > 1:
            commit_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            df = df.withColumn("_age", commit_rank).filter(col("_age") == 1)
        return df.select(*self.schema.names)
