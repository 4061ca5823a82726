"""Tests for atomic, idempotent table writes."""

from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from moodwire.operators import joins
from moodwire.sources.commits import CommitLog, UpsertTable
from tests.compare import assert_same_rows
from tests.samples import make_df

SCHEMA = "key string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)


def test_labeled_append_is_idempotent_across_runs(spark, tmp_path, rows):
    CommitLog(spark, str(tmp_path), SCHEMA).append(rows(("a", 1)), "2018-12-25.files")
    log = CommitLog(spark, str(tmp_path), SCHEMA)
    log.append(rows(("a", 2)), "2018-12-25.files")
    log.append(rows(("b", 3)))
    log.append(rows(("b", 3)))
    assert_same_rows(log.read(), [("a", 1), ("b", 3), ("b", 3)])
    with pytest.raises(ValueError, match="label"):
        log.append(rows(), "../elsewhere")


def test_upsert_replaces_all_rows_for_matching_keys_including_null(table, rows):
    assert table.read().collect() == []
    table.upsert(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)), "first")
    table.upsert(rows(("a", 5), (None, 6)), "second")
    table.upsert(rows((None, 7), (None, 7), ("", 8)), "third")
    assert_same_rows(table.read(), [("a", 5), ("b", 4), (None, 7), (None, 7), ("", 8)])
    assert_same_rows(table.read(before="third"), [("a", 5), ("b", 4), (None, 6)])


def test_failed_write_leaves_table_unchanged(table, rows):
    table.upsert(rows(("a", 1), ("b", 1)), "first")
    # Force a shuffle so the error is raised in a write task rather than during planning.
    updates_df = rows(("a", 2), ("b", 2)).repartition(2)
    failing_col = when(col("key") == "b", raise_error("lost")).otherwise(col("n"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(updates_df.withColumn("n", failing_col), "second")
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])
    table.upsert(updates_df, "second")
    assert_same_rows(table.read(), [("a", 2), ("b", 2)])
    assert len(table.unused_paths()) == 1


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_compaction_preserves_sums_and_labels(
    table, rows, settings, monkeypatch, max_broadcast_rows
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    for batch_id in [0, 1, 2, 3, 4, 0]:
        table.add(rows((None, 1), (f"k{batch_id % 2}", 10)), f"delivery-{batch_id}")
    assert_same_rows(table.read(), [(None, 5), ("k0", 30), ("k1", 20)])
    assert len(table.unused_paths()) == 4


def test_merge_matches_edge_case_date_keys(spark, tmp_path):
    schema = "day date, n bigint"
    days = [date.min, date(1582, 10, 10), date.max, None]
    table = UpsertTable(spark, str(tmp_path), schema, ["day"])
    table.add(make_df(spark, [(day, 1) for day in days], schema), "history")
    for batch_id, day in enumerate(days):
        table.add(make_df(spark, [(day, 1)], schema), f"delivery-{batch_id}")
    assert_same_rows(table.read(), [(day, 2) for day in days])


def test_commit_log_rejects_directory_with_other_table_format(spark, tmp_path, rows):
    rows(("a", 1)).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="another kind of table"):
        CommitLog(spark, f"{tmp_path}/plain", SCHEMA).append(rows(("b", 2)))
