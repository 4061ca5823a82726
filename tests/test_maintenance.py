"""Tests that incremental updates are idempotent and independent of batching and arrival order."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from moodwire.functions.tone import pooled_mean_tone
from moodwire.plans.maintenance.daily_tone import (
    DailyThemeTone,
    theme_daily_tone_refresh,
)
from moodwire.plans.maintenance.tables import (
    CurrentEvents,
    events_upsert,
    gkg_compact,
    get_latest_crawls,
    mentions_merge,
)
from moodwire.plans.rankings.lists import SOURCES
from moodwire.plans.rankings.refresh import StoredRanking, rankings_refresh
from moodwire.plans.serving.event_tone import top_events
from moodwire.plans.themes.series import negative_tone_spells, theme_tone_correlation
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import EVENTS, GKG, MENTIONS
from moodwire.sources.tables import read_events, read_gkg, read_mentions
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    to_rows,
    query_rows,
)
from tests.samples import make_df, make_gkg_line, make_mention_line, write_tables


def early_and_late(lines):
    is_early = col("file_name") < "20181231170000"
    return lines.filter(is_early), lines.filter(~is_early)


@pytest.mark.parametrize(
    "job", [gkg_compact, events_upsert, theme_daily_tone_refresh, rankings_refresh]
)
def test_maintenance_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_definition(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )


def test_repeated_merge_inserts_nothing_and_flags_no_rows_as_new(
    spark, awkward_dir, tmp_path
):
    mentions_merge(spark, awkward_dir, str(tmp_path))
    expected = query_rows(
        awkward_dir, "SELECT * REPLACE (false AS is_new) FROM $mentions_merge"
    )
    assert_same_rows(mentions_merge(spark, awkward_dir, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("job", "volume"),
    [(rankings_refresh, "new_count"), (theme_daily_tone_refresh, "n_mentions")],
)
def test_each_file_is_counted_exactly_once(spark, tmp_path, job, volume):
    history_dir = write_tables(tmp_path / "history")
    timestamp = "20180301120000"

    def apply_batch(file_names: str) -> set[int]:
        batch_dir = write_tables(
            tmp_path / file_names,
            mention_lines=[
                (name, make_mention_line(1, timestamp, article=name))
                for name in file_names
            ],
            gkg_lines=[
                (name, make_gkg_line(name, timestamp, "WAR;")) for name in file_names
            ],
        )
        return {
            row[volume]
            for row in job(spark, history_dir, f"{tmp_path}/out", batch_dir).collect()
        }

    assert [apply_batch(file_names) for file_names in ("a", "bc", "cb", "cd")] == [
        {1},
        {3},
        {3},
        {4},
    ]


@pytest.mark.parametrize("order", [list, reversed])
def test_event_batches_can_be_upserted_in_any_order(
    spark, awkward_dir, tmp_path, order
):
    events = CurrentEvents(spark, str(tmp_path))
    events.start(read_events(spark, awkward_dir))
    for lines_df in order(early_and_late(read_archive(spark, awkward_dir, EVENTS))):
        events.upsert(lines_df)
    assert_matches_definition(events.read(), "events_upsert", awkward_dir)


def test_theme_tone_matches_rebuild_when_interrupted_batch_is_retried_out_of_order(
    spark, awkward_dir, tmp_path, monkeypatch
):
    history = read_mentions(spark, awkward_dir), read_gkg(spark, awkward_dir)
    table = DailyThemeTone(spark, str(tmp_path), *history)
    table.start()
    archives = [read_archive(spark, awkward_dir, feed) for feed in (MENTIONS, GKG)]
    early_batch, late_batch = zip(*map(early_and_late, archives))
    with monkeypatch.context() as patch:
        patch.setattr(table.totals, "add", lambda changes, label: None)
        table.apply(*early_batch, "early")
    table.apply(*late_batch, "late")
    table.apply(*early_batch, "early")

    assert_same_rows(
        table.totals.read().withColumn("tone_sum", pooled_mean_tone()),
        query_rows(
            awkward_dir, "SELECT * EXCLUDE (n_added) FROM $theme_daily_tone_refresh"
        ),
    )


def test_refresh_writes_only_changed_groups(spark, small_dir, tmp_path):
    result_df = theme_daily_tone_refresh(spark, small_dir, str(tmp_path))
    history = read_mentions(spark, small_dir), read_gkg(spark, small_dir)
    totals = DailyThemeTone(spark, str(tmp_path), *history).totals
    written_df = totals.written_as(totals.labels() - {"history"})
    assert (
        0
        < written_df.count()
        == result_df.filter("n_added > 0").count()
        < result_df.count()
    )


def test_series_reports_can_read_materialized_daily_tone(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="no daily tone"):
        negative_tone_spells(spark, awkward_dir, str(tmp_path))
    history = read_mentions(spark, awkward_dir), read_gkg(spark, awkward_dir)
    DailyThemeTone(spark, str(tmp_path), *history).start()
    for report in (negative_tone_spells, theme_tone_correlation):
        report_df = report(spark, awkward_dir, str(tmp_path))
        assert not [
            path for path in report_df.inputFiles() if path.endswith("mentions.parquet")
        ]
        assert_matches_definition(report_df, report.__name__, awkward_dir)


def test_source_entering_top_n_retains_its_previous_count(spark, tmp_path):
    def make_mentions_df(*source_names):
        return make_df(spark, zip(source_names), "mention_source_name string")

    ranking = StoredRanking(spark, str(tmp_path), SOURCES.of_length(2))
    ranking.start(make_mentions_df("a", "a", "a", None, None, "c", "d"))
    assert_same_rows(
        ranking.refresh(make_mentions_df("c", "c", "c", "e"), "monday").drop(
            "list_name"
        ),
        [("a", 1, 2, 3, 3), (None, 2, None, 2, 2), ("c", None, 1, 1, 4)],
    )
    assert to_rows(spark.read.parquet(f"{tmp_path}/top_source.parquet")) == [
        ("c", 4),
        ("a", 3),
    ]


def test_compaction_is_idempotent(spark, awkward_dir):
    compacted_df = get_latest_crawls(read_gkg(spark, awkward_dir)).select(*GKG.columns)
    assert_same_rows(
        get_latest_crawls(compacted_df), [(*row, 1, 1) for row in to_rows(compacted_df)]
    )
