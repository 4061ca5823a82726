"""Tests for streaming jobs on real feed files: late data, restarts and mid-batch failures."""

import itertools
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from moodwire.plans.rankings.lists import publish_lists
from moodwire.sources.commits import UpsertTable
from moodwire.sources.files import stream_files
from moodwire.sources.tables import read_mentions
from moodwire.streaming.events import (
    BreakingEvents,
    EventBursts,
    StreamingEventTone,
    _update_alert,
)
from moodwire.streaming.follow import follow_feeds
from moodwire.streaming.replay import replay
from moodwire.streaming.themes import StreamingThemeTone
from moodwire.streaming.windows import HourlyTone
from tests.compare import assert_matches_definition, assert_same_rows, to_rows
from tests.samples import make_gkg_line, make_mention_line, write_files, write_tables

DAY = date(2018, 12, 25)


def make_timestamp_string(hour: int, minute: int = 0, second: int = 0) -> str:
    return f"{make_datetime(hour, minute, second):%Y%m%d%H%M%S}"


def make_datetime(hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2018, 12, 25, hour, minute, second)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes the next 15-minute batch, restarts a job and returns its rows."""
    batch_counter = itertools.count()

    def run_batch(job: str, mentions=(), gkg=(), **job_dirs) -> list[tuple]:
        timestamp = make_timestamp_string(*divmod(15 * next(batch_counter), 60))
        files = {f"{timestamp}.mentions.csv": mentions, f"{timestamp}.gkg.csv": gkg}
        input_dir = write_files(tmp_path / "feeds", files)
        return to_rows(
            follow_feeds(spark, job, input_dir, f"{tmp_path}/live", **job_dirs)
        )

    return run_batch


@pytest.fixture
def history_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "history",
        mentions=[(1, "old", DAY, "a.example", 4.0)],
        gkg=[("old", DAY, "a.example", "WAR;")],
    )


def test_late_mention_merges_bursts_without_double_counting_sources(deliver):
    initial_lines = [
        make_mention_line(1, make_timestamp_string(1), "a"),
        make_mention_line(1, make_timestamp_string(5), "a"),
    ]
    assert len(deliver("event-bursts", initial_lines)) == 2
    later_lines = [
        make_mention_line(1, make_timestamp_string(3), "b", tone="4"),
        make_mention_line(1, make_timestamp_string(7, 0, 1), ""),
    ]
    assert_same_rows(
        deliver("event-bursts", later_lines),
        [
            (1, make_datetime(1), make_datetime(5), 3, 2, 2.0),
            (1, make_datetime(7, 0, 1), make_datetime(7, 0, 1), 1, 0, 1.0),
        ],
    )


def test_alert_is_raised_on_fifth_source_and_updated_in_place(deliver):
    def deliver_reports(**hour_by_source):
        lines = [
            make_mention_line(1, make_timestamp_string(hour), source)
            for source, hour in hour_by_source.items()
        ]
        return deliver("breaking-events", lines)

    assert deliver_reports(a=2, b=3, c=4, d=5) == []
    assert deliver_reports(a=9, f=6, e=6) == [
        (1, "a", make_datetime(2), "e", make_datetime(6), 4 * 3600)
    ]
    assert deliver_reports(f=1) == [
        (1, "f", make_datetime(1), "d", make_datetime(5), 4 * 3600)
    ]


def test_newly_ranked_theme_includes_counts_from_earlier_batches(deliver):
    leading_themes = "".join(f"{letter};{letter};" for letter in "ABCDEFGHIJKLMNOPQRST")
    first_result = deliver(
        "top-themes",
        gkg=[make_gkg_line("u", make_timestamp_string(1), leading_themes + "Z;")],
    )
    assert "Z" not in {theme for _, _, theme, _ in first_result}
    second_result = deliver(
        "top-themes", gkg=[make_gkg_line("u", make_timestamp_string(2), "Z;Z;")]
    )
    assert (len(second_result), min(second_result), max(second_result)) == (
        20,
        (DAY, 1, "Z", 3),
        (DAY, 20, "S", 2),
    )


def test_deduplicates_lines_across_restarts(deliver):
    line = make_mention_line(1, make_timestamp_string(1))
    assert len(deliver("distinct-mentions", [line, line])) == 1
    assert (
        len(deliver("distinct-mentions", [line, line + "differs in the last field"]))
        == 2
    )


def test_streaming_ingestion_writes_tables_readable_by_batch_jobs(
    spark, deliver, tmp_path
):
    deliver("ingestion", [make_mention_line(1, make_timestamp_string(1))])
    deliver("ingestion", [make_mention_line(1, make_timestamp_string(1))])
    stored_rows = to_rows(read_mentions(spark, f"{tmp_path}/live"))
    assert stored_rows == [(1, "u1", DAY, "a.example", 1.0)] * 2


def test_file_timestamp_determines_which_lines_are_late(spark, tmp_path):
    late_record = (
        f"{make_timestamp_string(3)}.mentions.csv",
        make_mention_line(1, make_timestamp_string(1, 59, 59), tone="5"),
    )
    files = {
        f"{make_timestamp_string(2, 59, 59)}.mentions.csv": [
            make_mention_line(1, make_timestamp_string(1))
        ],
        late_record[0]: [late_record[1]],
    }
    input_dir = write_files(tmp_path / "feeds", files)
    job = HourlyTone(spark, f"{tmp_path}/live")
    for query in job.start(
        lambda feed: stream_files(spark, input_dir, feed), every="1 second"
    ):
        query.processAllAvailable()
        query.stop()
    assert to_rows(job.result()) == [(make_datetime(1), 1, 1, 1.0, 3.0)]
    assert to_rows(job.late_lines()) == [late_record]


@pytest.mark.parametrize("after_the_write", [False, True])
@pytest.mark.parametrize(
    ("job", "expected"),
    [("theme-tone", ("WAR", DAY, 4, 1.0)), ("event-tone", (1, 3, 2, 2.0, 4.0))],
)
def test_batch_failing_before_or_after_upsert_is_applied_exactly_once(
    spark, deliver, history_dir, monkeypatch, job, expected, after_the_write
):
    job_dirs = {"data_dir": history_dir, "lists_dir": publish_lists(spark, history_dir)}
    lines = [make_mention_line(1, make_timestamp_string(1))], [
        make_gkg_line("u1", make_timestamp_string(1), "WAR;UNLISTED;")
    ]
    original_upsert = UpsertTable.upsert

    def failing_upsert(table, df, label):
        if after_the_write:
            original_upsert(table, df, label)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", failing_upsert)
        deliver(job, *lines, **job_dirs)
    assert deliver(job, *lines, **job_dirs) == [expected]


@pytest.mark.parametrize("waves", [1, 5])
def test_bursts_are_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path, waves
):
    result_df = replay(EventBursts(spark, str(tmp_path)), awkward_dir, waves)
    assert_matches_definition(result_df, "stream_event_bursts", awkward_dir)


def test_streaming_theme_tone_joins_records_across_compaction(
    spark, awkward_dir, tmp_path
):
    job = StreamingThemeTone(spark, str(tmp_path), publish_lists(spark, awkward_dir))
    job.table.compact_after = 1
    assert_matches_definition(
        replay(job, awkward_dir, 3), "stream_theme_daily_tone", awkward_dir
    )
    assert job.table.unused_paths()


def test_event_tone_job_requires_data_dir(deliver):
    with pytest.raises(ValueError, match="data_dir"):
        deliver("event-tone")


@pytest.mark.parametrize(
    "kind", [StreamingThemeTone, StreamingEventTone, EventBursts, BreakingEvents]
)
def test_bytes_read_by_small_batch_do_not_grow_with_history(
    spark, settings, history_dir, tmp_path, kind
):
    settings("spark.sql.shuffle.partitions", "2")
    load_static_input = {
        StreamingThemeTone: publish_lists,
        StreamingEventTone: read_mentions,
    }.get(kind)
    job = kind(
        spark,
        f"{tmp_path}/live",
        *([load_static_input(spark, history_dir)] if load_static_input else []),
    )
    (input_dir := tmp_path / "feeds").mkdir()
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    local_fs_stats = storage_stats.get("file")
    (query,) = job.start(
        lambda feed: stream_files(spark, str(input_dir), feed), every="0.1 seconds"
    )

    def measure_batch_bytes_read(hour: int, event_ids) -> int:
        lines = [
            make_mention_line(
                event_id, make_timestamp_string(hour), article=f"u{event_id}"
            )
            for event_id in event_ids
        ]
        write_files(
            tmp_path / "landing", {f"{make_timestamp_string(hour)}.mentions.csv": lines}
        )
        bytes_before = local_fs_stats.getLong("bytesRead")
        (tmp_path / "landing").rename(input_dir / str(hour))
        query.processAllAvailable()
        return local_fs_stats.getLong("bytesRead") - bytes_before

    try:
        measure_batch_bytes_read(1, range(1, 200))
        bytes_with_small_history = measure_batch_bytes_read(2, [1, 10**6])
        measure_batch_bytes_read(3, range(200, 2000))
        bytes_with_large_history = measure_batch_bytes_read(4, [1, 10**6])
    finally:
        query.stop()
    assert 0 < bytes_with_large_history <= 1.1 * bytes_with_small_history


def process_new_files(job, input_dir: str) -> set[str]:
    """Run a job on unprocessed files and return the names of its stateful operators."""
    (query,) = job.start(lambda feed: stream_files(job.spark, input_dir, feed))
    query.awaitTermination()
    return {operator.operatorName for operator in query.lastProgress.stateOperators}


def test_articles_are_joined_without_per_key_python_state_calls(
    spark, history_dir, tmp_path
):
    job = StreamingThemeTone(
        spark, f"{tmp_path}/live", publish_lists(spark, history_dir)
    )
    mentions = [
        make_mention_line(1, make_timestamp_string(1), article=f"u{n}")
        for n in range(300)
    ]
    crawls = [
        make_gkg_line(f"u{n}", make_timestamp_string(1), "WAR;")
        for n in range(100, 400)
    ]
    for batch_number in 1, 2, 3:
        files = {
            f"{make_timestamp_string(batch_number)}.mentions.csv": mentions,
            f"{make_timestamp_string(batch_number)}.gkg.csv": crawls,
        }
        assert process_new_files(job, write_files(tmp_path / "feeds", files)) == {
            "stateStoreSave"
        }
        assert to_rows(job.result()) == [("WAR", DAY, 200 * batch_number**2, 1.0)]


def test_writes_only_changed_alerts_without_per_key_python_state_calls(spark, tmp_path):
    job = BreakingEvents(spark, f"{tmp_path}/live")
    initial_lines = [
        make_mention_line(n, make_timestamp_string(h), f"s{h}")
        for n in range(1, 301)
        for h in range(2, 7)
    ]
    sixth_source_lines = [
        make_mention_line(n, make_timestamp_string(1 if n == 7 else 9), "late")
        for n in range(1, 301)
    ]
    for batch_number, lines in enumerate([initial_lines, sixth_source_lines]):
        input_dir = write_files(
            tmp_path / "feeds",
            {f"{make_timestamp_string(batch_number)}.mentions.csv": lines},
        )
        assert process_new_files(job, input_dir) == {"stateStoreSave"}
    assert job.result().count() == 300
    assert to_rows(job.alerts.written_as({"batch-1"})) == [
        (7, "late", make_datetime(1), "s5", make_datetime(5), 14_400)
    ]


def test_event_is_buffered_in_state_until_fifth_report(deliver, monkeypatch):
    def update_alert_with_threshold_check(known_reports, new_reports):
        if len(known_reports) + len(new_reports) < 5 and any(
            source == "lone" for _, source in new_reports
        ):
            raise ValueError("an event that cannot raise an alert was put in order")
        return _update_alert(known_reports, new_reports)

    monkeypatch.setattr(
        "moodwire.streaming.events._update_alert", update_alert_with_threshold_check
    )
    initial_lines = [
        make_mention_line(1, make_timestamp_string(hour), f"s{hour}")
        for hour in range(2, 6)
    ]
    assert (
        deliver(
            "breaking-events",
            [*initial_lines, make_mention_line(2, make_timestamp_string(1), "lone")],
        )
        == []
    )
    fifth_source_lines = [make_mention_line(1, make_timestamp_string(1), "late")]
    assert deliver("breaking-events", fifth_source_lines) == [
        (1, "late", make_datetime(1), "s5", make_datetime(5), 14_400)
    ]
