"""Tests for raw file ingestion: file name filtering, reloads, incremental loads and quarantine."""

from datetime import date, datetime

import pytest

from moodwire.plans.ingestion.load import (
    import_table,
    ingest_feeds,
    reload_mentions,
    run_ingestion,
)
from moodwire.plans.ingestion.quality import feed_gaps, feed_quarantine
from moodwire.plans.ingestion.resume import load_new_files
from moodwire.sources import loads
from moodwire.sources.archive import archive_files, read_archive
from moodwire.sources.feeds import FEEDS, MENTIONS
from moodwire.sources.files import list_files, read_files
from moodwire.sources.loads import IncrementalLoader
from moodwire.sources.tables import read_events, read_gkg, read_mentions
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    to_rows,
    query_rows,
)
from tests.samples import (
    make_event_line,
    make_df,
    make_gkg_line,
    make_mention_line,
    write_files,
    write_tables,
)

# Synthetic test data; the malformed lines are intentional.
FILES = {
    "20181231234500.mentions.csv": [
        make_mention_line(1, "20181231234500", ' "Odd", Name ', "u,1", "2.5"),
        "",
        make_mention_line(2, "20171130000000"),
        '"3\tcut short',
    ],
    "late/20190101000000.mentions.csv": [make_mention_line(4, "20181231234500")],
    "20181231234500.mentions.csv.bak": [make_mention_line(5, "20181231234500")],
    "20181231234500.export.csv": [
        make_event_line(1, "20181231", "A", "B", "04", 1, 2, 3, "T, L", 4, 5)
    ],
    "20181231234500.gkg.csv": [
        make_gkg_line("u1", "20181231234500", "TAX_A;", counts="X#T, L")
    ],
}
NEW_YEARS_EVE = date(2018, 12, 31)


@pytest.fixture
def input_dir(tmp_path) -> str:
    return write_files(tmp_path / "feeds", FILES)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "tables")


def collect_event_ids(df) -> list:
    return sorted((row.global_event_id for row in df.collect()), key=str)


def test_ingestion_filters_year_by_file_name_and_keeps_malformed_lines(
    spark, input_dir, output_dir
):
    report_df = run_ingestion(spark, input_dir, output_dir, 2018)
    assert_same_rows(
        read_mentions(spark, output_dir),
        [
            (1, "u,1", NEW_YEARS_EVE, ' "Odd", Name ', 2.5),
            (2, "u1", date(2017, 11, 30), "a.example", 1.0),
            (None, None, None, None, None),
        ],
    )
    assert_same_rows(
        report_df.groupBy("feed").sum(), [("mentions", 3), ("events", 1), ("gkg", 1)]
    )


def test_replacing_year_preserves_late_rows_from_other_years(
    spark, input_dir, output_dir
):
    for year in (2018, 2019, 2018):
        run_ingestion(spark, input_dir, output_dir, year)
    assert collect_event_ids(read_mentions(spark, output_dir)) == [
        1,
        1,
        2,
        2,
        4,
        None,
        None,
    ]
    run_ingestion(spark, input_dir, output_dir, 2018, replace=True)
    assert collect_event_ids(read_mentions(spark, output_dir)) == [1, 2, 4, None]


def test_reload_from_archive_is_idempotent(spark, small_dir, output_dir):
    initial_rows = to_rows(reload_mentions(spark, small_dir, 2018, output_dir))
    assert_same_rows(reload_mentions(spark, small_dir, 2018, output_dir), initial_rows)


def test_cut_at_comma_drops_fields_after_first_comma(spark, input_dir, output_dir):
    run_ingestion(spark, input_dir, output_dir, 2018, cut_at_comma=True)
    assert (1, None, NEW_YEARS_EVE, ' "Odd"', None) in to_rows(
        read_mentions(spark, output_dir)
    )
    assert to_rows(read_events(spark, output_dir))[0][-4:] == ("3", "T", None, None)
    assert to_rows(read_gkg(spark, output_dir)) == [
        ("u1", NEW_YEARS_EVE, "a.example", None)
    ]


def test_ingests_archive_on_non_default_file_system(
    spark, settings, small_dir, tmp_path
):
    settings("fs.viewfs.mounttable.archive.link./in", f"file://{small_dir}")
    settings("fs.viewfs.mounttable.archive.link./out", tmp_path.as_uri())
    report_df = ingest_feeds(
        spark, "viewfs://archive/in", output_dir="viewfs://archive/out/tables"
    )
    assert_matches_definition(report_df, "ingest_feeds", small_dir)


def test_archive_round_trip_preserves_rows(spark, small_dir, output_dir, tmp_path):
    lines_by_file = {}
    for feed in FEEDS:
        for file_name, line in to_rows(read_archive(spark, small_dir, feed)):
            lines_by_file.setdefault(file_name, []).append(line)
    archive_files(spark, write_files(tmp_path / "restored", lines_by_file), output_dir)
    for feed in FEEDS:
        original_rows = to_rows(read_archive(spark, small_dir, feed))
        assert_same_rows(read_archive(spark, output_dir, feed), original_rows)


def test_imports_table_with_upstream_column_names(spark, tmp_path, output_dir):
    row = (7, "u1", NEW_YEARS_EVE, "a.example", 0.5)
    schema = (
        "GLOBALEVENTID int, MentionIdentifier string, MentionTimeDate date, "
        "MentionSourceName string, MentionDocTone float"
    )
    make_df(spark, [row], schema).write.parquet(f"{tmp_path}/old")
    import_table(spark, "mentions", f"{tmp_path}/old", output_dir, 2018)
    assert to_rows(read_mentions(spark, output_dir)) == [row]


def test_incremental_load_ingests_only_new_files(spark, tmp_path, input_dir):
    def load(**options):
        return collect_event_ids(
            load_new_files(spark, "mentions", input_dir, f"{tmp_path}/out", **options)
        )

    assert load(max_files=1) == [1, 2, None]
    write_files(
        tmp_path / "feeds", {"20180101000000.mentions.csv": [make_mention_line(6, "")]}
    )
    assert load() == load() == [1, 2, 4, 6, None]
    assert collect_event_ids(read_mentions(spark, f"{tmp_path}/out")) == [
        1,
        2,
        4,
        6,
        None,
    ]


def test_incremental_load_does_not_reopen_loaded_files(
    spark, tmp_path, input_dir, output_dir
):
    loader = IncrementalLoader(spark, output_dir, MENTIONS)
    lines_df = read_files(spark, input_dir, MENTIONS)
    listing = list_files(spark, input_dir, MENTIONS)
    assert loader.load(lines_df, 1, listing) == 1
    # Write an invalid checksum so that any attempt to reread the loaded file fails.
    checksum = b"crc\0" + (512).to_bytes(4, "big") + b"none"
    (tmp_path / "feeds" / ".20181231234500.mentions.csv.crc").write_bytes(checksum)
    assert loader.load(lines_df, None, listing) == 1
    assert collect_event_ids(loader.table()) == [1, 2, 4, None]
    with pytest.raises(Exception, match="Checksum"):
        lines_df.collect()


def test_rejects_mixing_yearly_and_incremental_loads(spark, tmp_path, input_dir):
    run_ingestion(spark, input_dir, f"{tmp_path}/by_year", 2018)
    with pytest.raises(ValueError, match="ledger"):
        load_new_files(spark, "mentions", input_dir, f"{tmp_path}/by_year")
    load_new_files(spark, "mentions", input_dir, f"{tmp_path}/by_file")
    with pytest.raises(ValueError, match="file by file"):
        run_ingestion(spark, input_dir, f"{tmp_path}/by_file", 2018)


@pytest.mark.parametrize("recorded_files", [0, 5])
def test_write_missing_from_ledger_is_invisible_and_not_duplicated_on_resume(
    spark, awkward_dir, output_dir, recorded_files
):
    lines_df = read_archive(spark, awkward_dir, MENTIONS)
    interrupted_loader = IncrementalLoader(spark, output_dir, MENTIONS)
    interrupted_loader.load(lines_df, recorded_files)
    recorded_rows = to_rows(interrupted_loader.table())
    interrupted_loader.store(lines_df, interrupted_loader.pending_files(lines_df, 7))
    assert_same_rows(interrupted_loader.table(), recorded_rows)

    resumed_loader = IncrementalLoader(spark, output_dir, MENTIONS)
    assert resumed_loader.load(lines_df) > 7
    commits = resumed_loader.rows.commits()
    assert resumed_loader.load(lines_df) == 0
    assert resumed_loader.rows.commits() == commits
    assert_same_rows(
        resumed_loader.table(), query_rows(awkward_dir, "FROM $typed_mentions")
    )


def test_ledger_compaction_preserves_load_history(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(loads, "COMPACT_AFTER", 2)
    lines_df = read_archive(spark, awkward_dir, MENTIONS)
    loader = IncrementalLoader(spark, output_dir, MENTIONS)
    assert [loader.load(lines_df, 1) for _ in range(3)] == [1, 1, 1]
    assert (
        len({path.rpartition("/")[0] for path in loader.ledger.read().inputFiles()})
        == 1
    )
    assert loader.load(lines_df) > 0
    assert loader.load(lines_df) == 0
    assert_same_rows(loader.table(), query_rows(awkward_dir, "FROM $typed_mentions"))


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, awkward_dir, output_dir
):
    reasons = {
        row.reason for row in feed_quarantine(spark, awkward_dir, output_dir).collect()
    }
    assert reasons == {
        "field_count",
        "event_id",
        "date",
        "identifier",
        "number",
        "coordinates",
    }
    checked_df = spark.read.parquet(f"{output_dir}/checked_lines")
    assert_same_rows(
        checked_df.select("feed", "file_name", "raw_line"),
        query_rows(awkward_dir, "FROM $all_lines WHERE raw_line <> ''"),
    )


def test_missing_feed_is_single_gap_and_empty_line_counts_as_present(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        mention_lines=[
            ("20180101000000.mentions.csv", ""),
            ("20180101005959.mentions.csv", "x"),
        ],
        event_lines=[("20180101001500.export.csv", "x"), ("unstamped.export.csv", "x")],
    )
    slots = [datetime(2018, 1, 1, 0, minute) for minute in (0, 15, 30, 45)]
    gaps = [("mentions", 1, 2), ("events", 0, 0), ("events", 2, 3), ("gkg", 0, 3)]
    expected = [
        (feed, slots[first], slots[last], last - first + 1)
        for feed, first, last in gaps
    ]
    assert_same_rows(feed_gaps(spark, data_dir), expected)
