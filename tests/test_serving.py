"""Tests for publishing the ranked lists and serving tables."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from moodwire.plans.rankings.lists import SOURCES, top_sources, top_themes
from moodwire.plans.serving.detail import mention_theme_filtered
from moodwire.plans.serving.event_tone import top_events
from moodwire.sources.database import SETTINGS_PREFIX, Database, embedded_database
from moodwire.sources.tables import CSV_OPTIONS
from tests.compare import assert_same_rows, to_rows, query_rows
from tests.samples import make_event_row, make_df, write_tables


@pytest.fixture
def database(spark):
    with embedded_database(spark) as empty_db:
        yield empty_db


def list_user_tables(database: Database) -> list[tuple]:
    return to_rows(
        database.read("(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t")
    )


def get_declared_types(database: Database, table: str) -> dict[str, str]:
    columns_query = f"""(
        SELECT columnname, CAST(columndatatype AS VARCHAR(99)) AS declared
        FROM sys.syscolumns JOIN sys.systables ON referenceid = tableid
        WHERE tablename = '{table.upper()}'
    ) t"""
    return dict(to_rows(database.read(columns_query)))


def test_each_run_overwrites_parquet_list_and_appends_to_csv(
    spark, awkward_dir, tmp_path
):
    all_sources = to_rows(top_sources(spark, awkward_dir, str(tmp_path)))
    assert {None, "", "a ", 'q"x,y'} <= {name for name, _ in all_sources}
    assert (
        to_rows(top_sources(spark, awkward_dir, str(tmp_path), length=3))
        == all_sources[:3]
    )
    reader = spark.read.schema(SOURCES.schema).options(**CSV_OPTIONS, nullValue="\\N")
    assert_same_rows(
        reader.csv(f"{tmp_path}/top_source.csv"), all_sources + all_sources[:3]
    )


def test_ties_at_cutoff_are_broken_by_byte_order_with_nulls_first(spark, tmp_path):
    names = ["\U0001f600", "Ａ", "a", "", None]
    data_dir = write_tables(
        tmp_path, mentions=[(1, "u", None, name, 0.0) for name in names]
    )
    assert [
        name for name, _ in to_rows(top_sources(spark, data_dir, length=4))
    ] == names[:0:-1]


def test_top_events_excludes_unmentioned_events_before_limit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        news_events=[
            make_event_row(event_id, mentions=event_id) for event_id in range(100)
        ],
        mentions=[(event_id, "u", None, "s", 1.0) for event_id in (1, 2, 3, 99)],
    )
    assert_same_rows(
        top_events(spark, data_dir, length=3).select("global_event_id"), zip([99, 3, 2])
    )


def test_detail_export_is_filtered_by_published_lists(spark, awkward_dir, tmp_path):
    theme, _ = top_themes(spark, awkward_dir, str(tmp_path), length=1).first()
    source, _ = top_sources(spark, awkward_dir, str(tmp_path), length=1).first()
    expected = query_rows(
        awkward_dir,
        f"""
        FROM $mention_theme WHERE theme = '{theme}' AND mention_source_name = '{source}'
        """,
    )
    assert len(expected) > 300
    exported_df = mention_theme_filtered(spark, awkward_dir, lists_dir=str(tmp_path))
    assert_same_rows(exported_df, expected)


def test_database_reads_session_config_and_hides_password_in_repr(spark, settings):
    # The URL and password are dummy test values.
    for key, value in {
        "url": "jdbc:x://db.example",
        "password": "made-up",
        "writers": "3",
    }.items():
        settings(SETTINGS_PREFIX + key, value)
    configured_db = Database.from_settings(spark)
    assert (configured_db.options, configured_db.writers) == (
        {"password": "made-up"},
        3,
    )
    assert "made-up" not in repr(configured_db)


def test_database_round_trip_preserves_strings_nulls_and_doubles(spark, database):
    rows = [
        ("a", None, 1 / 3),
        (" A\u00a0\U0001f600 ", "", None),
        ("b", "x" * 40_000, -1e-9),
    ]
    notes_df = make_df(spark, rows, "name string, note string, tone double")
    database.load(notes_df, "notes", column_types="name VARCHAR(45)")
    assert_same_rows(database.read("notes"), rows, tolerance=0)


def test_partitioned_read_of_large_table_returns_all_rows(spark, database, monkeypatch):
    monkeypatch.setattr("moodwire.sources.database.ROWS_PER_READER", 10)
    rows = [(n, date(2018, 1, n) if n else None) for n in range(30)]
    database.load(make_df(spark, rows, "n int, day date"), "days")
    result_df = database.read_in_ranges("days", "day")
    assert result_df.select(spark_partition_id()).distinct().count() == database.writers
    assert_same_rows(result_df, rows)


def test_duplicates_from_task_retry_do_not_reach_target_table(
    spark, database, monkeypatch
):
    original_count = Database.count
    injected_tables = []

    def inject_duplicate_once_and_count(self, staging_table):
        if not injected_tables:
            injected_tables.append(staging_table)
            self.execute(f"INSERT INTO {staging_table} VALUES (0)")
        return original_count(self, staging_table)

    monkeypatch.setattr(Database, "count", inject_duplicate_once_and_count)
    database.load(spark.range(5), "numbers")
    assert_same_rows(database.read("numbers"), zip(range(5)))
    assert list_user_tables(database) == [("NUMBERS",)]


def test_failed_replace_preserves_existing_rows(spark, database):
    database.execute('CREATE TABLE numbers ("id" BIGINT CHECK ("id" < 3))')
    database.load(spark.range(2), "numbers")
    with pytest.raises(Exception, match="check constraint"):
        database.load(spark.range(9), "numbers", replace=True)
    assert_same_rows(database.read("numbers"), zip(range(2)))
    assert list_user_tables(database) == [("NUMBERS",)]
