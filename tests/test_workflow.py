"""End-to-end tests from raw files to serving tables, on a dataset small enough to check by hand."""

from datetime import date

import pytest

from moodwire.plans.serving import workflow
from moodwire.plans.serving.workflow import feeds_to_dashboard, run_workflow
from moodwire.sources.database import SETTINGS_PREFIX, embedded_database
from tests.compare import assert_same_rows, to_rows
from tests.samples import make_event_line, make_gkg_line, make_mention_line, write_files

POLICE, WATER = "ROLE POLICE", "WATER SUPPLY"
JAN_1, JAN_2 = date(2018, 1, 1), date(2018, 1, 2)
STAGES = ["ingestion", "themes", "sources", "analysis"]
OUTPUTS = [
    *(f"tables/{name}.parquet" for name in ("mentions", "news_events", "gkg")),
    *(f"lists/top_{name}.parquet" for name in ("theme", "source")),
    *(f"serving/{name}" for name in ("agg1", "agg2", "event")),
]

# Synthetic data with an invalid date, an invalid ID and commas in three different fields.
FILES = {
    "mentions/20180103000000.mentions.csv": [
        make_mention_line(100, "20180101120000", "a.example", "x/1", "2.0"),
        make_mention_line(100, "20180101130000", "b.example", "x/1", "4.0"),
        make_mention_line(101, "20180102000000", "a.example", "x/2", "-1.5"),
        make_mention_line(101, "20180102000000", "a.example", "x/1,y", "3.0"),
        make_mention_line(102, "20181345000000", "b.example", "x/2", "n/a"),
        make_mention_line("abc", "20180103000000", "c.example", "x/3", "1.0"),
    ],
    "gkg/20180103000000.gkg.csv": [
        make_gkg_line("x/1", "20180101120000", "TAX_ROLE_POLICE;WB_1979_WATER_SUPPLY;"),
        make_gkg_line("x/2", "20180102000000", "WB_1979_WATER_SUPPLY;TAX_123;"),
        make_gkg_line("x/3", "20180103000000", ""),
        make_gkg_line(
            "x/4", "20180103000000", "TAX_ROLE_POLICE;", counts="KILL#10#Town, Land;"
        ),
    ],
    "events/20180103000000.export.csv": [
        make_event_line(
            100, "20180101", "POLICE", "LAND", "04", 1, 5, 2.5, "Town, Land", 48.5, 2.25
        ),
        make_event_line(
            101,
            "20180102",
            "ISLE",
            "",
            "19",
            -10,
            9,
            -1,
            "Isle",
            36,
            138,
            actor_place="A, B",
        ),
        make_event_line(102, "20180102", "", "", "01", "3.5", 9, "0.0"),
        make_event_line(103, "20180103", "UNION", "", "02", "", 50, "1.0"),
    ],
}


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("feeds"), FILES)


@pytest.fixture(scope="module")
def finished(spark, input_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("finished"))
    assert run_workflow(spark, input_dir, output_dir, 2018) == STAGES
    return output_dir


def assert_same_outputs(spark, output_dir: str, expected_dir: str) -> None:
    for output in OUTPUTS:
        expected = to_rows(spark.read.parquet(f"{expected_dir}/{output}"))
        assert_same_rows(spark.read.parquet(f"{output_dir}/{output}"), expected)
    for output in ("lists/top_theme.csv", "lists/top_source.csv"):
        expected = to_rows(spark.read.csv(f"{expected_dir}/{output}"))
        assert_same_rows(spark.read.csv(f"{output_dir}/{output}"), expected)


def test_lists_and_serving_tables_contain_expected_rows(spark, finished):
    def read_output(name):
        return spark.read.parquet(f"{finished}/{name}")

    assert to_rows(read_output("lists/top_theme.parquet")) == [(POLICE, 2), (WATER, 2)]
    assert to_rows(read_output("lists/top_source.parquet")) == [
        ("a.example", 3),
        ("b.example", 2),
        ("c.example", 1),
    ]
    assert_same_rows(
        read_output("serving/agg1"),
        [
            (POLICE, JAN_1, 2, 3.0),
            (WATER, JAN_1, 2, 3.0),
            (WATER, JAN_2, 1, -1.5),
            (WATER, None, 1, None),
        ],
    )
    assert_same_rows(
        read_output("serving/agg2"),
        [
            (POLICE, JAN_1, "a.example", 1, 2.0),
            (POLICE, JAN_1, "b.example", 1, 4.0),
            (WATER, JAN_1, "a.example", 1, 2.0),
            (WATER, JAN_1, "b.example", 1, 4.0),
            (WATER, JAN_2, "a.example", 1, -1.5),
            (WATER, None, "b.example", 1, None),
        ],
    )
    assert_same_rows(
        read_output("serving/event").select(
            "global_event_id", "action_geo_full_name", "event_avg_tone"
        ),
        [(101, "Isle", 0.75), (102, "", None), (100, "Town, Land", 3.0)],
    )


def test_resuming_after_each_stage_matches_uninterrupted_run(
    spark, input_dir, finished, tmp_path
):
    for stage in STAGES:
        assert run_workflow(
            spark, input_dir, str(tmp_path), 2018, stop_after=stage
        ) == [stage]
    assert run_workflow(spark, input_dir, str(tmp_path), 2018) == []
    assert_same_outputs(spark, str(tmp_path), finished)
    assert spark.read.csv(f"{tmp_path}/lists/top_theme.csv").count() == 2


def test_stage_failing_before_completion_marker_reruns_without_duplicates(
    spark, input_dir, finished, tmp_path, monkeypatch
):
    original_touch = workflow.HadoopFolder.touch
    failed_stages = []

    def fail_once_per_marker(folder, name):
        if name not in failed_stages:
            failed_stages.append(name)
            raise InterruptedError
        original_touch(folder, name)

    monkeypatch.setattr(workflow.HadoopFolder, "touch", fail_once_per_marker)
    for _ in STAGES:
        with pytest.raises(InterruptedError):
            run_workflow(spark, input_dir, str(tmp_path), 2018)
    assert (failed_stages, run_workflow(spark, input_dir, str(tmp_path), 2018)) == (
        STAGES,
        ["analysis"],
    )
    assert_same_outputs(spark, str(tmp_path), finished)


def test_workflow_loads_serving_tables_into_database(
    spark, settings, input_dir, finished, tmp_path
):
    with pytest.raises(ValueError, match="jdbc.url"):
        run_workflow(spark, input_dir, str(tmp_path), 2018, to_database=True)
    with embedded_database(spark) as database:
        settings(f"{SETTINGS_PREFIX}url", database.url)
        run_workflow(spark, input_dir, str(tmp_path), 2018, to_database=True)
        for table in ("agg1", "agg2", "event"):
            expected = to_rows(spark.read.parquet(f"{finished}/serving/{table}"))
            assert_same_rows(database.read(table), expected)


def test_workflow_runs_on_non_default_file_system(
    spark, settings, input_dir, finished, tmp_path
):
    settings("fs.viewfs.mounttable.store.link./feeds", f"file://{input_dir}")
    settings("fs.viewfs.mounttable.store.link./warehouse", tmp_path.as_uri())
    paths = "viewfs://store/feeds", "viewfs://store/warehouse/news"
    assert (run_workflow(spark, *paths, 2018), run_workflow(spark, *paths, 2018)) == (
        STAGES,
        [],
    )
    assert_same_outputs(spark, f"{tmp_path}/news", finished)


def test_comma_truncation_propagates_to_serving_tables(spark, input_dir, tmp_path):
    run_workflow(spark, input_dir, str(tmp_path), 2018, cut_at_comma=True)
    themes_df = spark.read.parquet(f"{tmp_path}/lists/top_theme.parquet")
    assert to_rows(themes_df) == [(WATER, 2), (POLICE, 1)]
    events_df = spark.read.parquet(f"{tmp_path}/serving/event")
    assert_same_rows(
        events_df.select("global_event_id", "action_geo_full_name", "event_avg_tone"),
        [(101, None, -1.5), (102, "", None), (100, "Town", 3.0)],
    )
