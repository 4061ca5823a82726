"""Tests for the CLI and the Spark session helpers it uses."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from moodwire import workspace
from moodwire.cli import COMMANDS, build_parser, main
from moodwire.session import default_settings
from moodwire.sources import database
from tests.compare import to_rows, query_rows


def test_report_command_applies_options_and_saves_output(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/themes"
    main(
        [
            "top-themes",
            "--data-dir",
            small_dir,
            "--length=3",
            "--save",
            output_path,
            "--format=csv",
        ]
    )
    saved_df = spark.read.csv(output_path, header=True, inferSchema=True)
    assert to_rows(saved_df) == query_rows(small_dir, "FROM $top_themes")[:3]


def test_options_are_parsed_as_parameter_types():
    def parse(command_line: str):
        return build_parser().parse_args(
            [*command_line.split(), "--data-dir", "tables"]
        )

    assert parse("event-map-grid --cell-degrees 4 0.25").cell_degrees == [4.0, 0.25]
    assert parse("event-follow-up-model --test-from 2018-06-01").test_from == date(
        2018, 6, 1
    )
    assert parse("analysis-publish --replace").replace is True
    assert parse("analysis-publish --conf a=b=c").conf == [("a", "b=c")]
    with pytest.raises(SystemExit):
        parse("top-themes --length many")


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for job in COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [job.__name__.replace("_", "-") for job in COMMANDS]
    assert [name for name in names if not re.search(f"`{name}[` ]", readme)] == []


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.make_unique_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert workspace.checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))


def test_cluster_does_not_fall_back_to_temp_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_cluster_does_not_fall_back_to_in_memory_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="jdbc.url"), database.embedded_database(
        spark
    ):
        pass


def test_default_settings_do_not_override_session_config(spark, settings):
    settings("spark.moodwire.chosen", "own")
    defaults = {"spark.moodwire.chosen": "default", "spark.moodwire.open": "default"}
    with default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["own", "default"]
    assert [spark.conf.get(key, None) for key in defaults] == ["own", None]
