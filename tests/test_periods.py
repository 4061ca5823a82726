"""Tests for rankings and analysis restricted to a date range."""

from datetime import date

from moodwire.cli import build_parser
from moodwire.functions.periods import Period
from moodwire.plans.rankings.lists import top_sources, top_themes
from moodwire.plans.serving.periods import period_analysis
from moodwire.sources.tables import read_gkg, read_mentions
from tests.compare import to_rows
from tests.samples import make_event_row, write_tables

OLD, NEW = date(2017, 12, 31), date(2018, 1, 1)
YEAR_2017 = Period(date(2017, 1, 1), OLD)
YEAR_2018 = Period(NEW, date(2018, 12, 31))


def write_two_year_tables(data_dir) -> str:
    return write_tables(
        data_dir,
        mentions=[
            (1, "u", OLD, "a", 1.0),
            (1, "u", NEW, "b", 3.0),
            (1, "u", None, "c", 9.0),
        ],
        gkg=[
            ("u", OLD, "a", "WAR;"),
            ("u", NEW, "a", "PEACE;"),
            ("u", None, "a", "NEVER;"),
        ],
        news_events=[make_event_row(1, mentions=7, day=date(2010, 1, 1))],
    )


def test_period_filter_is_pushed_down_to_scan(spark, settings, tmp_path):
    settings("spark.sql.maxMetadataStringLength", "1000")
    data_dir = write_two_year_tables(tmp_path)
    for reader, column in (
        (read_mentions, "mention_time_date"),
        (read_gkg, "gkg_date"),
    ):
        plan = (
            reader(spark, data_dir, YEAR_2018)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert f"GreaterThanOrEqual({column},2018-01-01)" in plan
        assert f"LessThanOrEqual({column},2018-12-31)" in plan
    assert to_rows(top_themes(spark, data_dir, period=YEAR_2018)) == [("PEACE", 1)]
    assert to_rows(top_sources(spark, data_dir, period=Period(last_day=OLD))) == [
        ("a", 1)
    ]


def test_cli_parses_periods():
    period_args = ["--periods", "2017-01-01..2017-12-31", "2018-01-01..2018-12-31"]
    args = build_parser().parse_args(
        ["period-analysis", "--data-dir", "d", *period_args]
    )
    assert args.periods == [YEAR_2017, YEAR_2018]
