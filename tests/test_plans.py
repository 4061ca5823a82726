"""Tests for the physical plan properties that the main jobs rely on for performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from moodwire.models.market import run_tone_lead_tests
from moodwire.plans.dashboard.cube import theme_source_month_cube, tone_cube
from moodwire.plans.dashboard.views import tone_evolution, topic_by_source
from moodwire.plans.ingestion.links import link_audit
from moodwire.plans.ingestion.quality import validate_lines
from moodwire.plans.publishers.reporting import parse_timed_reports
from moodwire.plans.publishers.slant import source_tone_bias
from moodwire.plans.rankings.lists import SOURCES, THEMES
from moodwire.plans.themes.highlights import theme_extreme_articles, trending_themes
from moodwire.plans.themes.series import compute_daily_tones, theme_tone_as_of
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import FEEDS, MENTIONS
from moodwire.sources.tables import read_table
from tests.samples import make_crawl_row, make_df, make_mention_row


@pytest.fixture
def plan_of(capsys, settings):
    """Disable automatic broadcast joins and return a function that gets a physical plan as text."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_ingestion_prunes_by_year_splits_once_and_never_shuffles(
    spark, small_dir, plan_of, feed
):
    lines_df = read_archive(spark, small_dir, feed, 2018)
    for plan in plan_of(feed.parse(lines_df)), plan_of(validate_lines(lines_df, feed)):
        assert "StringStartsWith(file_name,2018)" in plan
        assert (plan.count("split("), plan.count("Exchange")) == (1, 0)


def test_filtering_on_parsed_values_does_not_split_the_line_again(
    spark, small_dir, plan_of
):
    assert (
        plan_of(parse_timed_reports(read_archive(spark, small_dir, MENTIONS))).count(
            "split("
        )
        == 1
    )


@pytest.mark.parametrize(
    ("ranking", "column"), [(THEMES, "themes"), (SOURCES, SOURCES.key)]
)
def test_ranking_scans_one_column_and_avoids_full_sort(
    spark, small_dir, plan_of, ranking, column
):
    plan = plan_of(
        ranking.top(ranking.counts(read_table(spark, small_dir, ranking.feed)))
    )
    assert get_scanned_columns(plan) == [{column}]
    assert "TakeOrderedAndProject" in plan
    assert (
        plan.count("Exchange"),
        plan.count("partial_count"),
        plan.count("Sort"),
    ) == (1, 1, 0)


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(theme_extreme_articles(spark, small_dir))
    )


@pytest.mark.parametrize(
    "report",
    [
        topic_by_source,
        tone_evolution,
        tone_cube,
        link_audit,
        source_tone_bias,
        theme_tone_as_of,
        trending_themes,
    ],
)
def test_reports_use_only_equi_joins_and_no_python_udfs(
    spark, small_dir, plan_of, report
):
    plan = plan_of(report(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_lead_tests_partition_by_theme_despite_single_partition_calendar(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("moodwire.models.market.checkpoint", lambda df: df)
    returns_df = make_df(
        spark, [(date(2018, 3, 1), 0.1)], "trading_day date, daily_return double"
    )
    plan = plan_of(
        run_tone_lead_tests(compute_daily_tones(spark, small_dir), returns_df)
    )
    assert re.search(r"BroadcastHashJoin \[mention_time_date.*BuildRight", plan)
    assert re.search(r"hashpartitioning\(theme#\d+, lag", plan)


def get_article_partition_counts(plan: str) -> set[int]:
    return set(
        map(int, re.findall(r"hashpartitioning\(mention_identifier#\d+, (\d+)\)", plan))
    )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(200_000_000, 500), (400_000_000, 1000)]
)
def test_cube_partition_count_scales_with_row_count(spark, plan_of, n_rows, n_tasks):
    mentions_df = spark.range(n_rows - 1).selectExpr(
        "string(id) AS mention_identifier",
        "string(id % 7) AS mention_source_name",
        "date_from_unix_date(int(id % 90)) AS mention_time_date",
        "float(id % 5) AS mention_doc_tone",
    )
    gkg_df = make_df(spark, [("1", "WAR")], "document_identifier string, themes string")
    cube_df = theme_source_month_cube(
        mentions_df, gkg_df, THEMES.members(gkg_df), SOURCES.members(mentions_df)
    )
    assert get_article_partition_counts(plan_of(cube_df)) == {n_tasks}


def test_theme_join_sizes_partitions_by_rows_per_task(run, plan_of, monkeypatch):
    monkeypatch.setattr("moodwire.operators.theme_join.ROWS_PER_TASK", 2)
    mentions = [make_mention_row(article=f"u{n}") for n in range(700)]
    gkg = [make_crawl_row("WAR", f"u{n}") for n in range(300)]
    plan = plan_of(run(theme_extreme_articles, mentions=mentions, gkg=gkg))
    assert get_article_partition_counts(plan) == {500}
