"""Tests for theme reports against hand-calculated results."""

from moodwire.plans.dashboard.views import tone_distribution, tone_evolution
from moodwire.plans.rankings.lists import legacy_top_themes
from moodwire.plans.serving.detail import legacy_mention_theme, mentions_with_crawls
from moodwire.plans.themes.entities import organization_daily_tone, theme_country_tone
from moodwire.plans.themes.highlights import theme_extreme_articles, trending_themes
from moodwire.plans.themes.series import (
    theme_daily_article_tone,
    theme_tone_as_of,
    theme_tone_shocks,
)
from tests.compare import assert_same_rows
from tests.samples import make_crawl_row, make_gkg_line, march_date, make_mention_row

NOON = "20180301120000"


def test_legacy_top_themes_counts_whitespace_tokens_but_not_empty_tokens(run):
    gkg = [make_crawl_row("A; A;  ;;"), make_crawl_row(""), make_crawl_row(None)]
    assert_same_rows(run(legacy_top_themes, gkg=gkg), [("A", 2), ("", 1)])


def test_legacy_detail_keeps_blank_tokens_and_drops_empty_lists(run):
    gkg = [make_crawl_row(" A; ;"), make_crawl_row("")]
    result_df = run(legacy_mention_theme, mentions=[make_mention_row()], gkg=gkg)
    assert_same_rows(
        result_df, [(march_date(1), "a", 0.0, theme) for theme in ("A", "", "")]
    )


def test_mention_joins_all_crawls_on_exact_article_identifier(run):
    mentions = [make_mention_row(article=name) for name in ("u", "U", "", None)]
    gkg = [
        make_crawl_row("A"),
        make_crawl_row(None, day=2),
        make_crawl_row("B", ""),
        make_crawl_row("C", None),
    ]
    assert_same_rows(
        run(mentions_with_crawls, mentions=mentions, gkg=gkg),
        [mentions[0] + gkg[0], mentions[0] + gkg[1], mentions[2] + gkg[2]],
    )


def test_tone_evolution_fills_date_gaps_and_uses_seven_day_rolling_window(run):
    day_tone_pairs = [(1, 1), (1, 3), (3, None), (9, 8)]
    mentions = [make_mention_row(day=day, tone=tone) for day, tone in day_tone_pairs]
    assert_same_rows(
        run(tone_evolution, mentions=mentions, gkg=[make_crawl_row("A")]).drop("theme"),
        [
            (march_date(1), 2, 2.0, 2.0, 2.0, 2.0),
            (march_date(3), 1, None, 2.0, 2.0, 2.0),
            *((march_date(day), 0, None, 2.0, 2.0, 2.0) for day in (2, 4, 5, 6, 7)),
            (march_date(8), 0, None, None, 2.0, 2.0),
            (march_date(9), 1, 8.0, 8.0, 4.0, 8.0),
        ],
    )


def test_tone_distribution_floors_tones_into_bins(run):
    mentions = [make_mention_row(tone=tone) for tone in (-0.5, -0.0, 0.9, 12.0, None)]
    assert_same_rows(
        run(tone_distribution, mentions=mentions),
        [(-1, 1, 0.25, 0.25), (0, 2, 0.5, 0.75), (12, 1, 0.25, 1.0)],
    )


def test_tone_shock_requires_seven_baseline_days_in_28_day_lookback(run):
    baseline = list(enumerate([1, -1, 1, -1, 1, -1, 0], start=1))
    series = {"in time": [*baseline, (29, 4)], "too late": [*baseline, (30, 4)]}
    series["too small"] = [*baseline, (8, 2.5)]
    mentions = [
        make_mention_row(1, name, day, tone=tone)
        for name in series
        for day, tone in series[name]
    ]
    result_df = run(
        theme_tone_shocks,
        mentions=mentions,
        gkg=[make_crawl_row(name, name) for name in series],
    )
    assert_same_rows(result_df, [("in time", march_date(29), 1, 4.0, 0.0, 1.0, 4.0)])


def test_as_of_join_uses_latest_crawl_on_or_before_mention_date(run):
    versions = [
        ("OLD", 2),
        ("A", 4),
        ("B;B", 4),
        (None, 5),
        ("FUTURE", 6),
        ("UNDATED", None),
    ]
    gkg = [make_crawl_row(themes, day=day) for themes, day in versions]
    mentions = [make_mention_row(day=day, tone=day) for day in (1, 3, 4, 5)]
    assert_same_rows(
        run(theme_tone_as_of, mentions=mentions, gkg=gkg),
        [
            ("OLD", march_date(3), 1, 3.0),
            ("B", march_date(4), 1, 4.0),
            ("B", march_date(5), 1, 5.0),
        ],
    )


def test_daily_article_tone_weights_articles_equally(run):
    mentions = [make_mention_row(tone=tone) for tone in (4, 5, 6)] + [
        make_mention_row(article="v", tone=1)
    ]
    gkg = [make_crawl_row("A;A"), make_crawl_row("A;B"), make_crawl_row("A", "v")]
    assert_same_rows(
        run(theme_daily_article_tone, mentions=mentions, gkg=gkg),
        [("A", march_date(1), 2, 3.0, 2.0), ("B", march_date(1), 1, 5.0, None)],
    )


def test_trending_themes_treats_missing_previous_week_as_zero(run):
    crawls = [
        ("A;B", "u", 4),
        ("A;B", "u", 5),
        ("A", "v", 11),
        ("A", "v", 11),
        ("A", "u", 19),
    ]
    assert_same_rows(
        run(trending_themes, gkg=[make_crawl_row(*crawl) for crawl in crawls]),
        [(march_date(5), 1, "A", 2, 1, 12 / 11), (march_date(19), 1, "A", 1, 0, 1.1)],
    )


def test_article_can_rank_as_both_most_negative_and_most_positive(run):
    tones = [("p", -5), ("p", 9), ("q", 1), ("r", 1), ("s", 1)]
    mentions = [make_mention_row(article=name, tone=tone) for name, tone in tones]
    result_df = run(
        theme_extreme_articles,
        mentions=mentions,
        gkg=[make_crawl_row("A", name) for name in "pqrs"],
    )
    assert_same_rows(
        result_df.drop("theme", "month_start"),
        [
            ("negative", 1, "p", -5.0),
            ("negative", 2, "q", 1.0),
            ("negative", 3, "r", 1.0),
        ]
        + [
            ("positive", 1, "p", 9.0),
            ("positive", 2, "q", 1.0),
            ("positive", 3, "r", 1.0),
        ],
    )


def test_organizations_are_grouped_case_insensitively_and_counted_once_per_line(run):
    records = [
        ("École; école ;", "-2,1"),
        ("ÉCOLE", "n/a"),
        ("école", "5"),
        ("école", "5"),
    ]
    lines = [
        ("f", make_gkg_line("u", NOON, "", names=names, tone=tone))
        for names, tone in records
    ]
    result_df = run(organization_daily_tone, gkg_lines=lines)
    assert_same_rows(result_df, [("école", march_date(1), 3, 1, 1.5)])


def test_theme_country_pairs_are_counted_once_per_line(run):
    records = [("TAX_WAR;WB_1_WAR", "1#A#XA#;1#B#XA;1#C##;1#D", "3,0")]
    records += [("WAR", "1#A#XA;1#E#xa", "")]
    lines = [
        ("f", make_gkg_line("u", NOON, codes, places=locations, tone=tone))
        for codes, locations, tone in records
    ]
    assert_same_rows(
        run(theme_country_tone, gkg_lines=lines),
        [("WAR", "XA", 2, 3.0), ("WAR", "xa", 1, None)],
    )
