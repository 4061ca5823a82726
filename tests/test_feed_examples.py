"""Tests for feed and ranking reports against hand-computed results. All lines are synthetic."""

from moodwire.plans.ingestion.delays import delivery_delays
from moodwire.plans.ingestion.entity_tables import gkg_entity_tables
from moodwire.plans.ingestion.links import link_audit
from moodwire.plans.ingestion.quality import (
    comma_cut_loss,
    feed_field_profile,
    theme_dictionary,
)
from moodwire.plans.publishers.reporting import first_reporters, source_overlap
from moodwire.plans.publishers.slant import source_tone_bias
from moodwire.plans.rankings.blind_spots import list_coverage, source_name_variants
from tests.compare import assert_same_rows
from tests.samples import (
    make_crawl_row,
    make_entity_line,
    make_gkg_line,
    march_date,
    make_mention_line,
    make_mention_row,
    write_tables,
)

NOON = "20180301120000"


def test_field_profile_counts_trailing_fields_and_code_points(run):
    lines = [("f", line) for line in ("a\t", "A\té😀\tx", "a", "")]
    assert_same_rows(
        run(feed_field_profile, gkg_lines=lines),
        [
            ("gkg", 0, 3, 0, 0, 2, 1),
            ("gkg", 1, 2, 1, 1, 1, 2),
            ("gkg", 2, 1, 2, 0, 1, 1),
        ],
    )


def test_comma_truncates_field_and_drops_subsequent_fields(run):
    lines = [
        make_mention_line(1, NOON, article="u,1"),
        make_mention_line(1, NOON, tone="-2,75"),
    ]
    lines.append(",1\t\t\t\ts")
    losses_df = run(comma_cut_loss, mention_lines=[("f", line) for line in lines])
    assert losses_df.count() == 20
    assert_same_rows(
        losses_df.filter("n_lost + n_changed > 0").drop("feed"),
        [
            ("mention_identifier", 3, 0, 1),
            ("mention_source_name", 3, 1, 0),
            ("mention_doc_tone", 3, 1, 1),
        ],
    )


def test_theme_dictionary_reports_codes_with_colliding_or_empty_names(run):
    line = make_gkg_line("u", NOON, "TAX_WAR;WB_12_WAR;TAX_WAR;;TAX_7;A_1_B")
    assert_same_rows(
        run(theme_dictionary, gkg_lines=[("f", line)]),
        [("TAX_WAR", "WAR", 2, 2), ("WB_12_WAR", "WAR", 1, 2)]
        + [("TAX_7", "", 1, 1), ("A_1_B", "A   B", 1, 1)],
    )


def test_link_audit_counts_unmatched_mentions_and_join_fan_out(run):
    mentions = [
        make_mention_row(),
        make_mention_row(),
        make_mention_row(2, "v"),
        make_mention_row(None, None, None),
    ]
    gkg = [
        make_crawl_row("A"),
        make_crawl_row("A"),
        make_crawl_row(None),
        make_crawl_row("A", None),
    ]
    assert_same_rows(
        run(link_audit, mentions=mentions, gkg=gkg, news_events=[(1, *[None] * 10)]),
        [(march_date(1), 3, 1, 1, 2, 6, 1), (None, 1, 0, 1, 0, 0, 1)],
    )


def test_delay_bucket_upper_bound_is_inclusive(run):
    file_names = [
        "20180301121500",
        "20180301121501",
        "20180301130000",
        "20180601120000",
        "unstamped",
    ]
    assert_same_rows(
        run(
            delivery_delays,
            mention_lines=[(name, make_mention_line(1, NOON)) for name in file_names],
        ),
        [
            ("mentions", 15, 1, 0.25),
            ("mentions", 60, 2, 0.75),
            ("mentions", None, 1, 1.0),
        ],
    )


def test_list_coverage_excludes_201st_theme_and_null_source(run):
    top_themes = ";".join(f"A{n}" for n in range(200))
    gkg = [make_crawl_row(top_themes, "other"), make_crawl_row("A0;Z;")]
    mentions = [make_mention_row(tone=4.0), make_mention_row(source=None, tone=-2.0)]
    assert_same_rows(
        run(list_coverage, mentions=mentions, gkg=gkg),
        [(march_date(1), 4, 0.5, 0.5, 0.25, 1.0, 4.0)],
    )


def test_source_name_variants_map_to_most_common_spelling(run):
    mentions = [
        make_mention_row(source=name) for name in ("ab", "ab", "AB ", "a b", None)
    ]
    assert_same_rows(
        run(source_name_variants, mentions=mentions),
        [("ab", 2, "ab", 3), ("AB ", 1, "ab", 3)],
    )


def test_tone_bias_is_relative_to_unweighted_mean_of_other_sources(run):
    source_tones = [(1, "a", 0), (1, "a", 4), (1, "b", 0), (1, "c", -2)]
    source_tones += [(2, "a", 1), (2, "b", 2), (3, "a", 9)]
    mentions = [
        make_mention_row(event_id, source=source, tone=tone)
        for event_id, source, tone in source_tones
    ]
    assert_same_rows(
        run(source_tone_bias, mentions=mentions),
        [("a", 2, 1.0, 2.0), ("b", 2, 0.5, 0.5), ("c", 1, -3.0, 3.0)],
    )


def test_overlap_counts_each_shared_event_once(run):
    events_by_source = {"a": [1, 1, 2, 3, None], "B": [1, 2, None], "c": [9], "": [1]}
    mentions = [
        make_mention_row(event_id, source=name)
        for name in events_by_source
        for event_id in events_by_source[name]
    ]
    assert_same_rows(
        run(source_overlap, mentions=mentions), [("B", "a", 2, 3, 2, 2 / 3)]
    )


def test_tied_sources_count_as_first_but_not_sole_first_reporter(run):
    mentions = [(1, "a", "0000"), (1, "b", "0000"), (2, "a", "0000"), (2, "b", "0130")]
    mentions += [(2, "b", "5900"), (3, "c", "0000")]
    lines = [
        ("f", make_mention_line(event_id, f"2018030112{mmss}", source))
        for event_id, source, mmss in mentions
    ]
    assert_same_rows(
        run(first_reporters, mention_lines=lines),
        [("a", 2, 2, 1, 0.0), ("b", 2, 1, 0, 0.75)],
    )


def test_entities_are_parsed_or_quarantined_idempotently(spark, tmp_path):
    locations = "1# Town, Land #xa###95.5#n/a#9#40;1#Land#XA#1"
    line = make_entity_line(
        "r", "u", "WB_1_WAR,7;TAX_12,8; ;", locations, "Doe, J., 3;Doe, J., 3", "A,x;B"
    )
    data_dir = write_tables(
        tmp_path, gkg_lines=[("f", line), ("g", line), ("g", "cut short")]
    )
    gkg_entity_tables(spark, data_dir, data_dir)
    null_location = (None, None, None)
    assert_same_rows(
        gkg_entity_tables(spark, data_dir, data_dir).drop(
            "record_id", "document_identifier"
        ),
        [
            ("theme", "WAR", 7, *null_location, "loaded"),
            ("theme", "TAX_12,8", None, *null_location, "no_name"),
            ("location", "Town, Land", 40, "xa", 95.5, None, "loaded"),
            ("location", "1#Land#XA#1", None, *null_location, "malformed"),
            *[("person", "Doe, J.", 3, *null_location, "loaded")] * 2,
            ("organization", "A,x", None, *null_location, "bad_offset"),
            ("organization", "B", None, *null_location, "malformed"),
        ],
    )
    assert spark.read.parquet(f"{data_dir}/entities/table=quarantine").count() == 4
