"""Tests for event reports against hand-computed results."""

from datetime import datetime

from moodwire.plans.dashboard.maps import event_map, event_map_grid
from moodwire.plans.events.actions import actor_pair_tone, event_type_tone
from moodwire.plans.events.coverage import (
    event_lifespan,
    event_tone_spread,
    event_top_themes,
)
from moodwire.plans.events.duplicates import duplicate_events
from moodwire.plans.events.places import event_hotspots, event_surroundings
from moodwire.plans.events.revisions import event_revisions
from tests.compare import assert_same_rows
from tests.samples import (
    make_crawl_row,
    make_event_line,
    make_event_row,
    march_date,
    make_mention_row,
)


def make_geo_event(
    event_id: int, lat: float | None, long: float, day: int = 1
) -> tuple:
    return make_event_row(event_id, day=march_date(day), lat=lat, long=long)


def make_actor_event(
    event_id: int, actor1="A", actor2="B", code="04", score=None, tone=None
) -> tuple:
    return (
        event_id,
        march_date(1),
        actor1,
        actor2,
        code,
        score,
        1,
        tone,
        "",
        None,
        None,
    )


def test_map_includes_boundary_coordinates_and_only_mentioned_events(run):
    events = [
        make_geo_event(1, 0, 0),
        make_geo_event(2, -90, 180),
        make_geo_event(3, 0, 180.5),
        make_geo_event(4, None, 0),
    ]
    mentions = [make_mention_row(event_id, tone=event_id) for event_id in (1, 2, 3, 4)]
    assert_same_rows(
        run(
            event_map, news_events=[*events, make_geo_event(5, 1, 1)], mentions=mentions
        ),
        [
            (1, march_date(1), "Town", 0.0, 0.0, 1, 1.0),
            (2, march_date(1), "Town", -90.0, 180.0, 1, 2.0),
        ],
    )


def test_map_grid_counts_each_event_once_per_cell(run):
    events = [
        make_geo_event(1, -0.25, 1.0),
        make_geo_event(1, -0.25, 1.75),
        make_geo_event(2, -3.0, 1.0),
    ]
    assert_same_rows(
        run(event_map_grid, news_events=events, mentions=[make_mention_row(tone=4.0)]),
        [(8.0, -1, 0, 2, 1, 4.0), (2.0, -1, 0, 1, 1, 4.0), (2.0, -2, 0, 1, 0, None)]
        + [(0.5, -1, 2, 1, 1, 4.0), (0.5, -1, 3, 1, 1, 4.0), (0.5, -6, 2, 1, 0, None)],
    )


def test_neighbours_match_across_antimeridian_within_three_days_inclusive(run):
    # At the equator, 0.5 degrees is 56 km and 1 degree is 111 km.
    events = [
        make_geo_event(1, 0, 179.75),
        make_geo_event(2, 0, -179.75, 4),
        make_geo_event(2, 0, 180, 4),
    ]
    events += [make_geo_event(3, 0, 179.75, 5), make_geo_event(4, 0, 178.75)]
    mentions = [
        make_mention_row(1),
        make_mention_row(2, tone=2.0),
        make_mention_row(2, tone=None),
    ]
    result_df = run(event_surroundings, news_events=events, mentions=mentions)
    assert_same_rows(
        result_df.filter("global_event_id = 1"),
        [(1, march_date(1), 0.0, 179.75, 1, 2, 2.0)],
    )


def test_hotspot_merges_diagonal_cells_across_antimeridian(run):
    coordinates = (
        [(10.5, 179.5)] * 2 + [(11.5, 180.0)] * 3 + [(50.5, 5.5)] * 2 + [(9.5, 179.5)]
    )
    result_df = run(
        event_hotspots,
        news_events=[
            make_geo_event(event_id, *point)
            for event_id, point in enumerate(coordinates)
        ],
    )
    assert_same_rows(
        result_df.drop("month_start"),
        [
            (10, 179, 2, 10, 179, 2, 5),
            (11, -180, 3, 10, 179, 2, 5),
            (50, 5, 2, 50, 5, 1, 2),
        ],
    )


def test_tone_spread_requires_five_named_sources_and_weights_them_equally(run):
    source_tones = [
        ("b", -2),
        ("a", -2),
        ("c", 0),
        ("e", 2),
        ("d", 1),
        ("d", 3),
        ("", 9),
    ]
    mentions = [
        make_mention_row(1, source=name, tone=tone) for name, tone in source_tones
    ]
    mentions += [
        make_mention_row(2, source=name, tone=tone) for name, tone in source_tones[1:]
    ]
    assert_same_rows(
        run(event_tone_spread, mentions=mentions), [(1, 5, 0.0, 2.0, "a", "d")]
    )


def test_lifespan_uses_earliest_peak_day_and_inclusive_halfway_threshold(run):
    day_tones = [(1, None), (3, 1), (3, 2), (4, 3), (8, 4), (8, None), (None, 9)]
    mentions = [make_mention_row(day=day, tone=tone) for day, tone in day_tones]
    assert_same_rows(
        run(event_lifespan, mentions=mentions),
        [(1, 6, march_date(1), march_date(8), march_date(3), march_date(3), None, 2.5)],
    )


def test_top_themes_deduplicates_events_and_returns_five_themes(run):
    tables = {
        "news_events": [make_event_row(1)] * 2,
        "gkg": [make_crawl_row("F;F;E;D;C;B;A")],
    }
    assert_same_rows(
        run(
            event_top_themes,
            mentions=[make_mention_row(tone=2.0), make_mention_row(7)],
            **tables,
        ),
        [
            (1, 1, "F", 2, 2.0),
            *((1, rank, theme, 1, 2.0) for rank, theme in enumerate("ABCD", 2)),
        ],
    )


def test_reverse_actor_pair_tone_uses_same_month(run):
    events = [
        make_actor_event(1),
        make_actor_event(1),
        make_actor_event(2, "B", "A"),
        make_actor_event(3, "A", "A"),
        make_actor_event(3, "A", ""),
    ]
    mentions = [
        make_mention_row(1, tone=1),
        make_mention_row(1, day=32, tone=5),
        make_mention_row(2, tone=-3),
    ]
    assert_same_rows(
        run(
            actor_pair_tone,
            news_events=events,
            mentions=[*mentions, make_mention_row(3)],
        ),
        [
            ("A", "B", march_date(1), 1, 1, 1.0, -3.0),
            ("A", "B", march_date(32), 1, 1, 5.0, None),
            ("B", "A", march_date(1), 1, 1, -3.0, 1.0),
        ],
    )


def test_event_type_tone_aggregates_distinct_records(run):
    events = [make_actor_event(1, score=2.0, tone="1.5")] * 2 + [
        make_actor_event(2, tone="n/a"),
        make_actor_event(2, code="4"),
    ]
    mentions = [
        make_mention_row(1, tone=-1),
        make_mention_row(1, tone=0),
        make_mention_row(2, tone=4.5),
    ]
    assert_same_rows(
        run(
            event_type_tone,
            news_events=[*events, make_actor_event(3)],
            mentions=mentions,
        ),
        [("04", 2, 2.0, 1.5, 2.0, 2.0), ("4", 1, None, None, 4.5, None)],
    )


def test_new_version_is_created_only_when_record_changes(run):
    updates = [("01", 2), ("02", 2), ("03", 5), ("03", 4), ("04", 2)]
    lines = [
        (
            f"20180301{hour}0000.export.csv",
            make_event_line(1, "20180301", "A", "B", "04", 1, n_mentions),
        )
        for hour, n_mentions in updates
    ]
    v1_start, v2_start, v3_start = (datetime(2018, 3, 1, hour) for hour in (1, 3, 4))
    versions_df = run(event_revisions, event_lines=lines)
    assert_same_rows(
        versions_df.select("version", "num_mentions", "valid_from", "valid_until"),
        [
            (1, 2, v1_start, v2_start),
            (2, 5, v2_start, v3_start),
            (3, 2, v3_start, None),
        ],
    )


def test_duplicates_match_transitively_across_days_antimeridian_and_pole(run):
    # Along a great circle, 0.2 degrees is 22 km and 0.25 degrees is 28 km.
    chained_events = [
        make_geo_event(5, 0, 179.7),
        make_geo_event(4, 0, 179.9, 2),
        make_geo_event(6, 0, -179.9, 3),
    ]
    isolated_events = [
        make_geo_event(7, 0, 179.45),
        make_geo_event(8, 0, -179.9, 5),
        make_actor_event(9),
        make_actor_event(10),
    ]
    polar_events = [
        make_geo_event(11, 89.9, 0),
        make_geo_event(12, 89.9, 180),
        make_geo_event(13, 89.9, 180),
    ]
    mentions = [
        make_mention_row(5, tone=1),
        make_mention_row(6, tone=2),
        make_mention_row(7, tone=None),
    ]
    assert_same_rows(
        run(
            duplicate_events,
            news_events=chained_events * 2 + isolated_events + polar_events,
            mentions=mentions,
        ),
        [(event_id, 4, 3, 2, 1.5) for event_id in (4, 5, 6)]
        + [
            (7, 7, 1, 1, None),
            *((event_id, event_id, 1, 0, None) for event_id in (8, 9, 10)),
        ]
        + [(event_id, 11, 3, 0, None) for event_id in (11, 12, 13)],
    )
