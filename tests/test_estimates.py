"""Tests that compare sketches, quantiles and samples with exact results."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from moodwire.operators.quantiles import exact_quantiles
from moodwire.operators.sampling import sample_per_group
from moodwire.plans.rankings import heavy_hitters
from moodwire.plans.serving.detail import mention_theme_sample
from moodwire.plans.themes import monthly
from moodwire.plans.themes.monthly import (
    approx_theme_reach,
    estimate_reach_between,
    build_reach_sketches,
)
from moodwire.sources.tables import read_gkg, read_mentions
from tests.compare import assert_same_rows, to_rows, parametrize_reports, query_rows
from tests.samples import make_df, write_tables

EXACT_REACH_SQL = """
    count(*), count(DISTINCT mention_identifier), count(DISTINCT mention_source_name),
    count(DISTINCT global_event_id)
"""


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    exact_counts = np.array(list(exact.values()))
    errors = np.abs(np.array([estimated[key] for key in exact]) - exact_counts)
    assert not errors[:, 0].any()
    assert (errors <= np.maximum(0.05 * exact_counts, 2)).all()


@parametrize_reports(approx_theme_reach, on=["awkward", "large"])
def test_reach_estimates_are_within_five_percent(result, data_dir):
    exact = query_rows(
        data_dir,
        f"""
        SELECT theme, month_start, {EXACT_REACH_SQL} FROM $theme_rows
        WHERE month_start IS NOT NULL GROUP BY theme, ROLLUP (month_start)
        """,
    )
    estimated = to_rows(result)
    assert_close_counts(
        *({row[:2]: row[2:] for row in rows} for rows in (estimated, exact))
    )


def test_stored_sketches_estimate_reach_for_month_range(spark, medium_dir, tmp_path):
    approx_theme_reach(spark, medium_dir, str(tmp_path))
    month_range = date(2018, 3, 1), date(2018, 6, 1)
    estimated = to_rows(monthly.stored_theme_reach(spark, str(tmp_path), *month_range))
    exact = query_rows(
        medium_dir,
        f"""
        SELECT theme, {EXACT_REACH_SQL} FROM $theme_rows
        WHERE month(month_start) BETWEEN 3 AND 6 GROUP BY theme
        """,
    )
    assert_close_counts(
        *({row[0]: row[1:] for row in rows} for rows in (estimated, exact))
    )


def test_duplicates_and_row_order_do_not_change_reach(spark, medium_dir):
    mentions_df = read_mentions(spark, medium_dir)
    gkg_df = read_gkg(spark, medium_dir)
    duplicated_tables = mentions_df.union(mentions_df).repartition(5), gkg_df.union(
        gkg_df
    ).repartition(3)
    expected_df, actual_df = (
        estimate_reach_between(build_reach_sketches(*tables)).drop("n_mentions")
        for tables in ((mentions_df, gkg_df), duplicated_tables)
    )
    assert_same_rows(actual_df, to_rows(expected_df))


@pytest.mark.parametrize("size", ["awkward_dir", "large_dir"])
def test_heavy_hitters_are_within_error_bounds(
    spark, request, settings, monkeypatch, size
):
    data_dir = request.getfixturevalue(size)
    settings("spark.sql.files.maxPartitionBytes", "1m")
    monkeypatch.setattr(heavy_hitters, "MERGE_FAN_IN", 1)
    result_rows = to_rows(heavy_hitters.approx_top_mentions(spark, data_dir))
    for dimension, column in heavy_hitters.DIMENSIONS.items():
        values = query_rows(
            data_dir, f"SELECT {column}::TEXT FROM mentions WHERE {column} IS NOT NULL"
        )
        exact, n_rows = Counter(value for (value,) in values), len(values)
        estimates = {
            row[1]: row[2]
            for row in result_rows
            if (row[0], row[3]) == (dimension, n_rows)
        }
        assert {
            item for item in exact if exact[item] >= n_rows / 500
        } <= estimates.keys()
        for item, estimate in estimates.items():
            assert exact[item] >= n_rows / 1000
            assert abs(estimate - exact[item]) <= n_rows / 1000


def test_weighted_quantiles_match_numpy_across_magnitudes(spark):
    rng = np.random.default_rng(4)
    groups = {
        None: [-3e38, -1.0, -1e-40, 0.0, 5e-324, 1.0, 1.7e308],
        "one bucket": (1 + rng.random(300) / 1000).tolist(),
        "wide": rng.normal(0, 50, 300).tolist(),
        "single": [2.5],
    }
    rows = [
        (key, value, int(rng.integers(1, 9))) for key in groups for value in groups[key]
    ]
    probabilities = {"low": 0.0, "tenth": 0.1, "median": 0.5, "high": 1.0}
    expected = []
    for key in groups:
        expanded_values = [
            value for group, value, n in rows if group == key for _ in range(n)
        ]
        expected.append(
            (
                key,
                len(expanded_values),
                *np.quantile(expanded_values, list(probabilities.values())),
            )
        )
    counts_df = make_df(spark, rows, "key string, value double, n bigint")
    assert_same_rows(
        exact_quantiles(counts_df, ["key"], "value", probabilities), expected
    )


def test_tone_quantiles_are_exact_with_skewed_article_key(spark, tmp_path):
    day = date(2018, 5, 5)
    tones = np.random.default_rng(6).normal(size=50_000).astype("float32")
    data_dir = write_tables(
        tmp_path,
        mentions=[
            (1, "live" if n % 5 else f"u{n}", day, "s", tone)
            for n, tone in enumerate(tones)
        ],
        gkg=[
            ("live", day, "s", "A;B;B"),
            *((f"u{n}", day, "s", "A") for n in range(50_000)),
        ],
    )
    hot_key_tones = tones[np.arange(50_000) % 5 > 0]
    tones_by_theme = {"A": tones, "B": np.repeat(hot_key_tones, 2)}
    result = to_rows(monthly.theme_tone_quantiles(spark, data_dir))
    assert {row[0]: row[2] for row in result} == {"A": 50_000, "B": 80_000}
    for theme, _, _, *quantiles in result:
        exact = np.quantile(tones_by_theme[theme].astype(float), [0.05, 0.5, 0.95])
        assert quantiles == pytest.approx(exact, abs=1e-9)


def test_sample_per_group_is_uniform_and_deterministic_per_seed(spark):
    # In each of 4000 groups the value n occurs n times, and 3 of the 10 occurrences are sampled.
    counts_df = spark.range(4000).withColumn("n", explode(lit([1, 2, 3, 4])))
    counts_df = counts_df.withColumn("value", col("n"))
    sampled_rows = to_rows(sample_per_group(counts_df, ["id"], 3, seed=1))
    value_counts = Counter(value for _, value, *_ in sampled_rows)
    assert value_counts == pytest.approx(
        {n: 4000 * n * 0.3 for n in (1, 2, 3, 4)}, rel=0.08
    )
    assert_same_rows(
        sample_per_group(counts_df.repartition(3), ["id"], 3, seed=1), sampled_rows
    )
    assert sorted(to_rows(sample_per_group(counts_df, ["id"], 3, seed=2))) != sorted(
        sampled_rows
    )


def test_huge_counts_are_sampled_without_materializing_rows(spark):
    rows = [
        (group, weight, weight * 10**17) for group in range(100) for weight in (1, 3)
    ]
    counts_df = make_df(spark, rows, "group int, copies int, n bigint")
    sample_df = sample_per_group(counts_df, ["group"], 1000, seed=0)
    sample_counts = dict(to_rows(sample_df.groupBy("copies").count()))
    assert sum(sample_counts.values()) == 100_000
    assert sample_counts[3] == pytest.approx(
        75_000, abs=4 * (100_000 * 0.75 * 0.25) ** 0.5
    )


def test_mention_sample_is_uniform_regardless_of_mentions_per_article(spark, tmp_path):
    # Each theme has one article with tones 1, 1, 1, 2, 2, 3 and one, listed twice, with tones 4, 5.
    tones = {"long": [1.0, 1.0, 1.0, 2.0, 2.0, 3.0], "short": [4.0, 5.0]}
    mentions, gkg = [], []
    for n in range(200):
        mentions += [
            (1, f"{name}{n}", None, "s", tone) for name in tones for tone in tones[name]
        ]
        gkg += [
            (f"{name}{n}", None, "s", f"T{n}") for name in ("long", "short", "short")
        ]
    data_dir = write_tables(tmp_path, mentions=mentions, gkg=gkg)
    samples = [
        mention_theme_sample(spark, data_dir, size=5, seed=seed) for seed in range(3)
    ]
    tone_counts = Counter(
        row.mention_doc_tone for sample_df in samples for row in sample_df.collect()
    )
    assert tone_counts == pytest.approx(
        {1.0: 900, 2.0: 600, 3.0: 300, 4.0: 600, 5.0: 600}, abs=70
    )
