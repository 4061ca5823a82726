"""Tests that check models against exact NumPy solutions or measure accuracy on held-out rows."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, expr, sin

from moodwire.models import allocation, ridge
from moodwire.models.allocation import fit_lda
from moodwire.models.article_tone import article_tone_prediction, theme_tone_weights
from moodwire.models.completion import source_theme_tone_completion
from moodwire.models.follow_up import event_follow_up_model
from moodwire.models.market import run_tone_lead_tests, tone_return_signal
from moodwire.models.segments import source_segments
from moodwire.models.tone_series import (
    find_change_points,
    theme_tone_forecast,
    tone_regimes,
)
from moodwire.models.topics import assign_topics, theme_topics
from tests.compare import (
    assert_same_rows,
    to_rows,
    parametrize_reports,
    query_rows,
    query_table,
)
from tests.samples import make_edge_case_tables, make_df, write_tables

ARTICLE_TONES_SQL = """
    SELECT document_identifier, avg(mention_doc_tone) AS tone
    FROM (SELECT DISTINCT document_identifier FROM gkg WHERE document_identifier <> '')
    LEFT JOIN mentions ON mention_identifier = document_identifier
    GROUP BY ALL
"""


def compute_error_ratio(result: pd.DataFrame) -> float:
    """Return the test error relative to a baseline that always predicts the mean training tone."""
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    error = np.linalg.norm(test.actual_tone - test.predicted_tone)
    return error / np.linalg.norm(test.actual_tone - train.actual_tone.mean())


def query_tone_series(data_dir: str, themes_table: str) -> list[tuple]:
    return query_rows(
        data_dir,
        f"""
        SELECT
            theme,
            list(mention_time_date ORDER BY mention_time_date),
            list(avg_tone ORDER BY mention_time_date)
        FROM $daily_tones
        WHERE theme IN (SELECT theme FROM {themes_table})
        GROUP BY theme
        """,
    )


@parametrize_reports(theme_tone_weights)
def test_theme_weights_solve_the_normal_equations(result, data_dir):
    themes = [theme for theme, _ in query_rows(data_dir, "FROM $top_themes")]
    labels = pd.Series(dict(query_rows(data_dir, ARTICLE_TONES_SQL))).dropna()
    article_themes = query_table(data_dir, "FROM $article_themes").to_pandas()
    article_themes = article_themes[article_themes.theme.isin(themes)]
    x = pd.crosstab(article_themes.document_identifier, article_themes.theme)
    x = x.reindex(index=labels.index, columns=themes, fill_value=0).to_numpy()
    x_centred = x - x.mean(axis=0)
    y = labels.to_numpy()
    gram = x_centred.T @ x_centred / len(y) + 0.001 * np.eye(len(themes))
    weights = np.linalg.solve(gram, x_centred.T @ y / len(y))
    intercept = y.mean() - x.mean(axis=0) @ weights

    expected = [(*row, intercept) for row in zip(themes, x.sum(axis=0), weights)]
    assert_same_rows(result, expected, tolerance=1e-6)


@parametrize_reports(article_tone_prediction)
def test_every_article_has_expected_split_and_finite_prediction(result, data_dir):
    result = to_rows(result)
    expected = [
        (
            article,
            "unlabelled" if tone is None else "train" if len(article) % 5 else "test",
            tone,
        )
        for article, tone in query_rows(data_dir, ARTICLE_TONES_SQL)
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert np.isfinite([row[3] for row in result]).all()


@parametrize_reports(
    article_tone_prediction, source_theme_tone_completion, on=["medium", "large"]
)
def test_tone_predictions_beat_mean_baseline_on_held_out_rows(result):
    assert compute_error_ratio(result.to_pandas()) <= 0.92


def test_held_out_tones_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["mentions"] = [
        (*row[:4], 77.0) if len(row[1] or "") % 5 == 0 else row
        for row in tables["mentions"]
    ]
    before_df, after_df = (
        article_tone_prediction(spark, data_dir).select(
            "document_identifier", "predicted_tone"
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(after_df, to_rows(before_df), tolerance=1e-6)


@parametrize_reports(source_theme_tone_completion)
def test_completion_covers_full_theme_source_matrix(result, data_dir):
    expected = query_rows(
        data_dir,
        """
        SELECT
            theme,
            mention_source_name,
            CASE
                WHEN avg_tone IS NULL THEN 'unlabelled'
                WHEN (i + j) % 5 = 0 THEN 'test'
                ELSE 'train'
            END,
            avg_tone
        FROM (SELECT theme, row_number() OVER (ORDER BY -n_occurrences, theme) i FROM $top_themes)
        JOIN (
            SELECT *, row_number() OVER (ORDER BY -n_mentions, mention_source_name NULLS FIRST) j
            FROM $top_sources
        ) ON mention_source_name IS NOT NULL
        LEFT JOIN $topic_by_source USING (theme, mention_source_name)
        """,
    )
    result = to_rows(result)
    assert_same_rows([row[:4] for row in result], expected)
    assert np.isfinite([row[4] for row in result]).all()


@parametrize_reports(event_follow_up_model)
def test_follow_up_outcomes_and_splits(result, data_dir):
    event_days = query_rows(
        data_dir,
        """
        SELECT global_event_id, list(mention_time_date) FROM mentions
        WHERE global_event_id IS NOT NULL AND mention_time_date IS NOT NULL GROUP BY ALL
        """,
    )
    latest_day = max(max(days) for _, days in event_days)
    week = timedelta(7)
    expected = []
    for event_id, days in event_days:
        first_day = min(days)
        split = "train" if first_day < date(2018, 10, 1) else "test"
        outcome = split, any(first_day < day <= first_day + week for day in days)
        expected.append(
            (
                event_id,
                first_day,
                *(("open", None) if first_day + week > latest_day else outcome),
            )
        )

    result = to_rows(result)
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] <= 1 for row in result)


@parametrize_reports(event_follow_up_model, on=["large"])
def test_follow_up_model_meets_auc_and_calibration_thresholds(result):
    test = result.to_pandas().query("data_split == 'test'").astype({"followed": bool})
    n_positive = test.followed.sum()
    n_negative = (~test.followed).sum()
    auc = (
        test.probability.rank()[test.followed].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.58
    assert test.probability.mean() == pytest.approx(test.followed.mean(), abs=0.05)


@parametrize_reports(theme_tone_forecast)
def test_forecast_matches_simple_exponential_smoothing(result, data_dir):
    expected = []
    for theme, days, tones in query_tone_series(data_dir, "$theme_counts"):
        if len(tones) < 10:
            continue
        fits = []
        for alpha in (0.05, 0.1, 0.2, 0.4, 0.6, 0.8):
            level, errors = tones[0], []
            for tone in tones[1:]:
                errors.append(tone - level)
                level += alpha * errors[-1]
            fits.append((alpha, float(np.sqrt(np.mean(np.square(errors)))), level))
        min_rmse = min(rmse for _, rmse, _ in fits)
        best_fit = next(fit for fit in fits if fit[1] <= min_rmse + 1e-9)
        expected.append((theme, len(tones), days[-1], *best_fit))
    assert_same_rows(result, expected)


def compute_segmentation_cost(
    values: np.ndarray, bounds: list[int], penalty: float
) -> float:
    return sum(
        values[a:b].var() * (b - a) + penalty for a, b in itertools.pairwise(bounds)
    )


@pytest.mark.parametrize("n", [1, 2, 7, 11])
def test_change_points_match_brute_force_minimum_cost(n):
    values = np.random.default_rng(n).normal(size=n).cumsum() * 2
    segmentations = (
        [0, *points, n]
        for k in range(n)
        for points in itertools.combinations(range(1, n), k)
    )
    min_cost = min(
        compute_segmentation_cost(values, bounds, 3) for bounds in segmentations
    )
    assert compute_segmentation_cost(
        values, find_change_points(values, 3), 3
    ) == pytest.approx(min_cost)


@parametrize_reports(tone_regimes)
def test_regimes_split_each_top_theme_at_change_points(result, data_dir):
    expected = [
        (
            theme,
            days[start],
            days[end - 1],
            end - start,
            float(np.mean(tones[start:end])),
        )
        for theme, days, tones in query_tone_series(data_dir, "$top_themes")
        for start, end in itertools.pairwise(find_change_points(np.array(tones), 50))
    ]
    assert_same_rows(result, expected)


@parametrize_reports(source_segments, on=["awkward", "small", "medium", "large"])
def test_source_clustering_is_deterministic_and_meets_quality_thresholds(
    spark, result, data_dir
):
    assert_same_rows(source_segments(spark, data_dir), to_rows(result))
    occurrences = query_table(
        data_dir,
        """
        FROM $theme_occurrences
        WHERE source_common_name <> '' AND theme IN (SELECT theme FROM $top_themes)
        QUALIFY count(*) OVER (PARTITION BY source_common_name) >= 20
        """,
    ).to_pandas()
    counts = pd.crosstab(occurrences.source_common_name, occurrences.theme)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result = result.to_pandas().set_index("source_common_name")
    assert sorted(result.index) == list(counts.index)
    result = result.loc[counts.index]

    assert list(result.n_occurrences) == list(counts.sum(axis=1))
    assert set(result.segment) == set(range(8))
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(profiles)), result.segment]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.9
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_profiles", [1, 3])
def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, n_profiles):
    gkg = [("u", None, f"s{n}", f"T{n % n_profiles};" * (20 + n)) for n in range(12)]
    result = source_segments(spark, write_tables(tmp_path, gkg=gkg)).toPandas()
    assert set(result.segment) == set(range(n_profiles))
    assert result.distance.max() == pytest.approx(0)


def test_saved_topic_model_recovers_theme_groups_and_their_tone(spark, tmp_path):
    rng, day = random.Random(3), date(2018, 5, 1)
    tone_by_group = {"SPORT": 4.0, "CRIME": -6.0, "MARKET": 1.0}
    groups = rng.choices(list(tone_by_group), k=600)
    gkg = [
        (f"u{n}", day, "s", ";".join(f"{group} {k}" for k in rng.sample(range(8), 6)))
        for n, group in enumerate(groups)
    ]
    mentions = [
        (n, f"u{n}", day, "s", tone_by_group[group]) for n, group in enumerate(groups)
    ]
    data_dir = write_tables(tmp_path, gkg=gkg, mentions=mentions)

    topics = theme_topics(
        spark, data_dir, n_topics=6, model_dir=f"{tmp_path}/model"
    ).collect()
    assert_same_rows(
        theme_topics(spark, data_dir, seed=9, model_dir=f"{tmp_path}/model"), topics
    )
    assert sum(topic.n_mentions for topic in topics) == len(mentions)
    for topic in topics:
        (group,) = {theme.split()[0] for theme in topic.leading_themes.split("; ")}
        assert topic.avg_tone == pytest.approx(tone_by_group[group])


@parametrize_reports(theme_topics, on=["awkward"])
def test_topics_count_every_mention_of_a_themed_article_once(result, data_dir):
    expected = query_rows(
        data_dir,
        """
        SELECT mention_time_date, count(*) FROM mentions
        WHERE mention_identifier IN (SELECT document_identifier FROM $article_themes) GROUP BY ALL
        """,
    )
    daily_counts = result.group_by("mention_time_date").aggregate(
        [("n_mentions", "sum")]
    )
    assert_same_rows(daily_counts, expected)


def test_lead_tests_distinguish_leading_theme_from_coincident_lagging_and_noise(spark):
    rng = np.random.default_rng(5)
    days = [day.date() for day in pd.bdate_range("2018-01-01", periods=200)]
    signal = rng.normal(size=len(days))
    returns = 0.01 * np.roll(signal, 2) + 0.01 * rng.normal(size=len(days))
    tones = {
        "LEADER": signal,
        "SAME DAY": 100 * returns + rng.normal(size=len(days)),
        "ECHO": 100 * np.roll(returns, 1),
        "FLAT": np.ones(len(days)),
        "RARE": signal[:10],
        **{f"NOISE {n}": rng.normal(size=len(days)) for n in range(30)},
    }
    daily_tones_df = make_df(
        spark,
        [
            (theme, day, 1, float(tone))
            for theme in tones
            for day, tone in zip(days, tones[theme])
        ],
        "theme string, mention_time_date date, n_toned bigint, tone_sum double",
    )
    returns_df = make_df(
        spark,
        [*zip(days, returns.tolist()), (None, 0.1), (days[0], None)],
        "trading_day date, daily_return double",
    )

    result = (
        run_tone_lead_tests(daily_tones_df, returns_df)
        .toPandas()
        .sort_values("p_value")
    )
    (lead,) = result[result.leads].itertuples()
    assert (lead.theme, lead.lag) == ("LEADER", 2)
    assert not {"FLAT", "RARE"} & set(result.theme)

    n_train = int(lead.n_days * 0.7)
    x = np.column_stack([signal, returns, np.ones(len(days))])[:n_train]
    coefficients, (rss,), *_ = np.linalg.lstsq(x, returns[2 : n_train + 2], rcond=None)
    standard_error = np.sqrt(rss / (n_train - 3) * np.linalg.inv(x.T @ x)[0, 0])
    assert lead.slope == pytest.approx(coefficients[0])
    assert lead.t_statistic == pytest.approx(coefficients[0] / standard_error)
    train_sizes = (result.n_days * 0.7).astype(int)
    z = np.arcsinh(result.t_statistic.abs() / np.sqrt(train_sizes - 3)) * np.sqrt(
        train_sizes - 4
    )
    expected_p_values = [math.erfc(value / math.sqrt(2)) for value in z]
    assert list(result.p_value) == pytest.approx(expected_p_values, rel=0.003, abs=0)
    scaled_p = result.p_value.to_numpy() * len(result) / np.arange(1, len(result) + 1)
    assert result.q_value.to_numpy() == pytest.approx(
        np.minimum.accumulate(scaled_p[::-1])[::-1]
    )


def test_independent_themes_lead_and_correlated_proxy_only_predicts(spark):
    days = [day.date() for day in pd.bdate_range("2018-01-01", periods=250)]
    first, second, tone_noise, return_noise = np.random.default_rng(8).normal(
        size=(4, len(days))
    )
    returns = 0.01 * (1.5 * np.roll(first, 1) + np.roll(second, 3) + return_noise / 2)
    tones = {"FIRST": first, "SECOND": second, "COMPANION": first + tone_noise}
    daily_tones_df = make_df(
        spark,
        [
            (theme, day, 1, tone)
            for theme in tones
            for day, tone in zip(days, tones[theme])
        ],
        "theme string, mention_time_date date, n_toned bigint, tone_sum double",
    )
    returns_df = make_df(
        spark, zip(days, returns), "trading_day date, daily_return double"
    )
    assert_same_rows(
        run_tone_lead_tests(daily_tones_df, returns_df)
        .where("predicts")
        .select("theme", "lag", "leads"),
        [("FIRST", 1, True), ("SECOND", 3, True), ("COMPANION", 1, False)],
    )


def test_rare_token_in_large_vocabulary_affects_prediction(spark):
    common_tokens_expr = "transform(sequence(1, 300), n -> string(id % 400 * 300 + n))"
    common_df = spark.range(1600).selectExpr(
        f"{common_tokens_expr} AS tokens", "0D AS label"
    )
    rare_df = spark.range(1).selectExpr("array('rare') AS tokens", "9D AS label")
    model = ridge.fit_with_hashing(common_df.union(rare_df), penalty=1e-4)
    assert model.predict(rare_df).first().prediction > 5


def test_ridge_regression_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_ITERATIONS", 1)
    tokens = array(expr("string(id % 7)"), expr("string(-id % 5)")).alias("tokens")
    with pytest.raises(RuntimeError, match="converge"):
        ridge.fit_with_hashing(
            spark.range(60).select(tokens, sin("id").alias("label")), penalty=1e-4
        )


def test_topic_model_includes_every_article_and_theme(spark):
    unique_themes_expr = (
        "transform(sequence(1, 100), n -> string(id * 100 + n)) AS tokens"
    )
    articles_df = spark.range(300).selectExpr(
        "string(id) AS document_identifier", unique_themes_expr
    )
    model = fit_lda(articles_df, n_topics=2, seed=0)
    assert np.sum(model["counts"].to_pylist()) == pytest.approx(300 * 100)
    assert assign_topics(articles_df, model).where("topic_share >= 0.5").count() == 300


@parametrize_reports(tone_return_signal, on=["large"])
def test_best_return_predictor_is_among_few_detected_leads(result, data_dir):
    (best_predictor,) = query_rows(
        data_dir,
        """
        WITH tones AS (
            SELECT theme, mention_time_date AS day, avg(mention_doc_tone) AS tone
            FROM $theme_rows GROUP BY ALL
        )
        SELECT later.theme, 1 AS lag
        FROM tones later
        JOIN tones earlier ON earlier.theme = later.theme AND earlier.day + 1 = later.day
        JOIN (SELECT trading_day, avg(daily_return) AS gain FROM stock_returns GROUP BY ALL)
            ON trading_day = later.day + 1
        GROUP BY later.theme HAVING count(*) >= 60
        ORDER BY regr_r2(gain, later.tone - earlier.tone) * count(*) DESC LIMIT 1
        """,
    )
    leads = to_rows(result.filter(result["leads"]).select(["theme", "lag"]))
    assert best_predictor in leads
    assert len(leads) < result.num_rows / 100


def test_tiled_inference_matches_per_row_mixtures_and_counts(monkeypatch):
    monkeypatch.setattr(allocation, "TOKENS_PER_TILE", 16)
    rng, n_topics = np.random.default_rng(0), 4
    model = pa.table({"slot": range(9), "counts": list(rng.gamma(1, 9, (9, n_topics)))})
    topics = allocation._TopicMatrix(model)
    rows = [rng.integers(9, size=length) for length in [*rng.integers(1, 6, 80), 40]]
    expected_mixtures = np.ones((len(rows), n_topics))
    expected_counts = np.zeros((10, n_topics))
    for row, mixture in zip(rows, expected_mixtures):
        for _ in range(allocation.STEPS_PER_ROW):
            posteriors = topics.probabilities[row] * np.where(
                mixture > 1, mixture - 0.5, mixture * mixture / 2
            )
            posteriors /= posteriors.sum(axis=1, keepdims=True)
            mixture[:] = posteriors.sum(axis=0) + 1 / n_topics
        np.add.at(expected_counts, row, posteriors)
    token_ids = pa.array(rows)
    actual_counts = np.zeros_like(expected_counts)
    topics.add_counts(token_ids, actual_counts)
    assert actual_counts == pytest.approx(expected_counts, rel=1e-9)
    assert topics.mixes(token_ids) == pytest.approx(expected_mixtures, rel=1e-9)
    assert all(
        tile.size <= 16 or len(tile) == 1 for _, tile in topics._tiles(token_ids)
    )
