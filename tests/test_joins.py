"""Tests for the Bloom filter used to pre-filter rows before a join."""

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from moodwire.operators import joins
from moodwire.operators.joins import apply_bloom_filter
from tests.compare import assert_same_rows
from tests.samples import make_df


@pytest.mark.parametrize(
    ("values_per_word", "most_passing"), [(3, 0.006), (10, 0.08), (100, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, values_per_word, most_passing
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1024)
    n_keys = 1024 * values_per_word
    n_unmatched = 200_000
    filtered_df = apply_bloom_filter(
        spark.range(n_keys + n_unmatched), ["id"], spark.range(n_keys)
    )
    n_passed, n_matches = filtered_df.agg(
        count("*"), count_if(col("id") < n_keys)
    ).first()
    assert n_matches == n_keys
    assert n_passed - n_matches <= most_passing * n_unmatched


def test_bloom_filter_preserves_matching_rows_and_is_null_safe(spark):
    schema = "name string, n bigint"
    df = make_df(spark, [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, None)], schema)
    keys_df = make_df(spark, [("a", 1), ("a", 1), (None, None), ("b", 2)], schema)
    filtered_df = apply_bloom_filter(df, df.columns, keys_df)
    assert_same_rows(filtered_df, [("a", 1), ("a", 1), (None, None)])
    assert apply_bloom_filter(df, df.columns, keys_df.limit(0)).count() == 0


def test_bloom_filter_preserves_partitioning_when_keys_exceed_broadcast_limit(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    filtered_df = apply_bloom_filter(
        spark.range(500, numPartitions=5), ["id"], spark.range(0, 500, 7)
    )
    expected = [(n, n // 100) for n in range(0, 500, 7)]
    assert_same_rows(filtered_df.select("id", spark_partition_id()), expected)
