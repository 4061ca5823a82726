"""Tests that hot keys are detected and distributed across tasks without changing results."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from moodwire.operators import joins, skew, theme_join
from moodwire.operators.skew import HotKeys, many_to_many_join
from moodwire.operators.theme_join import collect_theme_sets, aggregate_theme_totals
from moodwire.plans.dashboard.cube import tone_cube
from moodwire.plans.events import coverage, stories
from moodwire.plans.ingestion.links import link_audit
from moodwire.plans.maintenance.tables import events_upsert, gkg_compact, mentions_merge
from moodwire.sources.tables import read_mentions
from moodwire.streaming.themes import stream_theme_daily_tone
from tests.compare import assert_same_rows, to_rows, query_rows


@pytest.fixture(scope="module", autouse=True)
def small_limits(spark):
    """Lower thresholds so small tables have hot keys, saturate filters and are not broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_PART", 3)
        patch.setattr(theme_join, "MAX_CRAWLS", 2)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        patch.setattr(joins, "FILTER_WORDS", 1)
        yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_skewed_df(spark, n_rows: int):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def test_event_edges_match_reference_query_for_hot_and_cold_articles(
    spark, awkward_dir
):
    expected = query_rows(
        awkward_dir,
        """
        SELECT DISTINCT min(global_event_id) OVER (PARTITION BY mention_identifier), global_event_id
        FROM mentions WHERE global_event_id IS NOT NULL AND mention_identifier <> ''
        """,
    )
    assert_same_rows(
        stories.build_event_edges(read_mentions(spark, awkward_dir)), expected
    )


def test_sampling_detects_only_the_hot_key(spark):
    skewed_df = make_skewed_df(spark, 90_000)
    cold_df, hot_df = HotKeys(skewed_df, "key", max_rows=1000).split(skewed_df)
    assert (cold_df.count(), to_rows(hot_df.groupBy("key").count())) == (
        60_000,
        [("hot", 30_000)],
    )
    assert not HotKeys(cold_df, "key", max_rows=1000)


def test_salted_join_preserves_row_count_and_balances_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = make_skewed_df(spark, 90_000)
    joined_df = HotKeys(skewed_df, "key", max_rows=1000).join(
        skewed_df, skewed_df.groupBy("key").count()
    )
    partition_sizes = [
        n_rows for _, n_rows in to_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 8


def test_hash_collisions_with_hot_key_do_not_drop_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "SLOT_BITS", 1)
    skewed_df = make_skewed_df(spark, 300).union(spark.sql("SELECT -1, NULL"))
    counts_df = skewed_df.groupBy("key").count()
    assert_same_rows(
        HotKeys(skewed_df, "key").join(skewed_df, counts_df),
        to_rows(skewed_df.join(counts_df, "key")),
    )


def test_hot_article_pairs_are_counted_without_being_materialized(spark):
    articles_df = make_skewed_df(spark, 600_000)
    mentions_df = articles_df.selectExpr(
        "key AS mention_identifier", "2F AS mention_doc_tone"
    )
    gkg_df = articles_df.selectExpr(
        "key AS document_identifier", "'WAR; WAR;;PEACE' AS themes"
    )
    n_pairs = 200_000**2 + 400_000
    expected = [
        ("WAR", 2 * n_pairs, 2 * n_pairs, 4.0 * n_pairs),
        ("PEACE", n_pairs, n_pairs, 2.0 * n_pairs),
    ]
    assert_same_rows(aggregate_theme_totals(mentions_df, gkg_df, by=[]), expected)
    hot_article = (
        collect_theme_sets(gkg_df).filter("document_identifier = 'hot'").first()
    )
    assert sorted(hot_article.themes) == ["PEACE", "WAR"]


@pytest.mark.parametrize(("n_left", "n_right"), [(6000, 3000), (30, 600_000)])
def test_many_to_many_join_spreads_hot_key_across_partitions(
    spark, settings, monkeypatch, n_left, n_right
):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 20_000)
    settings("spark.sql.shuffle.partitions", "32")
    left_df = make_skewed_df(spark, n_left)
    right_df = make_skewed_df(spark, n_right).toDF("other", "key")
    partition_counts_df = (
        many_to_many_join(left_df, right_df, "key")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [n_rows for _, n_rows in to_rows(partition_counts_df)]
    assert sum(partition_sizes) == n_left * n_right // 9 + min(n_left, n_right) * 2 // 3
    assert max(partition_sizes) < sum(partition_sizes) / 4
