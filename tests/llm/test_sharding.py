"""Tests for weighted hash tree sharding: balance, bounded data movement and contiguous slots."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from moodwire.llm.queries import shard_layout
from moodwire.llm.sharding import (
    ShardNode,
    assign_shards,
    build_uniform_tree,
    select_shard,
    write_shards,
)
from tests.compare import assert_same_rows, parametrize_reports
from tests.llm.support import make_documents_df, get_executed_plan

N_KEYS = 60_000


def count_shard_moves(spark, old_tree: ShardNode, new_tree: ShardNode) -> Counter:
    """Count keys for each ``(old_shard, new_shard)`` pair, including keys that do not move."""
    assignments_df = spark.range(N_KEYS).select(
        *(select_shard(col("id"), tree) for tree in (old_tree, new_tree))
    )
    return Counter(map(tuple, assignments_df.collect()))


def with_first_rack(tree: ShardNode, **changes) -> ShardNode:
    region, *other_regions = tree.children
    rack, *other_racks = region.children
    region = replace(region, children=(replace(rack, **changes), *other_racks))
    return replace(tree, children=(region, *other_regions))


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@parametrize_reports(shard_layout, on=["medium"])
def test_corpus_shard_layout(result, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows(result.select(["doc_id", "size", "text_crc32", "law"]), expected)
    assert set(result["shard"].to_pylist()) == set(range(16))
    assert all(row["grown_shard"] in (row["shard"], 16) for row in result.to_pylist())
    assert_contiguous_slots(result.to_pylist())


def test_adding_shard_in_new_region_moves_keys_evenly_and_only_to_that_shard(spark):
    move_counts = count_shard_moves(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    assert {dst for src, dst in move_counts if src != dst} == {16}
    assert [move_counts[n, n] for n in range(16)] == pytest.approx(
        [N_KEYS / 17] * 16, rel=0.07
    )
    assert sum(move_counts[n, 16] for n in range(16)) == pytest.approx(
        N_KEYS / 17, rel=0.07
    )


def test_increasing_shard_weight_moves_keys_only_into_ancestor_subtrees(spark):
    reweighted_tree = with_first_rack(
        build_uniform_tree(16),
        children=(ShardNode(0, weight=5), *map(ShardNode, (1, 2, 3))),
    )
    move_counts = count_shard_moves(spark, build_uniform_tree(16), reweighted_tree)
    assert sum(move_counts[n, 0] for n in range(16)) == pytest.approx(
        N_KEYS * 5 / 20, rel=0.04
    )
    assert all(
        dst < (8 if src >= 8 else 4 if src >= 4 else 1)
        for src, dst in move_counts
        if src != dst
    )


def test_rebalancing_stays_within_fixed_weight_rack(spark):
    shards = (ShardNode(0, weight=0), *map(ShardNode, (1, 2, 3, 99)))
    move_counts = count_shard_moves(
        spark,
        build_uniform_tree(16),
        with_first_rack(build_uniform_tree(16), children=shards, weight=4),
    )
    assert {pair for pair in move_counts if pair[0] != pair[1] or 0 in pair} == {
        *((0, dst) for dst in (1, 2, 3, 99)),
        *((src, 99) for src in (1, 2, 3)),
    }


def test_rejects_invalid_trees(spark):
    with pytest.raises(ValueError, match="same name"):
        ShardNode("rack", (ShardNode(1), ShardNode(1)))
    with pytest.raises(ValueError, match="no shard"):
        select_shard(lit(1), ShardNode("rack", (ShardNode(1, weight=0),)))


def test_writes_edge_case_rows_exactly_once_and_preserves_columns(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)]
    docs_df = make_documents_df(spark, rows + [(n, "t") for n in range(3, 200)])
    write_shards(
        docs_df.withColumn("slot", lit("old")),
        build_uniform_tree(5),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select(docs_df.columns), map(tuple, docs_df.collect()))
    assert written_df.select("doc_id", "shard").distinct().count() == 200
    assert_contiguous_slots(written_df.select("shard", "slot").collect())

    empty_df = assign_shards(make_documents_df(spark, []), build_uniform_tree(1))
    assert empty_df.count() == 0
    assert "Python" not in get_executed_plan(empty_df)
