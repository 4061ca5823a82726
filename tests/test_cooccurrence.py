"""Tests that pair counting uses bounded memory per task, regardless of the number of baskets."""

import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from moodwire.operators.cooccurrence import _multiply_blocks, pair_counts
from moodwire.plans.rankings.lists import THEMES
from moodwire.plans.themes import associations

NAMES = [f"{n:060d}" for n in range(30)]


def make_repeated_basket_batch(basket: list[str], n_baskets: int) -> pa.RecordBatch:
    items = pa.array(basket).take(np.tile(np.arange(len(basket)), n_baskets))
    offsets = np.arange(n_baskets + 1, dtype=np.int32) * len(basket)
    return pa.record_batch({"items": pa.ListArray.from_arrays(offsets, items)})


def measure_counts_and_peak_memory(batches, only=None) -> tuple[Counter, float]:
    counts = Counter()
    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    tracemalloc.start()
    try:
        for pairs in _multiply_blocks(only, batches):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            counts.update({(a, b): n for a, b, n in zip(*pairs.to_pydict().values())})
        return counts, (tracemalloc.get_traced_memory()[1] + arrow_peak) / 1e6
    finally:
        tracemalloc.stop()


def test_task_does_not_retain_basket_strings():
    counts, peak_mb = measure_counts_and_peak_memory(
        make_repeated_basket_batch(NAMES[:10], 10_000) for _ in range(25)
    )
    assert counts == dict.fromkeys(combinations(NAMES[:10], 2), 250_000)
    assert peak_mb < 80


def test_batch_of_large_baskets_is_split_into_blocks():
    counts, peak_mb = measure_counts_and_peak_memory(
        [make_repeated_basket_batch(NAMES[::-1], 100_000)]
    )
    assert counts == dict.fromkeys(combinations(NAMES, 2), 100_000)
    assert peak_mb < 80


def test_excluded_items_use_no_block_memory():
    batches = (make_repeated_basket_batch(NAMES, 1000) for _ in range(80))
    counts, peak_mb = measure_counts_and_peak_memory(batches, only=NAMES[:2])
    assert counts == {(NAMES[0], NAMES[1]): 80_000}
    assert peak_mb < 20
    assert not measure_counts_and_peak_memory(
        [make_repeated_basket_batch(NAMES, 5)], only=["absent"]
    )[0]


def test_peak_memory_does_not_grow_with_repeated_baskets():
    batch = make_repeated_basket_batch(NAMES[:10], 10_000)
    _, baseline_peak_mb = measure_counts_and_peak_memory([batch] * 2)
    counts, peak_mb = measure_counts_and_peak_memory([batch] * 20)
    assert counts == dict.fromkeys(combinations(NAMES[:10], 2), 200_000)
    assert peak_mb < 1.2 * baseline_peak_mb


def test_block_size_grows_with_pair_cardinality():
    names = [f"{n:03d}" for n in range(500)]
    partial_counts = pa.Table.from_batches(
        _multiply_blocks(None, [make_repeated_basket_batch(names, 200)] * 4)
    )
    totals = partial_counts.group_by(["item_a", "item_b"]).aggregate([("n", "sum")])
    assert totals["n_sum"].to_pylist() == [800] * (500 * 499 // 2)
    assert len(partial_counts) <= 2 * len(totals)


def test_communities_send_only_top_themes_to_python_workers(run, monkeypatch):
    captured_baskets = []

    def spy_pair_counts(baskets_df, items_col, only=None):
        captured_baskets.extend(sorted(row[items_col]) for row in baskets_df.collect())
        return pair_counts(baskets_df, items_col, only)

    monkeypatch.setattr(associations, "pair_counts", spy_pair_counts)
    top_themes = [f"COMMON {n:03d}" for n in range(THEMES.length)]
    gkg = [
        (f"u{n}", None, "a.example", ";".join([*top_themes, f"RARE {n}"]))
        for n in range(3)
    ]
    communities_df = run(
        associations.theme_communities, gkg=[*gkg, ("v", None, "a.example", "ALONE")]
    )
    strengths = {row.theme: row.strength for row in communities_df.collect()}
    assert strengths == dict.fromkeys(top_themes, 3 * (len(top_themes) - 1))
    assert sorted(captured_baskets) == [[], top_themes, top_themes, top_themes]
