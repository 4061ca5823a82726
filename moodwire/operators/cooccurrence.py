"""Count item co-occurrences in baskets without exploding to one row per pair and basket.

The counts are the Gram matrix of the sparse basket-item matrix. That product is a sum over baskets,
so each task computes partial counts for its partition and Spark sums them by pair. A frequent item
does not cause skew, because the baskets that contain it are distributed across tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

# Approximate maximum number of items multiplied in one block, which bounds task memory.
ITEMS_PER_BLOCK = 1_000_000
# Larger blocks only reduce how often a pair is emitted; this many items per pair is sufficient.
ITEMS_PER_PAIR = 10
# Approximate number of items processed as strings at a time; blocks store integer codes.
ITEMS_PER_SLICE = 100_000
ITEMS_PER_OUTPUT_BATCH = 32


class _EncodedBaskets(NamedTuple):
    """Flattened, dictionary-encoded baskets, with items sorted within each basket.

    ``codes`` indexes into ``names``. ``n_later`` counts the items after each item in its basket.
    """

    names: pa.Array
    codes: np.ndarray
    n_later: np.ndarray


def pair_counts(
    baskets: DataFrame, items_column: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Count the baskets (``n_both``) containing each co-occurring pair ``item_a`` < ``item_b``.

    ``items_column`` must hold arrays of distinct strings. If ``only`` is given, other items are
    ignored.
    """
    partial_counts = baskets.select(items_column).mapInArrow(
        partial(_multiply_blocks, only), "item_a string, item_b string, n bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(F.sum("n").alias("n_both"))


def count_items(baskets: DataFrame, items_column: str) -> DataFrame:
    """Count the baskets (``n``) containing each ``item``."""
    exploded = baskets.select(explode(items_column).alias("item"))
    return exploded.groupBy("item").agg(count("*").alias("n"))


def with_item_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add ``n_a`` and ``n_b`` from :func:`count_items` to pairs."""
    for side in "ab":
        side_counts = item_counts.select(
            col("item").alias(f"item_{side}"), col("n").alias(f"n_{side}")
        )
        pairs = pairs.join(side_counts, f"item_{side}")
    return pairs


def _multiply_blocks(
    only: Sequence[str] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial pair counts, one block of baskets at a time.

    Block size depends on the previous block's distinct pair count, not on the partition size.
    """
    block, n_items, n_pairs = [], 0, 0
    for baskets in _slice_baskets(batches):
        encoded = _encode_baskets(baskets, only)
        if len(encoded.codes):
            block.append(encoded)
            n_items += len(encoded.codes)
        if n_items >= min(
            max(ITEMS_PER_PAIR * n_pairs, ITEMS_PER_SLICE), ITEMS_PER_BLOCK
        ):
            n_pairs = 0
            for pairs in _multiply_block(block):
                n_pairs += len(pairs)
                yield pairs
            block, n_items = [], 0
    if block:
        yield from _multiply_block(block)


def _slice_baskets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Yield slices of whole baskets, sized by item count because one batch can span many blocks."""
    for batch in batches:
        baskets = batch.column(0)
        slice_ids = baskets.offsets.to_numpy()[:-1] // ITEMS_PER_SLICE
        _, starts = np.unique(slice_ids, return_index=True)
        yield from (
            baskets[start:end] for start, end in pairwise([*starts, len(baskets)])
        )


def _encode_baskets(
    baskets: pa.ListArray, only: Sequence[str] | None
) -> _EncodedBaskets:
    items = baskets.flatten()
    basket_ids = baskets.value_parent_indices()
    if only is not None:
        is_included = pc.is_in(items, pa.array(only, items.type))
        items = items.filter(is_included)
        basket_ids = basket_ids.filter(is_included)
    names = items.unique().sort()
    basket_ids = basket_ids.to_numpy()
    codes = pc.index_in(items, names).to_numpy()
    n_later = (
        np.searchsorted(basket_ids, basket_ids, side="right")
        - np.arange(len(codes))
        - 1
    )
    return _EncodedBaskets(
        names, codes[np.lexsort((codes, basket_ids))], n_later.astype(np.int32)
    )


def _multiply_block(block: Sequence[_EncodedBaskets]) -> Iterator[pa.RecordBatch]:
    """Compute the upper triangle of a block's co-occurrence matrix row by row (Gustavson, 1978)."""
    slice_names = pa.concat_arrays([part.names for part in block])
    names = slice_names.unique().sort()
    end_offsets = np.cumsum([len(part.names) for part in block])
    code_mappings = np.split(
        pc.index_in(slice_names, names).to_numpy(), end_offsets[:-1]
    )
    codes = np.concatenate(
        [mapping[part.codes] for mapping, part in zip(code_mappings, block)]
    )
    n_later = np.concatenate([part.n_later for part in block])
    positions_by_item = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )

    def count_following_items(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = n_later[positions]
        offsets = np.repeat(positions + 1 - (np.cumsum(lengths) - lengths), lengths)
        return np.unique(codes[offsets + np.arange(len(offsets))], return_counts=True)

    for start in range(0, len(names), ITEMS_PER_OUTPUT_BATCH):
        codes_b, counts = zip(
            *map(
                count_following_items,
                positions_by_item[start : start + ITEMS_PER_OUTPUT_BATCH],
            )
        )
        codes_a = np.repeat(
            start + np.arange(len(codes_b)), [len(row) for row in codes_b]
        )
        yield pa.record_batch(
            {
                "item_a": names.take(codes_a),
                "item_b": names.take(np.concatenate(codes_b)),
                "n": np.concatenate(counts),
            }
        )
