"""Exact substring deduplication using seed-and-extend matching.

A word is a duplicate if it lies in a window of ``min_words`` words that also occurs earlier, either
in a document with a smaller id or in the same document. Text is tokenized on ASCII whitespace.

Each window selects its minimum-hash k-gram as its *anchor* (winnowing: Schleimer, Wilkerson and
Aiken, 2003). Identical windows select the same anchor, and adjacent windows usually do, so about
one word in seven starts an anchor. Anchors that occur more than once become *seeds*, which include
the left and right context from their windows. Each seed is joined only to the first seed with the
same anchor, avoiding an all-pairs join, and the match is extended word by word in both directions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    min_by,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from moodwire.llm.corpus import (
    DOC_KEY,
    join_findings,
    find_exact_duplicates,
    select_texts,
)
from moodwire.llm.counting import map_with_counts
from moodwire.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    span_coverage_mask,
    concat_ranges,
    slice_batches,
)
from moodwire.operators.joins import broadcast_if_small, materialize_lookup_table
from moodwire.workspace import checkpoint, materialize

SEED_SCHEMA = (
    "doc_id long, text_hash long, position long, anchor long, left string, right string"
)
MATCH_COLUMNS = ["start", "end", "source_id", "source_start"]


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return maximal duplicate spans as zero-based word offsets ``[start, end)``.

    ``source_id`` and ``source_start`` locate an earlier occurrence of the span's first window. Rows
    with a null id cannot be ordered and are ignored. Rows with the same id and text count as one,
    and different texts with the same id are ordered by hash.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    docs = select_texts(docs).where(col("doc_id").isNotNull())
    block_factory = partial(
        _AnchorBlock, min_words=min_words, anchor_words=anchor_words
    )
    schema = ", ".join([SEED_SCHEMA, *(f"{name} long" for name in MATCH_COLUMNS)])
    block_results = map_with_counts(
        docs, block_factory, schema, spare_bits=4, notes=find_exact_duplicates(docs)
    )
    seeds_and_matches = materialize(block_results, "seeds")

    context_words = min_words - anchor_words
    extended_seeds = _extend_seeds(
        seeds_and_matches.where(isnotnull("anchor")).drop(*MATCH_COLUMNS)
    )
    window_seeds = _reseed_unmatched_windows(extended_seeds, context_words)
    duplicate_anchors = materialize_lookup_table(
        window_seeds.groupBy("anchor").count().where(col("count") > 1)
    )
    rematched_seeds = _extend_seeds(
        materialize(
            window_seeds.join(duplicate_anchors, "anchor", "left_semi"), "seeds"
        )
    )
    matches = (
        extended_seeds.drop("anchor")
        .unionByName(rematched_seeds.drop("anchor"))
        .where(col("n_left") + col("n_right") >= context_words)
        .select(
            *DOC_KEY,
            (col("position") - col("n_left")).alias("start"),
            (col("position") + anchor_words + col("n_right")).alias("end"),
            "source_id",
            (col("source_position") - col("n_left")).alias("source_start"),
        )
        .unionByName(
            seeds_and_matches.where(isnull("anchor")).select(*DOC_KEY, *MATCH_COLUMNS)
        )
    )
    return _merge(matches)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove duplicate spans, returning ``n_words``, ``n_removed`` and the remaining ``text``.

    Remaining words are joined with single spaces. Duplicates are detected in the original input,
    not after removal. Null or empty text becomes an empty string. Rows with a null id keep all
    their words, duplicate rows get identical results, and empty input produces empty output.
    """
    repeats = checkpoint(find_maximal_repeats(docs, min_words, anchor_words))
    spans = repeats.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = join_findings(
        select_texts(docs), broadcast_if_small(spans, repeats.count())
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return docs_with_spans.select("doc.*", "found.spans").mapInArrow(
        _remove_spans, schema
    )


class _AnchorBlock:
    """The anchors in a block of documents, with the left and right context of their windows."""

    weights = None

    def __init__(self, table: pa.Table, min_words: int, anchor_words: int):
        is_copy = table["original_id"].is_valid()
        self.copies = table.filter(is_copy)
        self.min_words = min_words
        grouped_docs = table.filter(pc.invert(is_copy)).group_by(
            [*DOC_KEY, "text"], use_threads=False
        )
        sorted_docs = grouped_docs.aggregate([]).sort_by(
            [(name, "ascending") for name in DOC_KEY]
        )
        self.rows = sorted_docs
        self.words = TokenizedTexts(sorted_docs["text"])
        self.width = anchor_words
        gram_hashes = self.words.gram_hashes(anchor_words)
        window_starts = self.words.window_starts(min_words)
        # Pack the position into the low 32 bits so a single min finds the leftmost smallest hash.
        position_mask = np.uint64(2**32 - 1)
        packed_hashes = gram_hashes & ~position_mask | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        window_min = packed_hashes.copy()
        for shift in range(1, min_words - anchor_words + 1):
            np.minimum(
                window_min[:-shift], packed_hashes[shift:], out=window_min[:-shift]
            )
        anchor_positions = (window_min[window_starts] & position_mask).astype(np.int64)
        self.starts, first_indices, n_windows = np.unique(
            anchor_positions, return_index=True, return_counts=True
        )
        self.n_left = self.starts - window_starts[first_indices]
        self.n_right = min_words - anchor_words - self.n_left + n_windows - 1
        # Rehash to avoid skew: minimum hashes cluster near zero and would land in a few shards.
        self.keys = gram_hashes[self.starts] * HASH_MULTIPLIER

    def finish(self, counts: np.ndarray) -> pa.Table:
        """Return the block's seeds and local matches, with context ordered outward from the anchor.

        A seed with the same anchor and context as an earlier seed in the block is matched locally,
        so a frequently repeated passage emits its seeds only once per block.
        """
        words, is_repeated = self.words, counts > 1
        positions = self.starts[is_repeated]
        n_left = self.n_left[is_repeated]
        n_right = self.n_right[is_repeated]
        doc_indices = words.owner[positions]
        seeds = pa.table(
            {
                **{name: self.rows[name].take(doc_indices) for name in DOC_KEY},
                "position": positions - words.offsets[doc_indices],
                "anchor": self.keys[is_repeated].view(np.int64),
                "left": words.joined(
                    concat_ranges(positions - 1, n_left, step=-1), n_left
                ),
                "right": words.joined(
                    concat_ranges(positions + self.width, n_right), n_right
                ),
            }
        )
        first_indices = _first_occurrence_indices(
            seeds.select(["anchor", "left", "right"])
        )
        is_duplicate = first_indices < np.arange(len(first_indices))
        starts = positions - n_left
        ends = positions + self.width + n_right
        matches = self._chain(
            starts[is_duplicate],
            ends[is_duplicate],
            starts[first_indices[is_duplicate]],
        )
        tables = [seeds.filter(~is_duplicate), matches, self._whole_copies()]
        return pa.concat_tables(tables, promote_options="default")

    def _whole_copies(self) -> pa.Table:
        """Return one full-text match per exact duplicate, which can never be a first occurrence."""
        n_words = TokenizedTexts(self.copies["text"]).counts
        zeros = np.zeros_like(n_words)
        columns = [
            *self.copies.select(DOC_KEY),
            zeros,
            n_words,
            self.copies["original_id"],
            zeros,
        ]
        return pa.table(columns, [*DOC_KEY, *MATCH_COLUMNS]).filter(
            n_words >= self.min_words
        )

    def _chain(
        self, starts: np.ndarray, ends: np.ndarray, source_starts: np.ndarray
    ) -> pa.Table:
        """Merge overlapping matches and convert block positions to per-document offsets."""
        is_new_span = starts >= np.append(0, ends)[:-1]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        source_starts = source_starts[is_new_span]
        doc_indices = self.words.owner[starts]
        source_indices = self.words.owner[source_starts]
        offsets = self.words.offsets
        return pa.table(
            {
                **{name: self.rows[name].take(doc_indices) for name in DOC_KEY},
                "start": starts - offsets[doc_indices],
                "end": ends - offsets[doc_indices],
                "source_id": self.rows["doc_id"].take(source_indices),
                "source_start": source_starts - offsets[source_indices],
            }
        )


def _first_occurrence_indices(table: pa.Table) -> np.ndarray:
    codes = [
        column.combine_chunks().dictionary_encode().indices.to_numpy()
        for column in table
    ]
    return (
        pd.Series(np.arange(len(table)))
        .groupby(codes, sort=False)
        .transform("min")
        .to_numpy()
    )


def _split_context_words(column_name: str) -> Column:
    return array_remove(split(column_name, " "), "")


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Count the left and right context words each later seed shares with its anchor's first seed.

    Context is retained only where it differs from the first seed's. Neither side of the join is an
    aggregate, so adaptive query execution can split the partitions of skewed anchors.
    """

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            _split_context_words(side),
            _split_context_words(f"first.{side}"),
            lambda a, b: a.eqNullSafe(b),
        )
        return array_position(array_append(is_equal, False), False) - 1

    location_columns = [*DOC_KEY, "position"]
    first_seeds = (
        seeds.groupBy("anchor")
        .agg(
            F.min(struct(*location_columns, "left", "right")).alias("first"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
        .select("anchor", "first")
    )
    context_differs = (col("left") != col("first.left")) | (
        col("right") != col("first.right")
    )
    extended_seeds = (
        seeds.join(materialize(first_seeds, "first-seeds"), "anchor")
        .where(
            struct(*location_columns)
            > struct(*(f"first.{name}" for name in location_columns))
        )
        .select(
            *location_columns,
            col("first.doc_id").alias("source_id"),
            col("first.position").alias("source_position"),
            count_matching_words("left").alias("n_left"),
            count_matching_words("right").alias("n_right"),
            *(
                when(context_differs, col(name)).alias(name)
                for name in ("anchor", "left", "right")
            ),
        )
    )
    return materialize(extended_seeds, "extended-seeds")


def _reseed_unmatched_windows(
    extended_seeds: DataFrame, context_words: int
) -> DataFrame:
    """Build seeds for partially matched windows, using the whole window as the anchor.

    Such a window may still match another later seed, but only one whose extension also failed to
    cover it. Matching these seeds against each other therefore makes the result exact.
    """
    n_before = col("before")
    n_after = context_words - n_before
    left = F.slice("left", 1, n_before)
    right = F.slice("right", 1, n_after)
    window_offsets = explode(sequence(context_words - size("right"), size("left")))
    return (
        extended_seeds.where(col("anchor").isNotNull())
        .withColumns(
            {
                "left": _split_context_words("left"),
                "right": _split_context_words("right"),
            }
        )
        .withColumn("before", window_offsets)
        .where((n_before > col("n_left")) | (n_after > col("n_right")))
        .select(
            *DOC_KEY,
            "position",
            struct("anchor", xxhash64(left, n_before, right).alias("flanks")).alias(
                "anchor"
            ),
            array_join(left, " ").alias("left"),
            array_join(right, " ").alias("right"),
        )
    )


def _merge(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("run", count_if("opens_run").over(doc_window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(
                min_by(name, "start").alias(name)
                for name in ("source_id", "source_start")
            ),
        )
        .drop("run")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, spans = TokenizedTexts(batch["text"]), batch["spans"].flatten()
        doc_offsets = words.offsets[batch["spans"].value_parent_indices().to_numpy()]
        starts, ends = (
            spans.field(name).to_numpy() + doc_offsets for name in ("start", "end")
        )
        is_removed = span_coverage_mask(starts, ends, len(words.ids))
        n_removed = words.total(is_removed)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": words.joined(
                    np.flatnonzero(~is_removed), words.counts - n_removed
                ),
            }
        )
