"""The words of a few megabytes of text as flat NumPy arrays, for use inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
# An odd constant with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about ``SLICE_BYTES`` bytes or items, to bound memory."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        ends = np.cumsum(length(batch[column]).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """The positions of all runs, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(change[:size]) > 0


class TokenizedTexts:
    """The runs between ASCII white space in several texts, numbered through all of them.

    Word ``i`` is ``vocabulary[ids[i]]`` and stands in text ``owner[i]``. Text ``t`` has
    ``counts[t]`` words, from ``offsets[t]`` on.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        real = ids != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary = encoded.dictionary
        self.ids = ids[real]
        self.owner = pieces.value_parent_indices().to_numpy()[real]
        self.offsets = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.counts = np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        spellings = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def gram_hashes(self, width: int) -> np.ndarray:
        """A 64-bit hash of the ``width`` words from each word on, or of those left in its text."""
        single = self.vocabulary_hashes()[self.ids]
        hashes = single.copy()
        for ahead in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes[:-ahead] += single[ahead:] * (
                self.owner[ahead:] == self.owner[:-ahead]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` words of one text begin."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Add up a figure of every word by text."""
        return np.diff(lengths_to_offsets(per_word)[self.offsets])

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The words at ``positions`` as strings of ``lengths`` words with one space in between."""
        spelled = self.vocabulary.take(self.ids[positions])
        return pc.binary_join(lists(spelled, lengths), pa.scalar(" ", spelled.type))
