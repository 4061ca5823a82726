"""Compute corpus-wide counts of hashed keys and join them back to their documents.

Exploding a corpus to one row per word and joining it with its counts shuffles about 50 bytes per
word. Instead, documents are grouped into blocks of a few megabytes. Each block sends its distinct
keys and local counts to the owning shards as sorted, delta-encoded requests. Each shard sums the
counts and responds to every request with only the totals, in request order. A cogroup then joins
the responses back to the block. This shuffles three to eight bytes per key.

With millions of shards, each request would contain a single key, so fan-out is capped at a few
thousand. Above that, requests go through *relays*: intermediate aggregators that each sum one wide
key range for a subset of blocks, then query the shards in that range just as a block would. One
relay level is required from 32 GB and is sufficient up to 128 TB.

Each block emits a key once regardless of its frequency, and nothing is broadcast. The number of
blocks, relays and shards scales with the corpus, so group sizes stay bounded. All routing uses
content hashes, so a retried task produces the same requests.
"""

import math
from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, octet_length, pmod, xxhash64

from moodwire.llm.corpus import DOC_KEY, text_hash
from moodwire.llm.words import lengths_to_offsets

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 2
# Approximate upper bound on the number of requests sent by one block or relay.
MAX_FAN_OUT = 4096
# Per-row overhead in addition to the text, so that blocks of empty texts are also bounded.
ROW_BYTES = 16
COUNT_REQUEST_SCHEMA = "block long, shard long, gaps binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block long, shard long, counts binary"


class DocumentBlock(Protocol):
    """A block of documents and their 64-bit ``keys``, each adding its weight to the key's count."""

    keys: np.ndarray
    weights: np.ndarray | None

    def finish(self, counts: np.ndarray) -> pa.Table:
        """Build the output rows from the corpus-wide count of each entry in ``keys``."""


def map_with_counts(
    docs: DataFrame,
    parse_block: Callable[[pa.Table], DocumentBlock],
    schema: str,
    spare_bits: int,
    notes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``parse_block`` to each block of ``docs``, then call ``finish`` with global counts.

    Keys are truncated to the bit length of the corpus size in bytes plus ``spare_bits``. Until the
    64-bit limit is reached, fewer than one key in ``2 ** spare_bits`` collides with another at any
    corpus size. Counts are never underestimated and are consistent across blocks.

    Columns from ``notes`` are attached to documents by :data:`DOC_KEY` during the shuffle that
    builds the blocks, which avoids a separate join on the texts.
    """
    n_bytes = docs.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    key_bits = min(n_bytes.bit_length() + spare_bits, 64)
    widths = compute_range_widths(key_bits, n_shards=n_blocks // BLOCKS_PER_SHARD + 1)

    def get_distinct_keys(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(block.keys >> np.uint64(64 - key_bits), return_inverse=True)

    def request_counts(rows: pa.Table) -> pa.Table:
        block = parse_block(rows)
        keys, inverse = get_distinct_keys(block)
        return _build_count_requests(
            rows["block"][0], keys, np.bincount(inverse, block.weights), widths[0]
        )

    def apply_counts(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = parse_block(rows)
        return block.finish(
            _unpack_sorted_counts(responses)[get_distinct_keys(block)[1]]
        )

    blocks = _partition_into_blocks(docs, n_blocks, notes).groupBy("block")
    responses = _compute_count_responses(
        blocks.applyInArrow(request_counts, COUNT_REQUEST_SCHEMA), widths
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(apply_counts, schema)


def compute_range_widths(key_bits: int, n_shards: int) -> list[int]:
    """Return the key range width for each relay level, followed by the width for a shard."""
    n_hops = 1
    while MAX_FAN_OUT**n_hops < n_shards:
        n_hops += 1
    fan_out = min(math.ceil(n_shards ** (1 / n_hops)), MAX_FAN_OUT)
    return [
        (2**key_bits - 1) // n_shards * fan_out**level
        for level in reversed(range(n_hops))
    ]


def _partition_into_blocks(
    docs: DataFrame, n_blocks: int, notes: DataFrame | None
) -> DataFrame:
    df = docs.withColumn("text_hash", text_hash())
    block_id = pmod(xxhash64(*DOC_KEY), n_blocks)
    if notes is None:
        return df.withColumn("block", block_id)
    doc_window = Window.partitionBy("block", *DOC_KEY)
    return (
        df.unionByName(notes, allowMissingColumns=True)
        .withColumn("block", block_id)
        .repartition("block")
        .withColumns(
            {
                name: F.max(name).over(doc_window)
                for name in notes.drop(*DOC_KEY).columns
            }
        )
        .filter(isnotnull("text"))
    )


def _build_count_requests(
    sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.Table:
    """Encode sorted ``keys`` and their ``counts`` as one request per range of ``width`` keys."""
    shards, sizes = np.unique(keys // np.uint64(width), return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(sender, len(shards)),
            "shard": shards.astype(np.int64),
            "gaps": encode_varints(_delta_encode(keys, sizes), sizes),
            "counts": encode_varints(counts, sizes),
        }
    )


class _RequestAggregator:
    """Aggregates the requests received by a shard or relay into distinct ``keys`` and ``sums``."""

    def __init__(self, requests: pa.Table):
        deltas, self._sizes = decode_varints(requests["gaps"])
        prefix_sums = np.cumsum(deltas)
        starts = lengths_to_offsets(self._sizes)[:-1]
        requested_keys = prefix_sums - np.repeat(
            prefix_sums[starts] - deltas[starts], self._sizes
        )
        self.keys, self._which = np.unique(requested_keys, return_inverse=True)
        self.sums = np.bincount(self._which, decode_varints(requests["counts"])[0])
        self._senders = requests.select(["block", "shard"])

    def reply(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request from the corpus-wide count of each entry in ``keys``."""
        return self._senders.append_column(
            "counts", encode_varints(totals[self._which], self._sizes)
        )


def _compute_count_responses(requests: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute responses to ``requests`` that were split into key ranges of ``widths[0]``."""

    def respond(group: pa.Table) -> pa.Table:
        aggregator = _RequestAggregator(group)
        return aggregator.reply(aggregator.sums)

    def forward_requests(group: pa.Table) -> pa.Table:
        aggregator = _RequestAggregator(group)
        return _build_count_requests(
            group["relay"][0], aggregator.keys, aggregator.sums, widths[1]
        )

    def forward_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestAggregator(group).reply(_unpack_sorted_counts(responses))

    if len(widths) == 1:
        return requests.groupBy("shard").applyInArrow(respond, COUNT_RESPONSE_SCHEMA)
    fan_out = widths[0] // widths[1]
    relay_id, range_id = (floor(col(name) / fan_out) for name in ("block", "shard"))
    relays = requests.withColumn("relay", relay_id).groupBy("relay", "shard")
    responses = _compute_count_responses(
        relays.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA), widths[1:]
    )
    responses_by_relay = responses.withColumn("range", range_id).groupBy(
        "block", "range"
    )
    return relays.cogroup(responses_by_relay).applyInArrow(
        forward_responses, COUNT_RESPONSE_SCHEMA
    )


def _unpack_sorted_counts(responses: pa.Table) -> np.ndarray:
    return decode_varints(responses.sort_by("shard")["counts"])[0].astype(np.int64)


def _delta_encode(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Delta-encode sorted keys, storing the first key of each request as an absolute value."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    starts = lengths_to_offsets(sizes)[:-1]
    deltas[starts] = keys[starts]
    return deltas


def encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Varint-encode ``values`` into one binary value per group, with group lengths in ``sizes``.

    Each byte holds seven data bits and a continuation bit.
    """
    remaining = values.astype(np.uint64)
    widths = (
        np.searchsorted(
            np.uint64(128) ** np.arange(1, 10, dtype=np.uint64), remaining, "right"
        )
        + 1
    )
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    group_offsets = byte_offsets[lengths_to_offsets(sizes)].astype(np.int32)
    buffers = [None, pa.py_buffer(group_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into ``(values, sizes)``."""
    data = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data < 128)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    for offset in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << np.uint64(7) | data[ends[pending] - offset] & 127
        )
    group_offsets = lengths_to_offsets(np.asarray(pc.binary_length(encoded)))
    return values, np.diff(np.searchsorted(ends, group_offsets))
