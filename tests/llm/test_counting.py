"""Tests for tokenization, varint encoding and distributed counting across blocks."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm import counting
from moodwire.llm.corpus import (
    find_exact_duplicates,
    text_hash,
    select_texts,
    filter_texts_by_hash,
)
from moodwire.llm.counting import (
    map_with_counts,
    encode_varints,
    compute_range_widths,
    decode_varints,
)
from moodwire.llm.words import TokenizedTexts
from tests.compare import assert_same_rows
from tests.llm.support import make_documents_df, get_executed_plan, make_random_text


@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), max_size=5))
def test_varint_encoding_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.uint64)
    sizes = np.array([len(run) for run in runs], np.int64)
    decoded, decoded_sizes = decode_varints(encode_varints(values, sizes))
    assert (decoded.tolist(), decoded_sizes.tolist()) == (
        values.tolist(),
        sizes.tolist(),
    )


@given(
    st.lists(
        st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_tokenizer_splits_on_ascii_whitespace_only(batch):
    tokenized = TokenizedTexts(pa.array(batch))
    joined = tokenized.joined(
        np.arange(len(tokenized.ids)), tokenized.counts
    ).to_pylist()
    assert joined == [
        " ".join(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in batch
    ]


@given(st.integers(1, 2**28), st.integers(4, 64))
def test_key_ranges_nest_and_respect_max_fan_out(n_shards, extra_bits):
    key_bits = min((n_shards * counting.BLOCK_BYTES).bit_length() + extra_bits, 64)
    widths = compute_range_widths(key_bits, n_shards)
    assert 1 <= (2**key_bits - 1) // widths[0] <= counting.MAX_FAN_OUT
    for parent_width, child_width in pairwise(widths):
        assert parent_width % child_width == 0
        assert parent_width // child_width <= counting.MAX_FAN_OUT


@pytest.mark.parametrize(("fan_out", "n_relay_levels"), [(4096, 0), (4, 1), (2, 2)])
def test_blocks_receive_global_counts_with_single_text_shuffle(
    spark, as_if_large, monkeypatch, fan_out, n_relay_levels
):
    monkeypatch.setattr(counting, "MAX_FAN_OUT", fan_out)

    class WordCounts:
        weights = None

        def __init__(self, table: pa.Table):
            self.words = TokenizedTexts(
                table.filter(table["original_id"].is_null())["text"]
            )
            self.keys = self.words.gram_hashes(1)

        def finish(self, counts: np.ndarray) -> pa.Table:
            return pa.table(
                {"word": self.words.vocabulary.take(self.words.ids), "n": counts}
            )

    rows = [
        (n, f"the {make_random_text(n, 60, vocabulary=2000)}") for n in range(200)
    ] + [(None, None)]
    docs_df = select_texts(
        make_documents_df(spark, rows + [(1000 + n, rows[0][1]) for n in range(50)])
    )
    counts_df = map_with_counts(
        docs_df, WordCounts, "word string, n long", 64, find_exact_duplicates(docs_df)
    )
    expected = Counter(word for _, text in rows for word in (text or "").split())
    assert set(counts_df.collect()) == set(expected.items())
    final_plan = get_executed_plan(counts_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FlatMapCoGroupsInArrow") == 1 + n_relay_levels
    assert final_plan.count("ReusedExchange") == 1 + n_relay_levels


def test_filter_texts_by_hash_excludes_false_positives(spark, as_if_large):
    docs_df = make_documents_df(
        spark,
        [(n, make_random_text(n, 3)) for n in range(300)]
        + [(None, make_random_text(0, 3))],
    )
    matched_df = filter_texts_by_hash(
        docs_df, select_texts(docs_df.filter("doc_id < 100"), text_hash())
    )
    assert_same_rows(
        matched_df.select("doc_id"), [(None,), *((n,) for n in range(100))]
    )


def test_exact_duplicates_map_to_smallest_doc_id(spark):
    rows = [
        (3, "a"),
        (1, "a"),
        (3, "a"),
        (2, "A"),
        (None, "a"),
        (4, None),
        (5, ""),
        (2, "A"),
    ]
    duplicates_df = find_exact_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "original_id"
    )
    assert_same_rows(duplicates_df, [(3, 1), (5, 4)])
