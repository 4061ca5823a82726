"""Tests for SentencePiece encoding: parity with the reference library and exact round trips."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.pieces import DEFAULT_MODEL, Codec, decode, encode
from moodwire.llm.queries import token_ids
from moodwire.llm.viterbi import Segmenter
from tests.compare import assert_same_rows, parametrize_reports
from tests.llm.support import make_documents_df, get_executed_plan, make_random_text

# Appending this protobuf field to a model file sets its type to "unigram" without changing its vocabulary.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def package(model_file) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def codec(model_file) -> Codec:
    return Codec(model_file)


@parametrize_reports(token_ids, on=["small"])
def test_corpus_token_ids_match_sentencepiece(result, data_dir, package):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = {row["doc_id"]: package.encode(row["text"]) for row in rows}
    assert {row["doc_id"]: row["ids"] for row in result.to_pylist()} == expected
    assert all(result["round_trips"].to_pylist())


@settings(deadline=None, max_examples=300)
@given(
    batch=st.lists(
        st.text() | st.text("  aet=-\n▁é日", max_size=90), min_size=1, max_size=3
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, package, batch):
    ids = codec.encode(batch)
    assert ids.to_pylist() == [package.encode(text) for text in batch]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in batch]


def test_unigram_segmentation_scores_at_least_as_high_as_sentencepiece(model_file):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=model_file + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [
        "internationalization",
        "the quick brown foxes",
        "a①b",
        *make_random_text(1, 50).split(),
    ]
    for text, ids in zip(
        texts, Codec(model_file + UNIGRAM_MODEL_TYPE_BYTES).encode(texts).to_pylist()
    ):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) >= sum(
            reference.get_score(reference.encode(text))
        )


def test_streaming_viterbi_is_optimal_and_commits_incrementally():
    rng = random.Random(1)
    pieces = ["a", "b", "c", "ab", "ba", "bc", "aa", "abc", "cab", "abca"]
    scores = {piece: -rng.uniform(1, 3) for piece in pieces}
    text = "".join(rng.choices("abc", k=5000))
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        suffix_pieces = [piece for piece in pieces if text.endswith(piece, 0, end)]
        best_scores.append(
            max(
                best_scores[end - len(piece)] + scores[piece] for piece in suffix_pieces
            )
        )

    commits = list(Segmenter(scores, merges=False).stream(text))
    assert "".join(piece for commit in commits for piece in commit) == text
    assert sum(
        scores[piece] for commit in commits for piece in commit
    ) == pytest.approx(best_scores[-1])
    assert max(len("".join(commit)) for commit in commits) <= 24


def test_streaming_viterbi_defers_commit_while_prefix_is_ambiguous():
    segmenter = Segmenter(
        {"a": -9, "b": -9, "x": -1, "xa": -1, "ab": -1, "ba": -1}, merges=False
    )
    assert sum(segmenter.stream("x" + "ab" * 40), []) == ["x"] + ["ab"] * 40
    assert sum(segmenter.stream("x" + "ab" * 40 + "a"), []) == ["xa"] + ["ba"] * 40


def test_edge_case_rows_round_trip_without_shuffle(spark):
    unspaced_text = make_random_text(1, 30_000).replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b\n"),
        (3, "😀\x00"),
        (3, "😀\x00"),
        (4, unspaced_text),
    ]
    encoded_df = encode(make_documents_df(spark, [*rows, (5, "a▁b")]))
    assert_same_rows(
        decode(encoded_df),
        [(doc_id, text or "") for doc_id, text in rows] + [(5, "a b")],
    )
    assert [row.doc_id for row in encoded_df.filter("NOT round_trips").collect()] == [5]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert decode(encode(make_documents_df(spark, []))).count() == 0


def test_decode_handles_special_and_invalid_token_ids(spark, package):
    word_id = package.piece_to_id("▁the")
    partial_utf8_id = package.piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, [1, word_id, 2]),
        (3, [word_id, None, 99_999]),
        (4, [word_id, partial_utf8_id]),
    ]
    decoded_df = decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert_same_rows(decoded_df, [(1, ""), (2, "the"), (3, "the ⁇  ⁇ "), (4, "the�")])
