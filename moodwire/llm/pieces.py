"""Shuffle-free SentencePiece encoding (using streaming Viterbi) and decoding.

The ``sentencepiece`` package only reads the model file and applies its normalisation. Unigram and
BPE models are supported, with or without byte fallback. User-defined symbols are not supported.
"""

import os
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size
from pyspark.sql.types import ArrayType, IntegerType, StructType

from moodwire.llm.corpus import select_texts
from moodwire.llm.viterbi import Segmenter
from moodwire.llm.words import lists, lengths_to_offsets, slice_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
# The SentencePiece whitespace marker, and the text that an unknown piece decodes to.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# Size limit of each worker's cache of words and their token ids.
MAX_CACHE_BYTES = 48 << 20
WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.list_(pa.int32())})


def encode(
    docs: DataFrame, model_file: str | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenise each text, returning ``doc_id``, the ``carry`` columns, ``ids`` and ``n_tokens``.

    ``round_trips`` is true if the ids decode to exactly the original text. It is false if
    normalisation changes the text, a character is out of vocabulary, or the text contains the
    whitespace marker. ``model_file`` is read on the driver and defaults to ``DEFAULT_MODEL`` in
    ``$TOKENIZER_DIR``.

    Null or empty text produces no ids. Rows are encoded independently, regardless of ``doc_id``.
    Empty input returns an empty result.
    """
    model_broadcast = _broadcast_model(docs, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model_broadcast)
        for batch in slice_batches(batches):
            ids = codec.encode(batch["text"].to_pylist())
            round_trips = pc.equal(codec.decode(ids), batch["text"])
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("ids", ids).append_column(
                "round_trips", round_trips
            )
            # Arrow's memory pool would otherwise retain its peak allocation on top of the cache.
            pa.default_memory_pool().release_unused()

    texts = select_texts(docs, *map(col, carry))
    schema = StructType(texts.drop("text").schema.fields[:])
    schema.add("ids", ArrayType(IntegerType())).add("round_trips", "boolean")
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array decodes to an empty string. Control pieces are dropped, null or out-of-range ids
    are treated as unknown, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model_broadcast)
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    ids_df = encoded.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def _broadcast_model(df: DataFrame, model_file: str | None) -> Broadcast:
    """Broadcast the model file. Its size depends only on the vocabulary."""
    if model_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a model file, or set TOKENIZER_DIR")
    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return df.sparkSession.sparkContext.broadcast({"file": path.read_bytes()})


def _get_codec(model_broadcast: Broadcast) -> "Codec":
    """Return the worker's codec, stored in the broadcast value to reuse its cache across tasks."""
    if "codec" not in model_broadcast.value:
        model_broadcast.value["codec"] = Codec(model_broadcast.value["file"])
    return model_broadcast.value["codec"]


class Codec:
    """Encodes batches of texts to token ids and decodes them back."""

    def __init__(self, model_bytes: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not model.is_unused(piece_id):
                    self._ids[piece] = piece_id
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self.segmenter = Segmenter(scores, merges=not _is_unigram(model))
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = model.normalize("a").startswith(SPACE_MARKER)
        self._spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids
        )
        self._splits = _find_splittable_byte_pairs(self._ids)
        self._remembered = WORD_CACHE_SCHEMA.empty_table()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return each text's token ids, segmenting each distinct word in the batch only once."""
        words, text_offsets = self._words(
            [self._model.normalize(text).encode() for text in texts]
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(is_valid, flat_ids, self._model.unk_id())
        )
        joined = pc.binary_join(lists(surfaces, ids.value_lengths().to_numpy()), b"")
        prefix = b" " * self._adds_space
        decoded = [
            raw.removeprefix(prefix).decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    def _words(self, normalised: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words before spaces and punctuation, wherever no piece can cross.

        These splits are safe because every segmentation path passes through them. Also returns
        the word offset of each text, followed by the total word count.
        """
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        if not self._spans_words:
            first, second, third = SPACE_MARKER.encode()
            positions = np.flatnonzero(data == first)
            positions = positions[
                (data[positions + 1] == second) & (data[positions + 2] == third)
            ]
            is_boundary[positions[np.diff(positions, prepend=-4) > 3]] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        ids = [
            self._search(word) for word in cache_misses.to_numpy(zero_copy_only=False)
        ]
        new_entries = pa.table(
            {"word": cache_misses, "ids": ids}, schema=WORD_CACHE_SCHEMA
        )
        if (
            len(cache_misses)
            and self._remembered.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._remembered = pa.concat_tables([self._remembered, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _search(self, word: str) -> list[int]:
        ids = []
        for finalised_pieces in self.segmenter.stream(word):
            for piece in finalised_pieces:
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
                elif not ids or ids[-1] != self._model.unk_id():
                    ids.append(self._model.unk_id())
        return ids


def _find_splittable_byte_pairs(pieces: Collection[str]) -> np.ndarray:
    """Return a mask of byte pairs that occur in no piece and whose second byte is a piece."""
    is_splittable = np.zeros((256, 256), bool)
    is_splittable[:, [byte for byte in range(128) if chr(byte) in pieces]] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_splittable[pair] = False
    return is_splittable.ravel()


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
