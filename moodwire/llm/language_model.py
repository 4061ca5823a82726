"""Score texts with a corpus n-gram model represented as a weighted backoff automaton.

Each history seen in training is a state, with one arc per token that followed it and a *failure
arc* to the next shorter history (Allauzen, Mohri and Roark, 2003). A text is scored in a single
pass by tracking the current state and summing the weights of the traversed arcs.

The model is unpruned, so it grows with the corpus and is never collected on one node. Each block
of documents looks up the counts of its own n-grams and builds only the part of the automaton that
its texts can reach.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from moodwire.llm.corpus import select_texts
from moodwire.llm.counting import map_with_counts
from moodwire.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    slice_batches,
)

ROOT_STATE = 0
# End- and start-of-text markers. They contain spaces, so they cannot collide with real tokens.
BOUNDARY_MARKERS = (b"end of text", b"start of text")
LANE_TOKENS = 64
SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, "
    "unigram_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolated n-gram smoothing: ``P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m)``.

    As in Witten-Bell smoothing, the backoff mass ``m`` is based on the number of distinct tokens
    following ``h``, estimated here by Heaps' law as ``scale * c(h) ** growth``. Unigrams use
    add-one smoothing, with one extra count reserved for out-of-vocabulary words.
    """

    order: int = 2
    scale: float = 10.0
    growth: float = 0.7

    def __post_init__(self):
        if self.order < 1 or self.scale <= 0:
            raise ValueError("order and scale must be positive")

    def mass(self, counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(counts, 1) ** self.growth


def score_documents(
    docs: DataFrame, is_training: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    ``score`` is the text's log10 probability, and ``unigram_score`` is the same under the unigram
    model. ``n_known`` counts how many of its ``n_tokens`` occur in the training data, whose size is
    ``train_tokens``. To score one corpus with a model trained on another, pass their union.

    A null or empty text contains only the end-of-text token. Each row is counted and scored
    independently, regardless of its id. With no training rows every score is 0, and empty input
    produces an empty result.
    """
    texts = select_texts(docs, coalesce(is_training, lit(False)).alias("trained_on"))
    partial_counts = (
        texts.where("trained_on")
        .select("text")
        .mapInArrow(_count_tokens, "token long, n long")
    )
    vocabulary = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    n_types, n_tokens = vocabulary.agg(count("*"), coalesce(F.sum("n"), lit(0))).first()
    block_factory = partial(
        _NgramBlock, smoothing=smoothing, n_tokens=n_tokens, n_types=n_types
    )
    scores = map_with_counts(texts, block_factory, SCORES_SCHEMA, spare_bits=28)
    return scores.withColumn("train_tokens", lit(n_tokens).cast("long"))


@dataclass
class Automaton:
    """Weighted backoff automaton with arcs keyed by ``state * n_symbols + token``.

    The root state has an arc for every token.
    """

    n_symbols: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token each and return the accumulated weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            arc = self.arcs.get_indexer(current * self.n_symbols + tokens[pending])
            needs_backoff = arc < 0
            weights[pending] += np.where(
                needs_backoff, self.failure_weight[current], self.arc_weight[arc]
            )
            states[pending] = np.where(
                needs_backoff, self.failure_target[current], self.arc_target[arc]
            )
            pending = pending[needs_backoff]
        return weights

    def traverse(self, tokens: np.ndarray, context_length: int) -> np.ndarray:
        """Traverse the automaton from the root and return the weight of each token.

        The sequence is split into lanes that advance together in vectorized steps. A state depends
        only on the last ``context_length`` tokens, so each lane recovers its initial state by
        starting that many tokens early.
        """
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(starts), ROOT_STATE)
        weights = np.empty(len(tokens))
        for offset in range(-context_length, LANE_TOKENS):
            lanes = slice(*np.searchsorted(starts + offset, [0, len(tokens)]))
            step_weights = self.step(states[lanes], tokens[starts[lanes] + offset])
            if offset >= 0:
                weights[starts[lanes] + offset] = step_weights
        return weights


class _NgramBlock:
    """N-grams for a block of texts, with ids assigned by length, starting from the empty n-gram.

    N-gram ``g`` is ``history[g]`` followed by ``token[g]``. Dropping its first token gives the
    suffix ``shorter[g]``. Ids for n-grams of length ``n`` start at ``levels[n]``.
    """

    def __init__(
        self, rows: pa.Table, smoothing: Smoothing, n_tokens: int, n_types: int
    ):
        words = TokenizedTexts(pc.ascii_lower(rows["text"]))
        symbols = np.concatenate([words.vocabulary_hashes(), _hash_boundary_markers()])
        self.rows = rows
        self.smoothing = smoothing
        self.unigram_total = n_tokens + n_types + 1
        self.end = len(symbols) - 2
        self.start = len(symbols) - 1
        self.n_symbols = len(symbols)
        self.owner = np.repeat(np.arange(len(rows)), words.counts + 2)
        self.sequence = np.full(len(self.owner), self.end)
        self.sequence[lengths_to_offsets(words.counts + 2)[:-1]] = self.start
        self.sequence[np.arange(len(words.ids)) + 2 * words.owner + 1] = words.ids
        self._number_grams(symbols, np.asarray(rows["trained_on"])[self.owner])

    def _number_grams(self, symbols: np.ndarray, is_training: np.ndarray) -> None:
        self.history, self.token, self.shorter, self.weights = np.zeros(
            (4, 1), np.int64
        )
        self.keys, self.levels = np.zeros(1, np.uint64), [ROOT_STATE, ROOT_STATE + 1]
        # Id of the n-gram ending at each token for the last length processed, or -1 if it would
        # extend past the start of the text.
        ngram_ids = np.full(len(self.sequence), ROOT_STATE)
        for length in range(1, self.smoothing.order + 1):
            previous_ids = np.roll(ngram_ids, 1)
            is_valid = (previous_ids >= 0) & (self.sequence != self.start) | (
                length == 1
            )
            codes, unique_ngrams = pd.factorize(
                (previous_ids * self.n_symbols + self.sequence)[is_valid]
            )
            history, token = np.divmod(unique_ngrams, self.n_symbols)
            suffix = np.empty(len(unique_ngrams), np.int64)
            suffix[codes] = ngram_ids[is_valid]
            ngram_ids[is_valid], ngram_ids[~is_valid] = self.levels[-1] + codes, -1
            self.levels.append(self.levels[-1] + len(unique_ngrams))
            self.history = np.append(self.history, history)
            self.token = np.append(self.token, token)
            self.shorter = np.append(self.shorter, suffix)
            self.keys = np.append(
                self.keys, self.keys[history] * HASH_MULTIPLIER + symbols[token]
            )
            self.weights = np.append(
                self.weights, np.bincount(codes, is_training[is_valid])
            )

    def automaton(self, counts: np.ndarray) -> Automaton:
        mass = self.smoothing.mass(counts)
        ngram_ids = np.arange(len(counts))
        probability = np.where(
            self.token == self.start, 1, (counts + 1) / self.unigram_total
        )
        for start, stop in pairwise(self.levels[2:]):
            history = self.history[start:stop]
            suffix = self.shorter[start:stop]
            smoothed_counts = counts[start:stop] + mass[history] * probability[suffix]
            probability[start:stop] = smoothed_counts / (
                counts[history] + mass[history]
            )
        is_state = (counts > 0) & (ngram_ids < self.levels[-2])
        target = np.where(
            self.token == self.end,
            ROOT_STATE,
            np.where(is_state, ngram_ids, self.shorter),
        )
        is_arc = (ngram_ids != ROOT_STATE) & (
            (counts > 0) | (self.history == ROOT_STATE)
        )
        return Automaton(
            self.n_symbols,
            arcs=pd.Index((self.history * self.n_symbols + self.token)[is_arc]),
            arc_target=target[is_arc],
            arc_weight=np.log10(probability[is_arc]),
            failure_target=self.shorter,
            failure_weight=np.log10(mass / (counts + mass)),
        )

    def finish(self, counts: np.ndarray) -> pa.Table:
        weights = self.automaton(counts).traverse(
            self.sequence, self.smoothing.order - 1
        )
        unigrams = slice(*self.levels[1:3])
        symbol_counts = np.zeros(self.n_symbols, np.int64)
        symbol_counts[self.token[unigrams]] = counts[unigrams]
        is_scored = self.sequence != self.start
        doc_indices = self.owner[is_scored]
        train_counts = symbol_counts[self.sequence[is_scored]]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "trained_on": self.rows["trained_on"],
                "n_tokens": np.bincount(doc_indices),
                "n_known": np.bincount(
                    doc_indices[train_counts > 0], minlength=len(self.rows)
                ),
                "unigram_score": np.bincount(
                    doc_indices, np.log10((train_counts + 1) / self.unigram_total)
                ),
                "score": np.bincount(self.owner, weights),
            }
        )


def _hash_boundary_markers() -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(marker) for marker in BOUNDARY_MARKERS], np.uint64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token hashes and counts for each batch slice, including end-of-text tokens."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        tokens = np.append(words.vocabulary_hashes(), _hash_boundary_markers()[0]).view(
            np.int64
        )
        counts = np.append(
            np.bincount(words.ids, minlength=len(tokens) - 1), len(batch)
        )
        yield pa.record_batch({"token": tokens[counts > 0], "n": counts[counts > 0]})
