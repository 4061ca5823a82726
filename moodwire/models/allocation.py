"""Latent Dirichlet allocation by variational EM (Blei, Ng and Jordan, 2003).

Spark's online LDA samples with replacement, so it misses rows even at a subsampling rate of 1.
Here every pass processes every row: tasks infer per-row topic distributions and Spark sums the
expected counts. Tokens are hashed into buckets, which fixes the model size without dropping any.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    get,
    lit,
    pmod,
    transform,
    xxhash64,
)

from moodwire.workspace import cached

N_HASH_BUCKETS = 2**17
N_PASSES = 12
STEPS_PER_ROW = 12
# Smoothing prior that prevents zero probabilities for unseen tokens.
TOKEN_PRIOR = 0.05
# Inference runs on tiles of about this many tokens so that they fit in the CPU cache.
TOKENS_PER_TILE = 4096


def fit_lda(df: DataFrame, n_topics: int, seed: int) -> pa.Table:
    """Fit LDA on ``tokens`` and return expected topic ``counts`` per used bucket (``slot``)."""
    topic_sums = array(*(F.sum(get("counts", topic)) for topic in range(n_topics)))
    with cached(_with_slots(df).select("slots")) as hashed_docs:
        used_buckets = (
            hashed_docs.select(explode("slots").alias("slot"))
            .distinct()
            .toArrow()
            .sort_by("slot")
        )
        initial_counts = np.random.default_rng(seed).gamma(
            20, size=(len(used_buckets), n_topics)
        )
        model = used_buckets.append_column("counts", _to_list_array(initial_counts))
        for _ in range(N_PASSES if len(used_buckets) else 0):
            partial_counts = _compute_expected_counts(hashed_docs, model)
            model = (
                partial_counts.groupBy("slot").agg(topic_sums.alias("counts")).toArrow()
            )
    return model


def with_topic_distribution(df: DataFrame, model: pa.Table) -> DataFrame:
    """Add a ``mix`` column with each row's topic distribution. ``tokens`` must not be empty."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def infer_topic_distribution(buckets: pa.Array) -> pa.Array:
        topic_weights = _TopicMatrix(broadcast_model.value).mixes(buckets)
        return _to_list_array(topic_weights / topic_weights.sum(axis=1, keepdims=True))

    return (
        _with_slots(df)
        .withColumn("mix", infer_topic_distribution("slots"))
        .drop("slots")
    )


class _TopicMatrix:
    """Per-topic probabilities of each used hash bucket, plus one row for all unseen buckets."""

    def __init__(self, model: pa.Table):
        counts = pc.list_flatten(model["counts"]).to_numpy().reshape(len(model), -1)
        smoothed = np.vstack([counts, np.zeros(counts.shape[1])]) + TOKEN_PRIOR
        self.probabilities = _exp_digamma(smoothed) / _exp_digamma(smoothed.sum(axis=0))
        self.line_of = np.full(N_HASH_BUCKETS, len(counts))
        self.line_of[model["slot"].to_numpy()] = np.arange(len(counts))

    def mixes(self, buckets: pa.ListArray) -> np.ndarray:
        """Return the unnormalized topic weights of each document."""
        topic_weights = np.empty((len(buckets), self.probabilities.shape[1]))
        for doc_indices, term_indices in self._tiles(buckets):
            topic_weights[doc_indices], _ = self._infer(term_indices)
        return topic_weights

    def add_counts(self, buckets: pa.ListArray, counts: np.ndarray) -> None:
        """Add each token's topic responsibilities to its row of ``counts`` in place."""
        n_topics = counts.shape[1]
        for _, term_indices in self._tiles(buckets):
            _, responsibilities = self._infer(term_indices)
            flat_indices = term_indices[:, :, None] * n_topics + np.arange(n_topics)
            np.add.at(counts.ravel(), flat_indices.ravel(), responsibilities.ravel())

    def _tiles(self, buckets: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tiles of equal-length documents as (document indices, topic matrix row indices)."""
        lengths = buckets.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        term_indices = self.line_of[buckets.flatten().to_numpy()]
        for length in np.unique(lengths):
            same_length_docs = np.flatnonzero(lengths == length)
            docs_per_tile = max(TOKENS_PER_TILE // length, 1)
            for doc_indices in np.split(
                same_length_docs,
                range(docs_per_tile, len(same_length_docs), docs_per_tile),
            ):
                yield doc_indices, term_indices[
                    starts[doc_indices, None] + np.arange(length)
                ]

    def _infer(self, term_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Infer per-document topic weights and per-token topic responsibilities for a tile.

        Each iteration needs only per-document responsibility sums, which take two matrix products.
        """
        likelihoods = self.probabilities[term_indices]
        n_docs, _, n_topics = likelihoods.shape
        topic_weights = np.ones((n_docs, n_topics))
        for _ in range(STEPS_PER_ROW):
            exp_digamma_weights = _exp_digamma(topic_weights)
            normalizers = 1 / np.einsum("rtk,rk->rt", likelihoods, exp_digamma_weights)
            topic_weights = (
                exp_digamma_weights * np.einsum("rtk,rt->rk", likelihoods, normalizers)
                + 1 / n_topics
            )
        return topic_weights, np.einsum(
            "rtk,rk,rt->rtk", likelihoods, exp_digamma_weights, normalizers
        )


def _compute_expected_counts(hashed_docs: DataFrame, model: pa.Table) -> DataFrame:
    broadcast_model = hashed_docs.sparkSession.sparkContext.broadcast(model)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        topic_matrix = _TopicMatrix(broadcast_model.value)
        counts = np.zeros(topic_matrix.probabilities.shape)
        for batch in batches:
            topic_matrix.add_counts(batch["slots"], counts)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        buckets = broadcast_model.value["slot"].to_numpy()[nonzero_rows]
        yield pa.record_batch(
            {"slot": buckets, "counts": _to_list_array(counts[nonzero_rows])}
        )

    return hashed_docs.mapInArrow(
        compute_partition_counts, "slot long, counts array<double>"
    )


def _with_slots(df: DataFrame) -> DataFrame:
    buckets = transform(
        "tokens", lambda token: pmod(xxhash64(token), lit(N_HASH_BUCKETS))
    )
    return df.withColumn("slots", buckets)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))``: ``x - 0.5`` for large counts and near 0 for small ones."""
    capped = np.minimum(x, 1)
    return capped * (x - 0.5 * capped)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
