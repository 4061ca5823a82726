"""Rule-based document quality filtering and host-level blocking.

A host that mostly serves low-quality pages is blocked entirely, since the few that pass the rules
are rarely better. A raw failure rate would block a host for just two bad pages, so each rate is
first shrunk towards the mean host rate using a beta prior fitted to all hosts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    trim,
    try_parse_url,
    var_pop,
    when,
)

from moodwire.llm.corpus import text_hash, select_texts, exclude_documents
from moodwire.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    span_coverage_mask,
    slice_batches,
)
from moodwire.operators.joins import materialize_lookup_table
from moodwire.workspace import checkpoint

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
# Minimum and maximum prior strength, as a document pseudo-count, regardless of host variance.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, mostly from Rae et al. (2021), and for host blocking."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    max_upper_share: float = 0.6
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.7

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the signal columns."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "dup_lines": col("n_dup_lines") > self.max_dup_line_share * col("n_lines"),
            "shouting": col("n_upper_words") > self.max_upper_share * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute each row's :data:`SIGNALS`, ``failed_rules``, host status and ``kept`` flag.

    A document is kept if it passes every rule and its host is not blocked. ``host_col`` names a
    column of host names or URLs. Texts are read once; only their signals are checkpointed,
    aggregated and joined.

    Null or empty text fails ``too_short``. Rows with a null or blank host are evaluated on the
    document rules only. Rows with null or duplicate ids each produce an output row and count
    towards their host. Empty input returns an empty result.
    """
    schema = "doc_id long, text_hash long, host string, " + ", ".join(
        f"{s} long" for s in SIGNALS
    )
    signals = select_texts(docs, text_hash(), _extract_domain(host_col)).mapInArrow(
        _compute_signals, schema
    )
    failed_rules = [when(condition, name) for name, condition in rules.broken().items()]
    evaluated_docs = checkpoint(
        signals.withColumn("failed_rules", array_compact(array(*failed_rules)))
    )
    host_status = evaluate_hosts(evaluated_docs, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    return (
        evaluated_docs.join(materialize_lookup_table(host_status), "host", "left")
        .fillna({"host_blocked": False})
        .withColumn("kept", (size("failed_rules") == 0) & ~col("host_blocked"))
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the input rows that :func:`evaluate_documents` marks as ``kept``, unchanged."""
    return exclude_documents(
        docs, evaluate_documents(docs, rules, host_col).where(~col("kept"))
    )


def evaluate_hosts(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's failure counts per rule, smoothed failure rate and blocked flag.

    All documents are counted, but ``too_short`` is not a failure here: good hosts have many stubs.
    """
    failed_rules = array_remove("failed_rules", "too_short")
    counts_by_rule = [
        count_if(array_contains(failed_rules, name)).alias(f"n_failed_{name}")
        for name in rules.broken()
        if name != "too_short"
    ]
    docs_with_host = evaluated_docs.where(col("host").isNotNull())
    host_stats = checkpoint(
        docs_with_host.groupBy("host").agg(
            count("*").alias("n_docs"),
            count_if(size(failed_rules) > 0).alias("n_failed"),
            *counts_by_rule,
        )
    )
    mean, strength = fit_beta_prior(host_stats)
    rate = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior for true host failure rates and return its mean and strength (alpha + beta).

    Uses the method of moments: observed variance beyond sampling noise is attributed to real
    differences between hosts. Hosts are weighted equally, so a large one cannot dominate the prior.
    """
    rate = col("n_failed") / col("n_docs")
    moments = host_stats.agg(avg(rate), var_pop(rate), avg(1 / col("n_docs")))
    mean, variance, mean_inverse_count = moments.first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if mean is None:
        return 0.0, min_strength
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_count
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else max_strength
    )
    return mean, min(max(strength, min_strength), max_strength)


def _extract_domain(host_col: str) -> Column:
    host_or_url = trim(col(host_col).cast("string"))
    host = lower(coalesce(try_parse_url(host_or_url, lit("HOST")), host_or_url))
    return nullif(regexp_replace(host, r"^www\.", ""), lit("")).alias("host")


def _compute_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        vocab_metrics = (
            pc.utf8_length(words.vocabulary),
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN),
            pc.utf8_is_upper(words.vocabulary),
        )
        signals = (
            words.counts,
            *(words.total(np.asarray(metric)[words.ids]) for metric in vocab_metrics),
            words.total(_in_repeated_window(words)),
            *_count_lines(batch["text"]),
        )
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *signals], [*passthrough.column_names, *SIGNALS]
        )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    text_ngram_keys = words.gram_hashes(
        REPEAT_WINDOW_WORDS
    ) * HASH_MULTIPLIER + words.owner.astype(np.uint64)
    repeat_starts = starts[
        pd.Series(text_ngram_keys[starts]).duplicated(keep=False).to_numpy()
    ]
    return span_coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words.ids)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    is_nonblank = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines), ""))
    text_line_keys = (
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = is_nonblank & pd.Series(text_line_keys).duplicated().to_numpy()
    return tuple(
        np.bincount(text_indices[mask], minlength=len(texts))
        for mask in (is_nonblank, is_duplicate)
    )
