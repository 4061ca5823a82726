"""Queries that run each operator on a full table in a data directory and return a summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from moodwire.llm import (
    decontamination,
    extraction,
    jaccard,
    language_model,
    licenses,
    pieces,
    pii,
    quality,
    sharding,
    substrings,
)
from moodwire.llm.corpus import read_table, select_texts
from moodwire.llm.identifiers import PATTERNS
from moodwire.llm.license_templates import FAMILY_NAMES
from moodwire.workspace import checkpoint

N_SHARDS = 16
# Documents are assigned to folds by a checksum of their id. One fold is held out from training.
N_FOLDS, HELD_OUT_FOLD = 7, 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes.

    The ``base`` columns and the two word positions cover only the four license family names.
    ``labels`` and ``score`` (the best match score) cover all templates.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    matches = col("matches")
    family_matches = F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.start).alias("first_word"),
        array_max(family_matches.start).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, failed rules, host status and ``kept`` flag."""
    evaluated_docs = quality.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    return evaluated_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extraction.extract_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards.

    ``grown_shard`` is its shard after a 17th is added in a new region. ``law`` is always ``key``,
    meaning the shard depends only on the id and the tree. ``size`` is the text length in bytes
    plus one separator.
    """
    doc_sizes = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        checkpoint(doc_sizes),
        sharding.build_uniform_tree(N_SHARDS),
        then_by=["text_crc32"],
    )
    rebalanced_shard = sharding.select_shard(
        col("doc_id"), sharding.build_uniform_tree(N_SHARDS + 1)
    )
    return sharded.withColumn("grown_shard", rebalanced_shard)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    clusters = jaccard.similarity_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_documents(docs, benchmark)
    return flagged.withColumn("item_ids", array_join("item_ids", ","))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as 20-word repeats, and hash the remaining text."""
    deduplicated = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts, identifier span hash and ``spans`` to sanitise."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds.

    ``base_score`` is the unigram-only score.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, ~fold.eqNullSafe(HELD_OUT_FOLD)).select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )
