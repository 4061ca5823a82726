"""Helpers to read documents, checkpoint intermediate results and join findings to source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex, xxhash64

from moodwire.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    apply_bloom_filter,
)
from moodwire.workspace import checkpoint

# Join key for per-document findings. The hash distinguishes texts whose id is null or reused.
DOC_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_hash(column: str = "text") -> Column:
    return xxhash64(text_or_empty(column)).alias("text_hash")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` (alias ``doc``) to ``findings`` (alias ``found``) on :data:`DOC_KEY`.

    ``docs`` must have either a ``text`` or a ``text_hash`` column.
    """
    doc_hash = text_hash("doc.text") if "text" in docs.columns else col("doc.text_hash")
    join_condition = [
        col("doc.doc_id").eqNullSafe(col("found.doc_id")),
        doc_hash == col("found.text_hash"),
    ]
    return docs.alias("doc").join(findings.alias("found"), join_condition, how)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on :data:`DOC_KEY`, preserving all columns."""
    return join_findings(
        docs, materialize_lookup_table(exclusions.select(DOC_KEY)), "left_anti"
    )


def filter_texts_by_hash(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return :data:`DOC_KEY` and ``text`` for rows whose ``text_hash`` is in ``lookup_df``.

    If there are too many hashes to broadcast, a Bloom filter prunes the texts before the shuffle.
    """
    hashes = checkpoint(lookup_df.select("text_hash").distinct())
    candidates = apply_bloom_filter(
        select_texts(docs, text_hash()), ["text_hash"], hashes
    )
    return candidates.join(broadcast_if_small(hashes, hashes.count()), "text_hash")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each duplicate's :data:`DOC_KEY` and ``original_id``, the lowest id with that text.

    Originals are excluded. Only digests are shuffled. Both sides of the join are materialized, so
    adaptive query execution can split partitions skewed by a heavily duplicated text.
    """
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    digests = checkpoint(select_texts(docs, text_hash(), digest).drop("text"))
    originals = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id"))
        .filter(col("original_id") < col("last_id"))
    )
    matched = digests.join(materialize_lookup_table(originals), "digest")
    duplicates = matched.filter(col("doc_id") > col("original_id"))
    return checkpoint(duplicates.select(*DOC_KEY, "original_id").distinct())
