"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

When each document's shingles are sorted by ascending frequency, two similar documents must share
a shingle in their prefixes, which makes them a candidate pair. If both prefixes are extended by
``m - 1``, they must share ``m`` shingles (Wang, Li and Feng, 2012). Longer prefixes cost more to
compare but leave fewer candidates to verify against the full sets, so ``m`` is chosen per document
to minimize the estimated cost.

Two documents are *linked* when their Jaccard similarity is at least ``percent``. Texts are split
on ASCII whitespace and ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter
than the shingle width is treated as a single shingle.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from moodwire.llm.corpus import (
    DOC_KEY,
    find_exact_duplicates,
    select_texts,
    exclude_documents,
)
from moodwire.llm.counting import map_with_counts
from moodwire.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
)
from moodwire.operators.components import connected_components
from moodwire.operators.joins import materialize_lookup_table
from moodwire.workspace import checkpoint, materialize

# Approximate number of documents per salt bucket when joining the postings of a frequent shingle.
DOCUMENTS_PER_PART = 256
PROFILE_SCHEMA = (
    "doc_id long, text_hash long, size long, n_private long, rarity double, "
    "matches long, prefix array<long>, shingles array<long>"
)


def similarity_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Duplicate groups are never expanded into all pairs. Exact duplicates are collapsed before the
    join. Each remaining document is first verified against one central candidate, which clusters
    most near-duplicates, so the full join only considers pairs from different clusters.

    Texts without words have no links, and rows with a null id have no cluster. Rows with the same
    id and text are reported once; different texts with the same id count as linked. Empty input
    produces an empty result.
    """
    profiles, duplicates = _build_profiles(docs, shingle_words, percent)
    postings = _build_postings(profiles, percent)
    initial_edges = checkpoint(
        _verify(_find_central_candidates(postings), profiles, percent).select("a", "b")
    )
    clusters = _assign_clusters(initial_edges)
    clustered_postings = postings.join(clusters, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    cross_cluster_edges = checkpoint(
        _verify(
            _find_candidate_pairs(clustered_postings, percent), profiles, percent
        ).select("a", "b")
    )
    if cross_cluster_edges.count():
        clusters = _assign_clusters(initial_edges.union(cross_cluster_edges))
    return (
        _map_to_originals(profiles, duplicates)
        .join(
            clusters.withColumnRenamed("doc_id", "original_id"), "original_id", "left"
        )
        .select(
            *DOC_KEY,
            "n_shingles",
            coalesce("component_id", "original_id").alias("component_id")
        )
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and each document's canonical ``original_id``.

    Each pair has ids ``a < b`` and a ``jaccard`` score. The pair count is quadratic in the size of
    a near-duplicate group, so prefer :func:`similarity_classes` unless you need the pairs.
    """
    profiles, duplicates = _build_profiles(docs, shingle_words, percent)
    postings = _build_postings(profiles, percent).withColumn(
        "component_id", col("doc_id")
    )
    return _verify(
        _find_candidate_pairs(postings, percent), profiles, percent
    ), _map_to_originals(profiles, duplicates)


def count_links(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Count the other documents linked to each document (``n_links``), including exact duplicates.

    Exact duplicates are counted without generating pairs, but every pair from
    :func:`find_similar_pairs` is verified. Texts without words and rows with a null id have no
    links. Rows with the same id and text are counted and reported once, and different texts with
    the same id share their links.
    """
    pairs, members = find_similar_pairs(docs, shingle_words, percent)
    members = checkpoint(members)
    group_sizes = checkpoint(
        members.groupBy("original_id").agg(count_distinct("doc_id").alias("n"))
    )
    symmetric_edges = stack(lit(2), "a", "b", "b", "a").alias("original_id", "partner")
    neighbors = (
        pairs.select(symmetric_edges)
        .distinct()
        .join(group_sizes.toDF("partner", "n"), "partner")
    )
    counts_by_original = group_sizes.unionByName(neighbors.drop("partner")).groupBy(
        "original_id"
    )
    link_counts = materialize_lookup_table(
        counts_by_original.agg((F.sum("n") - 1).alias("n_links"))
    )
    return members.join(link_counts, "original_id", "left").select(
        *DOC_KEY, coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster unchanged.

    All rows with a null id are kept. Among rows with the same id, the one whose text sorts first
    is kept.
    """
    clusters = similarity_classes(docs, shingle_words, percent)
    retained_docs = exclude_documents(
        docs, clusters.where(col("doc_id") != col("component_id"))
    )
    id_counts = docs.groupBy("doc_id").agg(count("doc_id").alias("n_rows"))
    duplicate_ids = materialize_lookup_table(
        id_counts.where(col("n_rows") > 1).select("doc_id")
    )
    if not duplicate_ids.count():
        return retained_docs
    first_row = min_by(struct("*"), struct("text")).alias("row")
    first_per_id = (
        retained_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return first_per_id.unionByName(
        retained_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def choose_min_prefix_matches(frequencies: np.ndarray, shortest_prefix: int) -> int:
    """Choose the lowest-cost required prefix overlap, given a set's ascending shingle frequencies.

    Shingles with equal frequency usually come from one passage, so they occur in the same
    documents. Those documents are candidates if the passage starts within the shortest prefix, and
    need full verification if the passage has enough shingles to meet the required overlap. Cost is
    measured in shingle comparisons.
    """
    size = len(frequencies)
    n_other_docs, starts, lengths = np.unique(
        frequencies - 1, return_index=True, return_counts=True
    )
    candidates_by_length = np.bincount(
        lengths, n_other_docs * (starts < shortest_prefix), minlength=size + 1
    )
    extensions = np.arange(size - shortest_prefix + 1)
    n_to_verify = np.cumsum(candidates_by_length[::-1])[::-1][extensions + 1]
    return 1 + int(np.argmin(n_to_verify[0] * extensions + n_to_verify * size))


class _ShingleBlock:
    """Shingle sets for a block of texts, excluding exact duplicates.

    Each text adds one to the document frequency of each of its shingles.
    """

    weights = None

    def __init__(self, rows: pa.Table, width: int, percent: int):
        rows = rows.filter(rows["original_id"].is_null())
        words = TokenizedTexts(pc.ascii_lower(rows["text"]))
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        hashes = words.gram_hashes(width)[starts]
        doc_indices = words.owner[starts]
        is_first = (
            ~pd.Series(hashes * HASH_MULTIPLIER + doc_indices.astype(np.uint64))
            .duplicated()
            .to_numpy()
        )
        self.rows = rows
        self.percent = percent
        self.keys = hashes[is_first]
        self.owner = doc_indices[is_first]

    def finish(self, counts: np.ndarray) -> pa.Table:
        """Build one profile per text, omitting the prefix and shingles if no match is possible."""
        n_docs = len(self.rows)
        sizes = np.bincount(self.owner, minlength=n_docs)
        n_singletons = np.bincount(self.owner[counts == 1], minlength=n_docs)
        min_prefix_lengths = sizes * (100 - self.percent) // 100 + 1
        offsets = lengths_to_offsets(sizes)
        min_matches = np.zeros(n_docs, np.int64)
        prefixes = [None] * n_docs
        shingle_sets = [None] * n_docs
        for doc in np.flatnonzero(n_singletons < np.minimum(min_prefix_lengths, sizes)):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            order = np.lexsort((self.keys[doc_slice], counts[doc_slice]))
            min_matches[doc] = choose_min_prefix_matches(
                counts[doc_slice][order], min_prefix_lengths[doc]
            )
            shingle_sets[doc] = self.keys[doc_slice][order].view(np.int64)
            prefixes[doc] = shingle_sets[doc][
                n_singletons[doc] : min_prefix_lengths[doc] + min_matches[doc] - 1
            ]
        return pa.table(
            {
                **{name: self.rows[name] for name in DOC_KEY},
                "size": sizes,
                "n_private": n_singletons,
                "rarity": np.bincount(self.owner, 1 / counts, n_docs).astype(float),
                "matches": min_matches,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def _build_profiles(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    duplicates = find_exact_duplicates(docs)
    block_factory = partial(_ShingleBlock, width=width, percent=percent)
    profiles = map_with_counts(
        select_texts(docs),
        block_factory,
        PROFILE_SCHEMA,
        spare_bits=4,
        notes=duplicates,
    )
    return materialize(profiles, "profiles"), duplicates


def _map_to_originals(profiles: DataFrame, duplicates: DataFrame) -> DataFrame:
    originals = profiles.select(
        *DOC_KEY, col("size").alias("n_shingles"), col("doc_id").alias("original_id")
    )
    duplicate_rows = duplicates.join(
        originals.drop("doc_id"), ["original_id", "text_hash"]
    )
    canonical_id = when(col("n_shingles") > 0, col("original_id")).otherwise(
        col("doc_id")
    )
    return originals.unionByName(
        duplicate_rows.withColumn("original_id", canonical_id)
    ).distinct()


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return 100 * overlap >= percent * (total_size - overlap)


def _build_postings(profiles: DataFrame, percent: int) -> DataFrame:
    """Build one posting per shingle in each document's shortest prefix.

    ``left`` is the number of shingles from that position onward. The smaller set in a pair needs
    an even shorter prefix; postings within it are flagged as ``indexed``.
    """
    shortest_prefix = F.slice(
        "prefix", 1, F.size("prefix") - col("matches").cast("int") + 1
    )
    postings = profiles.where(isnotnull("doc_id") & (col("matches") > 0)).select(
        "doc_id",
        "size",
        "n_private",
        "rarity",
        posexplode(shortest_prefix).alias("place", "shingle"),
    )
    n_remaining = col("size") - col("n_private") - col("place")
    return postings.withColumns(
        {
            "left": n_remaining,
            "indexed": _meets_jaccard_threshold(n_remaining, 2 * col("size"), percent),
        }
    )


def _find_central_candidates(postings: DataFrame) -> DataFrame:
    """Pick one candidate per document: the most common center among its prefix shingles.

    A shingle's center is its document with the lowest ``rarity``. Edits introduce rare shingles,
    so the original has the lowest ``rarity`` in a group of near-duplicates.
    """
    centers = (
        postings.groupBy("shingle")
        .agg(min_by("doc_id", "rarity").alias("b"), count("*").alias("n_docs"))
        .where(col("n_docs") > 1)
    )
    return (
        postings.join(materialize_lookup_table(centers.drop("n_docs")), "shingle")
        .where(col("doc_id") != col("b"))
        .groupBy(col("doc_id").alias("a"), "b")
        .count()
        .groupBy("a")
        .agg(max_by("b", "count").alias("b"))
    )


def _find_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Find all cross-cluster pairs that share a prefix shingle and pass the positional filter.

    The join is salted to handle skew. For each shingle, members of the largest cluster are hashed
    to negative buckets and all other documents to non-negative ones. Indexed postings are
    replicated to the buckets they must be compared with, so the largest cluster is never joined
    with itself and no single task processes all postings of a frequent shingle.
    """
    cross_cluster_postings = checkpoint(
        _filter_cross_cluster_postings(postings, percent)
    )
    in_largest_cluster = col("component_id") == col("leader")
    n_leader_buckets, n_other_buckets = (
        ceil(col(name) / DOCUMENTS_PER_PART) for name in ("n_leading", "n_other")
    )
    salt = xxhash64("doc_id")
    bucket = when(in_largest_cluster, -1 - pmod(salt, n_leader_buckets)).otherwise(
        pmod(salt, n_other_buckets)
    )
    target_buckets = sequence(
        when(in_largest_cluster, 0).otherwise(-n_leader_buckets), n_other_buckets - 1
    )
    posting = struct("size", "doc_id", "component_id", "left")
    probe_side = cross_cluster_postings.select(
        "shingle", bucket.alias("part"), posting.alias("x")
    )
    index_side = cross_cluster_postings.where("indexed").select(
        "shingle", explode(target_buckets).alias("part"), posting.alias("y")
    )
    x, y = col("x"), col("y")
    return (
        probe_side.join(index_side, ["shingle", "part"])
        .where((y < x) & (x.component_id != y.component_id))
        .where(
            _meets_jaccard_threshold(least(x.left, y.left), x.size + y.size, percent)
        )
        .select(
            least(x.doc_id, y.doc_id).alias("a"),
            greatest(x.doc_id, y.doc_id).alias("b"),
        )
        .distinct()
    )


def _filter_cross_cluster_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep postings whose shingle spans multiple clusters and that could match an indexed set."""
    cluster_stats = postings.groupBy("shingle", "component_id").agg(
        count("*").alias("n"),
        F.min(when(col("indexed"), col("size"))).alias("smallest"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        max_by("component_id", "n").alias("leader"),
        F.max("n").alias("n_leading"),
        (F.sum("n") - F.max("n")).alias("n_other"),
        F.min("smallest").alias("smallest"),
    )
    cross_cluster_shingles = shingle_stats.where(
        (col("n_other") > 0) & col("smallest").isNotNull()
    )
    return postings.join(
        materialize_lookup_table(cross_cluster_shingles), "shingle"
    ).where(
        _meets_jaccard_threshold(col("left"), col("size") + col("smallest"), percent)
    )


def _verify(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    Full shingle sets are joined only for pairs whose extended prefixes overlap enough. The overlap
    beyond the prefixes is bounded by the length of the longer suffix.
    """

    def join_profiles(pair_df: DataFrame, *columns: Column | str) -> DataFrame:
        profile_df = profiles.where(col("matches") > 0).select(
            "doc_id", struct("size", *columns)
        )
        return (
            pair_df.select("a", "b")
            .join(profile_df.toDF("a", "x"), "a")
            .join(profile_df.toDF("b", "y"), "b")
        )

    x, y = col("x"), col("y")
    total_size = x.size + y.size
    suffix_length = (col("size") - col("n_private") - F.size("prefix")).alias("rest")
    max_overlap = F.size(array_intersect(x.prefix, y.prefix)) + greatest(x.rest, y.rest)
    candidates = join_profiles(pairs, "prefix", suffix_length).where(
        _meets_jaccard_threshold(max_overlap, total_size, percent)
    )
    overlap = F.size(array_intersect(x.shingles, y.shingles)).cast("long")
    verified_pairs = join_profiles(candidates, "shingles").where(
        _meets_jaccard_threshold(overlap, total_size, percent)
    )
    return verified_pairs.select(
        "a", "b", (overlap / (total_size - overlap)).alias("jaccard")
    )


def _assign_clusters(edges: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to the smallest id in its connected component."""
    nodes = checkpoint(connected_components(edges))
    component_ids = materialize_lookup_table(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labeled_nodes = nodes.join(component_ids, "component")
    return materialize_lookup_table(
        labeled_nodes.select(col("node").alias("doc_id"), "component_id")
    )
