"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from moodwire.llm import jaccard
from moodwire.llm.jaccard import (
    choose_min_prefix_matches,
    count_links,
    find_similar_pairs,
    similarity_classes,
)
from tests.compare import assert_same_rows
from tests.llm.support import make_documents_df, apply_random_edits, make_random_text


def shingles(text: str, width: int) -> set[tuple]:
    words = text.split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in sorted(rows)]
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Generate texts above and below the similarity threshold: star clusters, edit chains and small-vocabulary texts."""
    texts, footer = [], make_random_text(0, 25)
    for seed in range(1, 7):
        base_text = f"{make_random_text(seed, 25 * seed)} {footer}"
        texts += [
            apply_random_edits(base_text, 100 * seed + n, n % 7) for n in range(14)
        ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 3))
    texts += [
        apply_random_edits(make_random_text(9, 30, vocabulary=3), n, n % 3)
        for n in range(25)
    ]
    texts += [make_random_text(n, 1 + n % 9, vocabulary=2) for n in range(60)]
    return [(n * 7919 % 1009 - 300, text) for n, text in enumerate(texts)]


def compute_classes(docs_df, **options):
    return similarity_classes(docs_df, **options).select(
        "doc_id", "n_shingles", "component_id"
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_classes_and_pairs_match_brute_force(spark, as_if_large, width, percent):
    rows = make_near_duplicate_rows()
    edges = brute_force_similar_pairs(rows, width, percent)
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    while unmerged_edges := [
        (a, b) for a, b, _ in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    docs_df = make_documents_df(spark, rows)
    options = {"shingle_words": width, "percent": percent}
    expected = [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    ]
    assert_same_rows(compute_classes(docs_df, **options), expected)

    pairs_df, members_df = find_similar_pairs(docs_df, **options)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert_same_rows(
        members_df.select("doc_id", "original_id"),
        [(doc_id, min_id_by_text[text]) for doc_id, text in rows],
    )
    assert_same_rows(
        pairs_df,
        brute_force_similar_pairs(
            [(doc_id, text) for text, doc_id in min_id_by_text.items()], width, percent
        ),
    )


def test_link_counts_match_brute_force_with_duplicates_and_edge_cases(spark):
    rows = make_near_duplicate_rows()[:60]
    rows += [(2000 + n, rows[n % 3 * 14][1]) for n in range(12)] + [
        (3000, ""),
        (3001, ""),
    ]
    degrees = Counter(
        doc_id
        for a, b, _ in brute_force_similar_pairs(rows, 5, 80)
        for doc_id in (a, b)
    )
    edge_case_rows = [rows[0], (None, rows[0][1]), (3002, None)]
    link_counts_df = count_links(
        make_documents_df(spark, rows + edge_case_rows)
    ).select("doc_id", "n_links")
    assert_same_rows(
        link_counts_df,
        [(doc_id, degrees[doc_id]) for doc_id, _ in rows] + [(None, 0), (3002, 0)],
    )
    assert count_links(make_documents_df(spark, [])).count() == 0


def test_prefix_is_extended_only_if_it_reduces_candidates():
    assert (
        choose_min_prefix_matches(np.array([1] * 5 + [2] * 95), shortest_prefix=21) == 1
    )
    shingle_frequencies = np.array(
        [1] * 10 + [n for n in range(2, 47) for _ in range(2)]
    )
    assert choose_min_prefix_matches(shingle_frequencies, shortest_prefix=21) == 3


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``_verify`` call."""
    candidate_counts = []
    original_verify = jaccard._verify

    def count_and_verify(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    return candidate_counts


def test_large_near_duplicate_cluster_needs_at_most_one_verification_per_document(
    spark, verified
):
    rows = [(n, apply_random_edits(make_random_text(1, 200), n, 2)) for n in range(600)]
    assert {
        row.component_id
        for row in compute_classes(make_documents_df(spark, rows)).collect()
    } == {0}
    assert sum(verified) < len(rows)


def test_variants_below_threshold_are_not_compared_with_entire_cluster(spark, verified):
    rows = [
        (n, apply_random_edits(make_random_text(1, 150), n, n % 7)) for n in range(600)
    ]
    n_classes = (
        compute_classes(make_documents_df(spark, rows))
        .select("component_id")
        .distinct()
        .count()
    )
    assert 50 < n_classes < 300
    assert sum(verified) < 5 * len(rows)


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    long_text = make_random_text(5, 100_000)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A  b\tc d e f g h i"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
        *[(5, None), (6, None), (7, ""), (8, " "), (None, "a b c d e f g h")],
        *[(9, "É"), (10, "é"), (10, "é"), (11, long_text), (12, f"{long_text} more")],
    ]
    assert_same_rows(
        compute_classes(make_documents_df(spark, rows)),
        [(1, 4, 1), (2, 5, 1), (3, 3, 3), (4, 4, 4)]
        + [(5, 0, 5), (6, 0, 6), (7, 0, 7), (8, 0, 8), (None, 4, None)]
        + [(9, 1, 9), (10, 1, 10), (11, 99_996, 11), (12, 99_997, 11)],
    )
    assert compute_classes(make_documents_df(spark, [])).count() == 0


def test_handles_blocks_containing_only_duplicates(spark, as_if_large):
    docs_df = make_documents_df(
        spark, [(n, make_random_text(1, 1000)) for n in range(20)]
    )
    assert_same_rows(compute_classes(docs_df), [(n, 996, 0) for n in range(20)])
