"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from moodwire.llm.substrings import find_maximal_repeats, remove_repeats
from tests.compare import assert_same_rows
from tests.llm.support import make_documents_df, apply_random_edits, make_random_text


def compute_brute_force_results(rows: list[tuple], width: int) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen_windows else ()
            )
            seen_windows.add(window)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


def make_overlapping_texts() -> list[tuple]:
    """Generate texts spliced from earlier ones, plus near-duplicate, periodic and small-vocabulary texts."""
    rng, texts = random.Random(0), [make_random_text(0, 200)]
    for n in range(60):
        sources = [rng.choice(texts).split() for _ in range(4)]
        fragments = [
            words[rng.randrange(len(words)) :][: rng.randrange(8, 40)]
            for words in sources
        ]
        texts.append(" ".join([*sum(fragments, []), make_random_text(n + 1, 5)]))
    texts += [apply_random_edits(texts[0], n, n % 6) for n in range(12)]
    texts += [make_random_text(n, 120, vocabulary=2) for n in range(20)]
    texts += ["la " * 19, "la " * 20, "la " * 45, "a b c " * 20, "short", "short"]
    return [(n * 7919 % 1009 - 300, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (9, 2), (4, 4)])
def test_removed_words_match_brute_force(spark, as_if_large, min_words, anchor_words):
    deduplicated_df = remove_repeats(
        make_documents_df(spark, make_overlapping_texts()), min_words, anchor_words
    )
    assert_same_rows(
        deduplicated_df,
        compute_brute_force_results(make_overlapping_texts(), min_words),
    )


def test_repeats_are_maximal_and_reference_earlier_occurrence(spark):
    passage = make_random_text(1, 60)
    rows = [
        (1, f"{make_random_text(2, 7)} {passage} {make_random_text(3, 9)}"),
        (2, f"{make_random_text(4, 30)} {passage} {make_random_text(5, 30)}"),
        (3, " ".join([*passage.split()[:19], "break", *passage.split()[40:]])),
    ]
    repeats_df = find_maximal_repeats(
        make_documents_df(spark, [*rows, (4, rows[1][1])])
    ).drop("text_hash")
    assert_same_rows(
        repeats_df, [(2, 30, 90, 1, 7), (3, 20, 40, 1, 47), (4, 0, 120, 2, 0)]
    )


def test_handles_edge_case_rows(spark):
    text = make_random_text(1, 25)
    long_text = make_random_text(2, 60_000)
    rows = [
        (1, None),
        (2, " "),
        (None, text),
        (3, text),
        (3, text),
        (4, text),
        (4, "a\tb"),
    ]
    assert_same_rows(
        remove_repeats(
            make_documents_df(spark, [*rows, (5, f"{long_text} {long_text}")])
        ),
        [
            (1, 0, 0, ""),
            (2, 0, 0, ""),
            (None, 25, 0, text),
            (3, 25, 0, text),
            (3, 25, 0, text),
        ]
        + [(4, 25, 25, ""), (4, 2, 0, "a b"), (5, 120_000, 60_000, long_text)],
    )
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_handles_blocks_containing_only_duplicates(spark, as_if_large):
    text = make_random_text(1, 1000)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, [(n, text) for n in range(20)])
    )
    assert_same_rows(
        deduplicated_df,
        [(0, 1000, 0, text), *((n, 1000, 1000, "") for n in range(1, 20))],
    )
