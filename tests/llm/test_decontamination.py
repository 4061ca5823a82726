"""Tests for benchmark decontamination. All questions are synthetic."""

from moodwire.llm.decontamination import decontaminate, find_leaks, flag_documents
from moodwire.operators import joins
from tests.compare import assert_same_rows
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    make_random_text,
    get_shuffle_row_counts,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market every day and {} walks {} {} to the school nearby. "
    "How much further does {} walk than {} in {} days if nothing else changes?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 1, "mile", "Tom", "Ann", 5
)
SHORT_QUESTION = "What is the capital of peru?"


def make_benchmark_df(spark, rows=((7, ORIGINAL_QUESTION), (8, SHORT_QUESTION))):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def test_flags_variants_only_if_slot_values_are_consistent(spark):
    texts = [
        f"{make_random_text(1, 40)} {ORIGINAL_QUESTION} {make_random_text(2, 40)}",
        ORIGINAL_QUESTION.upper().replace(" ", " \n "),
        ORIGINAL_QUESTION.title(),
        QUESTION_TEMPLATE.format(
            "Maria", "12.5", "km", "Li", "four", "km", "Maria", "Li", "1,000"
        ),
        " ".join(ORIGINAL_QUESTION.split()[:14]),
        ORIGINAL_QUESTION.replace("nearby.", "nearby, as we all know."),
        f"He asked: {SHORT_QUESTION}",
        QUESTION_TEMPLATE.format("Maria", 9, "km", "Li", 4, "km", "Omar", "Eva", 6),
        QUESTION_TEMPLATE.format("Li", 9, "km", "Li", 4, "km", "Li", "Li", 6),
        QUESTION_TEMPLATE.format("Maria", 9, "km", "Li", 4, "feet", "Maria", "Li", 6),
        " ".join(ORIGINAL_QUESTION.split()[:9]),
        "What is the capital of chile?",
    ]
    rows = sorted(
        flag_documents(
            make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark)
        ).collect()
    )
    assert [row.item_ids for row in rows] == [[7]] * 6 + [[8]] + [[]] * 5
    assert [row.doc_id for row in rows if row.reparameterised] == [3]
    assert [round(row.coverage, 2) for row in rows[:6]] == [
        1,
        1,
        1,
        1,
        round(14 / 33, 2),
        1,
    ]


def test_unrelated_number_sequence_is_not_a_variant(spark):
    item_text, unrelated_text = (
        " ".join(map(str, range(start, start + 30))) for start in (0, 100)
    )
    docs_df = make_documents_df(spark, [(1, item_text), (2, unrelated_text)])
    assert_same_rows(
        decontaminate(docs_df, make_benchmark_df(spark, [(1, item_text)])).select(
            "doc_id"
        ),
        [(2,)],
    )


def test_flags_reparameterised_questions_that_are_mostly_slots(spark):
    race_template = (
        "{} ran {} miles, {} ran {} miles and {} ran {} miles in {} hours. Who won?"
    )
    mean_template = "What is the mean of {}?"
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 30))) for start in (0, 100)
    )
    items = [
        (1, race_template.format("Tom", 3, "Ann", 5, "Bob", 7, 2)),
        (2, mean_template.format(numbers)),
        (3, "Convert 5 miles 300 yards to km."),
    ]
    texts = [
        f"{make_random_text(1, 20)} {race_template.format('Maria', 4, 'Li', 6, 'Omar', 9, 3)} {make_random_text(2, 20)}",
        mean_template.format(other_numbers),
        "Convert 7 miles 20 yards to km.",
        race_template.format("Li", 4, "Li", 6, "Li", 9, 3),
        other_numbers,
        f"A list of {other_numbers}",
    ]
    flagged_df = flag_documents(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    actual = [
        (row.item_ids, row.coverage, row.reparameterised)
        for row in sorted(flagged_df.collect())
    ]
    assert (
        actual == [([item_id], 1, True) for item_id in (1, 2, 3)] + [([], 0, False)] * 3
    )


def test_unmatched_windows_are_not_shuffled_when_benchmark_is_not_broadcast(
    spark, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    rows = [
        (0, ORIGINAL_QUESTION),
        *((n, make_random_text(n, 1000)) for n in range(1, 30)),
    ]
    leaks_df = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark))
    assert [(row.doc_id, row.item_id) for row in leaks_df.collect()] == [(0, 7)]
    assert 0 < max(get_shuffle_row_counts(leaks_df)) < 500


def test_handles_edge_cases_without_broadcasts_or_python_udfs(spark, as_if_large):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, ORIGINAL_QUESTION),
            (7, ORIGINAL_QUESTION),
            (None, SHORT_QUESTION),
            (9, None),
            (9, "is"),
        ],
    )
    long_text = f"{make_random_text(1, 30_000)} {ORIGINAL_QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (None, ORIGINAL_QUESTION),
        (3, SHORT_QUESTION),
        (3, SHORT_QUESTION),
        (3, "is"),
        (4, long_text),
    ]
    flagged_df = flag_documents(make_documents_df(spark, rows), benchmark_df)
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated"),
        [
            (1, False),
            (2, False),
            (None, True),
            (3, True),
            (3, True),
            (3, False),
            (4, True),
        ],
    )
    assert "Python" not in get_executed_plan(flagged_df)
    assert flag_documents(make_documents_df(spark, []), benchmark_df).count() == 0
    assert decontaminate(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).count() == len(rows)
