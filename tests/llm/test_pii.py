"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from moodwire.llm.pii import RedactionPolicy, find_spans, sanitise
from moodwire.llm.queries import personal_data
from tests.compare import assert_same_rows, parametrize_reports
from tests.llm.support import make_documents_df, get_executed_plan, make_random_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_expected_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@parametrize_reports(personal_data, on=["medium"])
def test_report_pii_counts_and_span_hashes_match_reference(result, data_dir):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans = find_expected_pii_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(result.drop_columns("spans"), expected)


def test_guarded_patterns_match_reference_patterns(spark):
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        " ",
        "-",
        "+",
        "+1 (555) 010-",
        "1.2.",
        "0000255",
        "256",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "7",
        "é",
        "😀",
        "x@y.z",
        "9.9.9.9",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=14)) for n in range(1500)]
    detected_df = find_spans(make_documents_df(spark, enumerate(texts)))
    detected_df = detected_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'term') AS spans"
    )
    actual = [
        [(s.kind, s.start, s.end) for s in row.spans]
        for row in sorted(detected_df.collect())
    ]
    assert actual == [find_expected_pii_spans(text) for text in texts]


def test_quasi_identifiers_match_brute_force(spark, as_if_large):
    texts = [
        f"{make_random_text(n, 12, vocabulary=300)} "
        + f"{make_random_text(n % 9, 3)} u{n % 9}@x.test" * (n < 40)
        for n in range(150)
    ]
    terms_by_doc = [set(re.findall(r"\w+", text)) for text in texts]

    def exceeds_disclosure_threshold(term: str, entity_id: int) -> bool:
        entity_doc_ids = range(entity_id, 40, 9)
        joint_count = sum(term in terms_by_doc[n] for n in entity_doc_ids)
        prior = len(entity_doc_ids) / len(texts)
        posterior = joint_count / sum(term in doc_terms for doc_terms in terms_by_doc)
        return joint_count > 0 and math.log(posterior / prior) / -math.log(prior) > 0.55

    expected = [
        (doc_id, match.start())
        for doc_id, text in enumerate(texts[:40])
        for match in re.finditer(r"\bw\w+", text)
        if exceeds_disclosure_threshold(match[0], doc_id % 9)
    ]
    duplicates = [(1000 + n, texts[0]) for n in range(30)]
    detected_df = find_spans(
        make_documents_df(spark, [*enumerate(texts), *duplicates]),
        RedactionPolicy(max_disclosure=0.55),
    )
    spans_df = detected_df.filter("doc_id < 1000").selectExpr("doc_id", "inline(spans)")
    assert len(expected) > 3 * 40
    assert_same_rows(
        spans_df.filter("kind = 'term'").select("doc_id", "start"), expected
    )


def test_quasi_identifier_is_generalised_if_safe_and_redacted_otherwise(spark):
    rows = [
        (1, "Zoë of Smallby, 94107, plays oboe: zq@x.test 😀"),
        (2, "ZQ@x.test is zoë in Smallby 94107 with an oboe"),
        *(
            (10 + n, f"one of {94200 + n} is in Norway, plays with an {n}")
            for n in range(30)
        ),
    ]
    policy = RedactionPolicy(broader={"smallby": "Norway", "oboe": "woodwind"})
    sanitised_texts = dict(
        sanitise(make_documents_df(spark, rows), policy)
        .select("doc_id", "text")
        .collect()
    )
    assert sanitised_texts == {
        **dict(rows),
        1: "[REDACTED] of Norway, 94***, plays [REDACTED]: [EMAIL] 😀",
        2: "[EMAIL] is [REDACTED] in Norway 94*** with an [REDACTED]",
    }


def test_quasi_identifier_is_redacted_at_any_distance_from_identifier(spark):
    filler = "write to us at once " * 4
    rows = [
        (1, f"Faraway Qx {filler}Zoë at qx@x.test {filler}faraway"),
        (2, filler),
        (3, "x test"),
    ]
    sanitised_text = (
        sanitise(make_documents_df(spark, rows)).filter("doc_id = 1").first().text
    )
    assert (
        sanitised_text
        == f"[REDACTED] [REDACTED] {filler}[REDACTED] at [EMAIL] {filler}[REDACTED]"
    )


@pytest.mark.parametrize("added", [(4, "qx@x.test"), (1, "Zoe at qx@x.test")])
def test_redaction_is_unaffected_by_identifier_only_or_duplicate_rows(spark, added):
    rows = [(1, "Zoe at qx@x.test"), (2, "at home"), (3, "at work")]
    for corpus in (rows, [*rows, added]):
        sanitised_rows = (
            sanitise(make_documents_df(spark, corpus)).filter("doc_id = 1").collect()
        )
        assert {row.text for row in sanitised_rows} == {"[REDACTED] at [EMAIL]"}


def test_preserves_columns_and_handles_edge_case_rows_without_python_udfs(spark):
    long_text = "a" * 300_000 + " " + "1 " * 100_000 + "x@" + "y." * 50_000 + "z"
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.c"),
        (3, "1.2.3.4!"),
        (3, "1.2.3.4!"),
        (3, "none"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, "call +1.202.55.101 99 now"), (5, long_text)]
    )
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_same_rows(
        sanitised_df.select("doc_id", "text"),
        [
            (1, None),
            (2, ""),
            (None, "[REDACTED] [EMAIL]"),
            (3, "[IP]!"),
            (3, "[IP]!"),
            (3, "none"),
        ]
        + [
            (4, "[REDACTED] [PHONE] [REDACTED]"),
            (5, f"[REDACTED]{long_text[300_000:500_001]}[EMAIL]"),
        ],
    )
    assert "Python" not in get_executed_plan(sanitised_df)
    assert find_spans(make_documents_df(spark, [])).count() == 0
