"""Tests for license scanning: exact names, edited notices and edge-case rows."""

from moodwire.llm.license_templates import NOTICES, Template
from moodwire.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.support import make_documents_df, get_executed_plan, make_random_text

BSD_NOTICE = next(notice.text for notice in NOTICES if notice.label == "bsd")


def scan_texts(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(m.label, m.start, m.end, round(m.score, 2)) for m in row.matches]
        for row in rows
    ]


def test_license_names_match_exactly_at_every_occurrence(spark):
    texts = [
        "Under the MIT-license.",
        "CC BY cc by-nc",
        "gnu general purpose public license",
        "permit licenses, the mit\xa0license and MİT license",
        "apache",
    ]
    assert scan_texts(spark, texts) == [
        [("mit", 2, 4, 1.0)],
        [("cc-by", 0, 2, 1.0), ("cc-by", 2, 4, 1.0), ("cc-by-nc", 2, 5, 1.0)],
        [],
        [],
        [],
    ]


def test_merges_nearby_alignment_diagonals_but_not_distant_ones(spark):
    words = BSD_NOTICE.split()
    texts = [
        f"two words {BSD_NOTICE}",
        " ".join([*words[:7], "inserted", "here", *words[7:15], *words[16:]]),
        f"{BSD_NOTICE} {BSD_NOTICE}",
        " ".join([*words[:11], make_random_text(1, 30), *words[11:]]),
        " ".join(words[11:] + words[:11]),
    ]
    assert len(words) == 21
    assert scan_texts(spark, texts) == [
        [("bsd", 2, 23, 1.0)],
        [("bsd", 0, 22, round(20 / 22, 2))],
        [("bsd", 0, 21, 1.0), ("bsd", 21, 42, 1.0)],
        [],
        [],
    ]


def test_custom_templates_may_be_empty_or_shorter_than_ngram_size(spark):
    templates = [
        Template("one", "WTFPL", True),
        Template("la", "la la", True),
        Template("no", ""),
    ]
    assert scan_texts(spark, ["la la la wtfpl"], templates=templates, gram_words=4) == [
        [("la", 0, 2, 1.0), ("la", 1, 3, 1.0), ("one", 3, 4, 1.0)]
    ]


def test_handles_edge_case_rows_without_python_udfs(spark, as_if_large):
    long_text = "word " * 100_000 + "cc by " * 500
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by"),
        (3, "cc by"),
        (3, "cc by"),
        (3, "no"),
        (4, long_text),
    ]
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(matches)"),
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 1),
            (3, 2, 1),
            (3, 2, 1),
            (3, 1, 0),
            (4, 101_000, 500),
        ],
    )
    assert "Python" not in get_executed_plan(scanned_df)
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
