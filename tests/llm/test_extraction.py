"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm.extraction import extract_text, extract_main_text
from moodwire.llm.queries import page_texts
from tests.compare import assert_same_rows, parametrize_reports
from tests.llm.support import get_executed_plan, make_random_text

LONG_PARAGRAPH = " ".join(
    ["The river rose in the night and it was over the old bridge by the morning."] * 3
)
MEDIUM_PARAGRAPH = (
    "It was the first time in a decade that the water had come so far up the hill."
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
HTML_FRAGMENTS = "< > </ <p> </p> <a <![ <!-- & &#x110000; <li> <td> x ' <br>".split()


@parametrize_reports(page_texts, on=["medium"])
def test_extracts_exact_article_text_from_crawled_pages(result, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<.*?>", " ", block) for block in re.split("<p>|<h1>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<p>{LONG_PARAGRAPH}<div>Short.</div><p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Short.{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<h2>Flood</h2><p>{LONG_PARAGRAPH}<p>End.</p><div>Imprint</div>",
            ["Flood", LONG_PARAGRAPH, "End."],
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><div>{MEDIUM_PARAGRAPH}</div>{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}!</div>",
            [LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH}<p>{make_random_text(1, 80)}<p><a href=/>{LONG_PARAGRAPH}</a>",
            [LONG_PARAGRAPH],
        ),
        (f"{NAV_LINKS_HTML}<p>{MEDIUM_PARAGRAPH}", [MEDIUM_PARAGRAPH]),
        (f"{NAV_LINKS_HTML}<p>Short.", []),
    ],
)
def test_classifies_unmarked_blocks_by_text_statistics_and_context(page, blocks):
    assert extract_main_text(page) == "\n".join(blocks)


def test_removes_boilerplate_even_if_it_resembles_content():
    page = f"""<html><title>T</title><body class="has-sidebar"><header><p>{LONG_PARAGRAPH}</header>
        <div id="cookieNotice">{LONG_PARAGRAPH}</div>
        <article><header><h1><a href=/>Fish &amp; chips</a></h1></header>
        <p>One<br>line, <b>bo</b>ld&nbsp; &#233;<span class="ad">Buy</span><script>"</p>"</script>
        <div class="ad-slot"><p>{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}<p>Two<br> <br>Three<!-- no -->
        <form><p>{LONG_PARAGRAPH}</form><section class="comments"><article><p>{LONG_PARAGRAPH}</article></section>
        </article><aside>{LONG_PARAGRAPH}</aside><div>{LONG_PARAGRAPH[:100]}</div><footer>{LONG_PARAGRAPH}"""
    assert extract_main_text(page) == "Fish & chips\nOne line, bold é\nTwo\nThree"


def test_keeps_short_article_paragraph_between_ads():
    page = f"<article><p>{LONG_PARAGRAPH}<div class=ad>x</div><p>Short.<div class=ad>y</div></article>"
    assert extract_main_text(page) == f"{LONG_PARAGRAPH}\nShort."


def test_teaser_in_article_tag_does_not_override_main_content():
    assert (
        extract_main_text(
            f"<div><p>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}<article>Next up</article>"
        )
        == LONG_PARAGRAPH
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tolerates_malformed_html(fragments):
    text = extract_main_text("<main>" + "".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_rows_without_shuffle(spark):
    nested_html = "<div>" * 30_000 + f"<p>{LONG_PARAGRAPH}" * 3000
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "u", LONG_PARAGRAPH),
        (2, "u", LONG_PARAGRAPH),
        (3, "u", nested_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted_df = extract_text(pages_df.selectExpr("*", "1 AS text", "2 AS n_chars"))
    expected_texts = [
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n".join([LONG_PARAGRAPH] * 3000),
    ]
    assert_same_rows(
        extracted_df, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_text(pages_df.limit(0)).count() == 0
