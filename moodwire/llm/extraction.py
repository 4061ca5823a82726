"""Extract the main text of web pages with two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop-word density and link density.
This resolves long prose and link lists, but leaves headlines and one-line paragraphs ambiguous. The
second pass labels those using the nearest good or bad block on each side.

Explicit markup takes precedence. Blocks in boilerplate regions are always labelled bad, and if a
page marks up its article, the second pass is restricted to that article.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.llm.corpus import text_or_empty
from moodwire.llm.html_blocks import ARTICLE, FURNITURE, HEADINGS, Block, split_blocks
from moodwire.llm.stop_words import STOP_WORDS
from moodwire.llm.words import slice_batches

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. The stop-word densities assume a list of function words only.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    # A marked-up article with less than this fraction of the page's prose is treated as a teaser.
    min_article_share: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> str:
        if block.zone == FURNITURE:
            return BAD
        if block.link_density > self.max_link_density and block.tag != "h1":
            return BAD
        if len(block.text) < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        return (
            LIKELY
            if stop_density >= self.low_stop_density or block.zone == ARTICLE
            else BAD
        )


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Blocks are joined with newlines. Null or empty pages and pages with no article yield empty text.
    Malformed HTML is parsed on a best-effort basis. Null ids and URLs pass through, duplicate rows
    are preserved, and empty input returns an empty DataFrame.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = [
                extract_main_text(html, rules) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    return html_df.mapInArrow(extract, "page_id long, url string, text string")


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    classified = [(block, rules.classify(block)) for block in split_blocks(html)]
    article_blocks = [
        (block, label) for block, label in classified if block.zone == ARTICLE
    ]
    article_chars = sum(
        len(block.text) for block, label in article_blocks if label != BAD
    )
    other_chars = sum(
        len(b.text) for b, label in classified if label == GOOD and b.zone != ARTICLE
    )
    if article_chars and article_chars >= rules.min_article_share * (
        article_chars + other_chars
    ):
        return "\n".join(_select_content_blocks(article_blocks, in_article=True))
    if not other_chars:
        classified = [
            (block, GOOD if label == LIKELY else label) for block, label in classified
        ]
    return "\n".join(_select_content_blocks(classified, in_article=False))


def _select_content_blocks(
    classified: Sequence[tuple[Block, str]], in_article: bool
) -> Iterator[str]:
    """Yield the text of good blocks and of ambiguous blocks accepted based on their neighbours.

    A short block between a good and a bad neighbour is kept only if it is the good block's heading,
    is its sibling with the same tag, or is inside the marked-up article.
    """

    def forward_fill(
        blocks: Sequence[tuple[Block, str]],
    ) -> list[tuple[Block | None, str]]:
        filled = [(None, GOOD if in_article else BAD)]
        for block, label in blocks:
            filled.append((block, label) if label in (GOOD, BAD) else filled[-1])
        return filled[1:]

    neighbours = zip(forward_fill(classified), reversed(forward_fill(classified[::-1])))
    for (block, label), (before, after) in zip(classified, neighbours):
        good_blocks = [
            other for other, other_label in (before, after) if other_label == GOOD
        ]
        if len(good_blocks) == 1 and label == SHORT and not in_article:
            is_content_heading = block.tag in HEADINGS and after[1] == GOOD
            if is_content_heading or (block.tag, block.parent) == (
                good_blocks[0].tag,
                good_blocks[0].parent,
            ):
                yield block.text
        elif good_blocks:
            yield block.text
