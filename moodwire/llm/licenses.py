"""Detect licenses by diagonal voting, using only built-in DataFrame functions.

Each word n-gram shared by a text and a template votes for a *diagonal*: its position in the text
minus its position in the template. A verbatim copy puts all votes on one diagonal, and each
inserted or deleted word shifts subsequent votes to an adjacent one. Texts are scanned once and
only the votes are shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from moodwire.llm.corpus import DOC_KEY, text_hash, select_texts
from moodwire.llm.grams import explode_positions, window_hash, window_words
from moodwire.llm.license_templates import TEMPLATES, Template
from moodwire.operators.joins import broadcast_if_small
from moodwire.workspace import checkpoint

# All ASCII characters except digits and lowercase letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each row.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``template`` (its
    index in ``templates``), ``label`` and ``score``. The score is the number of words aligned in
    order, divided by the template length or the span length, whichever is greater. Diagonals up to
    ``max_drift`` words apart are merged into one match. Exact templates require a score of 1 on a
    single diagonal, so each occurrence is reported separately.

    Null or empty texts have no words and no matches. Each input row produces one output row, even
    if its id is null or duplicated. Empty input produces an empty result.
    """
    template_index = checkpoint(
        _build_template_ngrams(docs.sparkSession, templates, gram_words)
    )
    index_size, widths = template_index.agg(
        count("*"), collect_set("template.width")
    ).first()
    text_ngrams = _build_text_ngrams(docs, sorted(widths) or [gram_words])
    words_match = F.slice("seen", 1, col("template.width")) == col("wanted")
    votes = (
        text_ngrams.join(broadcast_if_small(template_index, index_size), "gram", "left")
        .filter(col("template").isNotNull() | col("opens_row"))
        .select(
            *DOC_KEY,
            "n_words",
            "opens_row",
            "template",
            (col("position") - col("place")).alias("diagonal"),
            when(words_match, col("place")).alias("place"),
        )
        .repartition(*DOC_KEY)
    )
    spans = _merge_diagonal_bands(votes, max_drift).withColumn("aligned", _align_hits())
    matches_by_doc = spans.groupBy(*DOC_KEY, "n_words").agg(
        F.sum("n_rows").cast("int").alias("n_rows"),
        sort_array(collect_list(_verify_match(min_score))).alias("matches"),
    )
    repeated_doc_id = explode(array_repeat("doc_id", "n_rows")).alias("doc_id")
    return matches_by_doc.select(repeated_doc_id, "n_words", "matches")


def _words(text_col: str) -> Column:
    lowercased = translate(text_col, ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, SEPARATOR_PATTERN), "").alias("words")


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], width: int
) -> DataFrame:
    """Return every template n-gram with its word offset (``place``).

    A template shorter than ``width`` produces a single n-gram.
    """
    template_structs = [
        struct(*map(lit, (i, *template))) for i, template in enumerate(templates)
    ]
    schema = "array<struct<number:int, label:string, text:string, exact:boolean>>"
    template_df = spark.range(1, numPartitions=1).select(
        inline(array(*template_structs).cast(schema))
    )
    length = size("words")
    effective_width = least(length, lit(width))
    size_cols = length.alias("length"), effective_width.alias("width")
    hashes = array(*(window_hash("words", n) for n in range(1, width + 1)))
    return (
        explode_positions(template_df.select("*", _words("text")), "words")
        .filter(col("position") + effective_width <= length)
        .select(
            get(hashes, effective_width - 1).alias("gram"),
            struct("number", "label", "exact", *size_cols).alias("template"),
            col("position").alias("place"),
            F.slice("words", col("position") + 1, effective_width).alias("wanted"),
        )
    )


def _build_text_ngrams(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the rolling n-gram hashes of each text for all ``widths``.

    Each row's first n-gram is flagged with ``opens_row`` so that rows without votes are preserved.
    """
    tokenized = select_texts(docs, text_hash()).select(*DOC_KEY, _words("text"))
    ngrams = explode_positions(tokenized, "words").select(
        "*",
        posexplode(array(*(window_hash("words", n) for n in widths))).alias(
            "nth", "gram"
        ),
    )
    return ngrams.select(
        *DOC_KEY,
        "position",
        "gram",
        size("words").cast("long").alias("n_words"),
        (coalesce("position", lit(0)) + col("nth") == 0).alias("opens_row"),
        array(*window_words("words", max(widths))).alias("seen"),
    )


def _merge_diagonal_bands(votes: DataFrame, max_drift: int) -> DataFrame:
    """Group votes by diagonal and merge nearby diagonals into bands of sorted ``hits``."""
    group_keys = [*DOC_KEY, "n_words", "template"]
    hit = struct((col("diagonal") + col("place")).alias("position"), "place")
    diagonals = votes.groupBy(*group_keys, "diagonal").agg(
        count_if("opens_row").alias("n_rows"),
        collect_set(when(col("place").isNotNull(), hit)).alias("hits"),
    )
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn("opens_band", col("template.exact") | (gap > max_drift))
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sort_array(flatten(collect_list("hits"))).alias("hits"),
        )
    )


def _align_hits() -> Column:
    """Greedily chain hits that advance in both text and template, and count the aligned words."""
    width = col("template.width")

    def build_state(text_pos: Column, template_pos: Column, n_words: Column) -> Column:
        return struct(
            text_pos.alias("position"),
            template_pos.alias("place"),
            n_words.alias("n_words"),
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        n_new_words = least(hit.position - acc.position, hit.place - acc.place, width)
        next_state = build_state(hit.position, hit.place, acc.n_words + n_new_words)
        return when(n_new_words > 0, next_state).otherwise(acc)

    return aggregate("hits", build_state(-width, -width, lit(0)), extend_alignment)


def _verify_match(min_score: float) -> Column:
    """Return a band's match struct, or null if its alignment score is below the threshold."""
    template = col("template")
    aligned = col("aligned")
    start = get("hits", 0).position
    end = aligned.position + template.width
    score = aligned.n_words / greatest(template.length, end - start)
    match = struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        template.number.alias("template"),
        template.label.alias("label"),
        score.alias("score"),
    )
    return when(score >= when(template.exact, 1.0).otherwise(min_score), match)
