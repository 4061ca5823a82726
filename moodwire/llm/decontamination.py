"""Detect benchmark contamination, including variants with different numbers, names and units.

Items and documents are converted to templates, and their sliding windows are joined by hash, both
verbatim and with placeholders. A question with new values still matches its template's windows.
Unrelated formulaic text can match too, so slots are validated: a true variant substitutes a value
consistently wherever the question repeats it. It must also retain some of the question's *fixed*
(non-slot) words, which rules out plain tables of numbers.

Only DataFrame functions are used. Texts are scanned once, and only windows that pass a Bloom filter
of the benchmark's windows are shuffled, so the benchmark need not be small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from moodwire.llm.corpus import (
    DOC_KEY,
    join_findings,
    text_hash,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from moodwire.llm.grams import explode_positions, window_hash, window_words
from moodwire.llm.slots import NAME, NUMBER, is_slot, slot_value, with_template
from moodwire.operators.joins import broadcast_if_small, apply_bloom_filter
from moodwire.workspace import checkpoint

TOKEN_FORMS = ("plain", "typed")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item. All lengths are in tokens.

    Matching windows must cover at least ``enough_tokens`` tokens or an ``enough_share`` fraction of
    the item. Items shorter than ``window`` must match in full. Items shorter than
    ``min_item_tokens`` are treated as common phrases and never match.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.5
    min_item_tokens: int = 5
    # Numbers in a question can be equal by chance, so allow this many inconsistent substitutions.
    max_number_conflicts: int = 1
    # A variant must match this many fixed words, or all of them if the item has fewer.
    # An item with no fixed words has no identifying wording, so it only matches verbatim.
    min_fixed_words: int = 3


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and leaked ``item_id``, with the item's token ``coverage``.

    ``reparameterised`` is true if any slot value differs from the item's. Items without text never
    match, duplicate items count once, and null item ids are preserved.
    """
    items = checkpoint(_prepare_benchmark_items(benchmark, config))
    n_tokens, widths = items.agg(F.sum("item.length"), collect_set("width")).first()
    item_windows = _build_item_windows(items, widths)
    item_tokens = items.select(
        "item", posexplode(arrays_zip(*TOKEN_FORMS)).alias("place", "wanted")
    )

    doc_windows = _build_text_windows(docs, sorted(widths) or [config.window])
    candidates = apply_bloom_filter(
        doc_windows, ["window"], item_windows.select("window")
    )
    matches = candidates.join(
        broadcast_if_small(item_windows, len(TOKEN_FORMS) * (n_tokens or 0)), "window"
    )
    doc_tokens = posexplode(F.slice(arrays_zip(*TOKEN_FORMS), 1, "width")).alias(
        "ahead", "seen"
    )
    aligned = (
        matches.select("*", doc_tokens)
        .withColumn("diagonal", col("position") - col("place"))
        .withColumn("place", col("place") + col("ahead"))
        .groupBy(*DOC_KEY, "item", "diagonal", "place", "seen")
        .agg(F.max("verbatim").alias("verbatim"))
        .join(broadcast_if_small(item_tokens, n_tokens or 0), ["item", "place"])
    )
    n_covered = size(array_distinct(flatten(collect_set("places"))))
    coverage = col("n_covered") / col("item.length")
    return (
        _match_passages(aligned, config)
        .groupBy(*DOC_KEY, "item")
        .agg(
            n_covered.alias("n_covered"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .filter(
            (col("n_covered") >= config.enough_tokens)
            | (coverage >= config.enough_share)
        )
        .select(*DOC_KEY, "item.item_id", coverage.alias("coverage"), "reparameterised")
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched ``item_ids`` and maximum ``coverage``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows with null or
    duplicate ids each produce an output row. Empty input returns an empty DataFrame.
    """
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy(*DOC_KEY)
    leaks = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in ("coverage", "reparameterised")),
    )
    return join_findings(select_texts(docs, text_hash()).drop("text"), leaks).select(
        "doc.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_documents` would flag, leaving the rest unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    items = benchmark.select(
        "item_id", text_or_empty().alias("text"), text_hash()
    ).distinct()
    length = size("plain")
    n_fixed = (length - size(F.filter("typed", is_slot))).alias("n_fixed")
    return (
        with_template(items)
        .filter(length >= config.min_item_tokens)
        .select(
            struct("item_id", "text_hash", length.alias("length"), n_fixed).alias(
                "item"
            ),
            least(length, lit(config.window)).alias("width"),
            *TOKEN_FORMS,
        )
    )


def _build_item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Hash each item window verbatim, and also with placeholders if it contains slots."""

    def hash_window(form: str) -> Column:
        by_width = (when(col("width") == n, window_hash(form, n)) for n in widths)
        return coalesce(*by_width, lit(0).cast("long"))

    has_slots = exists(F.slice("typed", col("position") + 1, "width"), is_slot)
    return (
        explode_positions(items, "plain")
        .filter(col("position") + col("width") <= col("item.length"))
        .withColumn("verbatim", explode(lit([True, False])))
        .filter(col("verbatim") | has_slots)
        .select(
            when(col("verbatim"), hash_window("plain"))
            .otherwise(hash_window("typed"))
            .alias("window"),
            col("position").alias("place"),
            "item",
            "width",
            "verbatim",
        )
    )


def _build_text_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    hashes = array(
        *(window_hash(form, width) for form in TOKEN_FORMS for width in widths)
    )
    return (
        explode_positions(with_template(select_texts(docs, text_hash())), "plain")
        .withColumn("window", explode(hashes))
        .select(
            *DOC_KEY,
            "position",
            "window",
            *(
                array(*window_words(form, max(widths))).alias(form)
                for form in TOKEN_FORMS
            ),
        )
    )


def _match_passages(aligned: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the item token positions (``places``) covered by each passage.

    Only verbatim matches count unless the passage is a variant, which requires enough fixed words
    and consistent slot substitutions. Substitutions conflict when one value maps to two different
    values, or when two names map to the same name.
    """
    expected = col("wanted")
    actual = col("seen")
    slots = col("slots")
    substitution = struct(
        expected.typed.alias("kind"),
        slot_value(expected.plain, expected.typed).alias("old"),
        slot_value(actual.plain, expected.typed).alias("new"),
    )
    passages = (
        aligned.filter(
            (actual.plain == expected.plain) | (actual.typed == expected.typed)
        )
        .groupBy(*DOC_KEY, "item", "diagonal")
        .agg(
            collect_set("place").alias("places"),
            collect_set(when(col("verbatim"), col("place"))).alias("verbatim_places"),
            collect_set(when(~is_slot(expected.typed), col("place"))).alias(
                "fixed_places"
            ),
            collect_set(when(is_slot(expected.typed), substitution)).alias("slots"),
        )
    )

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    number_conflicts = count_duplicates(
        F.filter(slots, lambda slot: slot.kind == NUMBER).old
    )
    is_consistent = (
        (number_conflicts <= config.max_number_conflicts)
        & (count_duplicates(F.filter(slots, lambda slot: slot.kind != NUMBER).old) == 0)
        & (count_duplicates(F.filter(slots, lambda slot: slot.kind == NAME).new) == 0)
    )
    n_required = greatest(least("item.n_fixed", lit(config.min_fixed_words)), lit(1))
    is_variant = is_consistent & (size("fixed_places") >= n_required)
    return passages.select(
        *DOC_KEY,
        "item",
        when(is_variant, col("places"))
        .otherwise(col("verbatim_places"))
        .alias("places"),
        (is_variant & exists(slots, lambda slot: slot.old != slot.new)).alias(
            "reparameterised"
        ),
    )
