"""Information-theoretic PII sanitisation (Sánchez and Batet, 2016).

Masking an address is not enough if the surrounding words can re-identify its owner. Each identifier
is therefore a protected *entity* ``c``, and the *disclosure* of a term ``t`` is the fraction of the
entity's information content that it reveals: ``PMI(c, t) / IC(c)``, or
``log(P(c | t) / P(c)) / -log P(c)``. Probabilities are relative frequencies over distinct texts.
In texts containing an entity, a term above the disclosure threshold is replaced with its
generalisation if that is safe, and redacted otherwise.

Uses only DataFrame functions. Texts without identifiers are counted but never modified.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    format_string,
    least,
    left,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from moodwire.llm.corpus import (
    DOC_KEY,
    join_findings,
    text_hash,
    select_texts,
    filter_texts_by_hash,
)
from moodwire.llm.identifiers import PATTERNS, find_identifiers, occurrences
from moodwire.operators.joins import (
    broadcast_if_small,
    materialize_lookup_table,
    apply_bloom_filter,
)
from moodwire.workspace import checkpoint

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
SPAN_KINDS = [*PATTERNS, "term"]
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure threshold and generalisation rules for revealing terms.

    A term is revealing if its disclosure of an entity exceeds ``max_disclosure``. The threshold
    applies to every term in a text, regardless of its distance from the entity or its document
    frequency. A term that never occurs without the entity has a disclosure of 1.

    ``broader`` maps lower-case terms to more general ones, such as a town to its country. A number
    of four or more digits is generalised by masking its second half.
    """

    max_disclosure: float = 0.9
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalise(self, term: Column) -> Column:
        masked = rpad(left(term, (length(term) / 2).cast("int")), length(term), "*")
        masked_number = when((term < ":") & term.rlike("^[0-9]{4,}$"), masked)
        if not self.broader:
            return masked_number
        lookup = map_from_arrays(
            lit(list(self.broader)), lit(list(self.broader.values()))
        )
        return coalesce(try_element_at(lookup, term), masked_number)


def find_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its identifiers and revealing terms.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and ``replacement``.
    Spans are sorted by start, then in :data:`SPAN_KINDS` order. Identifiers of different kinds
    may overlap.

    Null or empty text has no spans. Rows with null or duplicate ids each produce an output row.
    Empty input returns an empty result.
    """
    with_spans = join_findings(
        select_texts(docs, text_hash()).drop("text"),
        _collect_spans_by_text(docs, policy),
    )
    return with_spans.select("doc.doc_id", coalesce("spans", array()).alias("spans"))


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace the spans from :func:`find_spans` in ``text``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's replacement. Null text stays null.
    """
    text_bytes = col("doc.text").cast("binary")
    spans = col("found.spans")

    def slice_text(start: Column, end: Column) -> Column:
        return substring(
            text_bytes, start.cast("int") + 1, (end - start).cast("int")
        ).cast("string")

    def redact_span(span: Column) -> Column:
        prefix = slice_text(span.byte_reached, span.byte_start)
        return when(
            span.byte_start >= span.byte_reached, concat(prefix, span.replacement)
        )

    suffix = slice_text(array_max(spans.byte_end), octet_length("doc.text"))
    redacted = coalesce(
        concat(array_join(transform(spans, redact_span), ""), suffix), "doc.text"
    )
    return join_findings(docs, _collect_spans_by_text(docs, policy)).select(
        *(
            redacted.alias(name) if name == "text" else f"doc.`{name}`"
            for name in docs.columns
        )
    )


def find_revealing_terms(
    docs: DataFrame, identifiers: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each ``term`` above the threshold and its maximum ``disclosure``, per ``text_hash``.

    Entities that occur in exactly the same texts are treated as one. This avoids a join explosion
    on inputs such as a mirrored address book, where every address would pair with every word.
    """
    mentions = identifiers.select(
        "text_hash", xxhash64("entity").alias("id")
    ).distinct()
    signature = struct(bit_xor("text_hash").alias("texts"), count("*").alias("n_texts"))
    signatures = mentions.groupBy("id").agg(signature.alias("entity"))
    text_entities = materialize_lookup_table(
        mentions.join(materialize_lookup_table(signatures), "id").drop("id").distinct()
    )
    candidate_terms = _extract_terms(
        checkpoint(
            filter_texts_by_hash(docs, identifiers).dropDuplicates(["text_hash"])
        ),
        policy,
    )

    text_counts = checkpoint(docs.groupBy(text_hash()).count())
    corpus_terms = _extract_terms(
        _deduplicate_texts(docs, text_counts.filter(col("count") > 1)), policy
    )
    filtered_terms = apply_bloom_filter(
        corpus_terms, ["term"], candidate_terms.select("term")
    )
    doc_freqs = checkpoint(
        filtered_terms.groupBy("term").agg(count("*").alias("n_term"))
    )
    prior = col("entity.n_texts") / max(text_counts.count(), 1)

    def compute_disclosure(n_both: Column) -> Column:
        return try_divide(log(n_both / col("n_term") / prior), -log(prior))

    # Co-occurrences cannot exceed the lower document frequency, so pruning drops no revealing pair.
    upper_bound = compute_disclosure(least("entity.n_texts", "n_term"))
    cooccurrences = checkpoint(
        candidate_terms.join(text_entities, "text_hash")
        .join(doc_freqs, "term")
        .filter(upper_bound > policy.max_disclosure)
    )
    revealing_pairs = (
        cooccurrences.groupBy("entity", "term", "n_term")
        .agg(count("*").alias("n_both"))
        .select("entity", "term", compute_disclosure(col("n_both")).alias("disclosure"))
        .filter(col("disclosure") > policy.max_disclosure)
    )
    return (
        cooccurrences.join(checkpoint(revealing_pairs), ["entity", "term"])
        .groupBy("text_hash", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _deduplicate_texts(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate by text hash, ignoring ids. Only texts listed in ``duplicates`` are grouped."""
    duplicate_hashes = materialize_lookup_table(duplicates.select("text_hash"))
    unique_texts = select_texts(docs, text_hash()).join(
        duplicate_hashes, "text_hash", "left_anti"
    )
    return unique_texts.unionByName(
        filter_texts_by_hash(docs, duplicates).dropDuplicates(["text_hash"])
    )


def _extract_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Explode each text into its distinct terms and their generalisations."""
    text_terms = array_distinct(
        regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)
    ).alias("own")
    generalised = array_compact(
        transform("own", lambda term: lower(policy.generalise(term)))
    )
    with_terms = texts.select("text_hash", text_terms).withColumn(
        "terms", array_union("own", generalised)
    )
    return with_terms.select("text_hash", explode_outer("terms").alias("term"))


def _find_term_spans(
    docs: DataFrame, identifiers: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    revealing_terms = checkpoint(find_revealing_terms(docs, identifiers, policy))
    term_spans = occurrences(
        filter_texts_by_hash(docs, revealing_terms), {"term": TERM_PATTERN}
    )
    safe_generalisation = when(col("disclosure").isNull(), col("broader"))
    return (
        term_spans.withColumn("term", lower("value"))
        .join(revealing_terms, ["text_hash", "term"], "left_semi")
        .withColumn("broader", policy.generalise(col("term")))
        .withColumn("term", lower("broader"))
        .join(revealing_terms, ["text_hash", "term"], "left")
        .withColumn(
            "replacement", coalesce(safe_generalisation, lit(REDACTION_PLACEHOLDER))
        )
    )


def _collect_spans_by_text(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Collect sorted spans for each text that has any, excluding terms inside an identifier."""
    identifiers = checkpoint(find_identifiers(docs))
    identifier_spans = identifiers.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    fields = ["start", "rank", "end", "kind", "replacement", "byte_start", "byte_end"]
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "rank")
    max_prev_end = F.max("byte_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = checkpoint(
        identifier_spans.unionByName(
            _find_term_spans(docs, identifiers, policy), allowMissingColumns=True
        )
        .withColumn("rank", array_position(lit(SPAN_KINDS), col("kind")))
        .select(*DOC_KEY, *fields, coalesce(max_prev_end, lit(0)).alias("byte_reached"))
        .filter((col("kind") != "term") | (col("byte_end") > col("byte_reached")))
    )
    sorted_spans = sort_array(collect_list(struct(*fields, "byte_reached")))
    return broadcast_if_small(
        spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans")), spans.count()
    )
