"""Detect email addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from moodwire.llm.corpus import DOC_KEY, text_hash, select_texts

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# on long runs of letters or digits and prevent stack overflows.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Return the valid matches of :data:`PATTERNS`, each with a normalized ``entity`` key.

    IP address octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn
    check, and phone numbers must have 10 to 15 digits. Substrings of an invalid match are not
    rescanned.
    """
    kind, value = col("kind"), col("value")
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda n: n.try_cast("int") <= 255),
        )
        .when(
            kind == "card", when(length(digits).between(14, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )
    normalized_value = when(kind.isin("card", "phone"), digits).otherwise(lower(value))
    candidate_docs = select_texts(docs, text_hash()).filter(col("text").rlike("[0-9@]"))
    valid_matches = occurrences(candidate_docs, PATTERNS).filter(is_valid)
    return valid_matches.withColumn("entity", concat_ws(":", kind, normalized_value))


def occurrences(docs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Extract the ``value`` of every leftmost, non-overlapping match of each ``kind``.

    Duplicate documents are reported once. ``start`` and ``end`` are code point offsets;
    ``byte_start`` and ``byte_end`` are UTF-8 byte offsets. They are computed as running sums of
    match and gap lengths to avoid rescanning the text for each match.
    """

    def extract_matches_and_gaps(kind: str, pattern: str) -> Column:
        values = regexp_extract_all("text", lit(pattern), 0).alias("values")
        return struct(
            lit(kind).alias("kind"), split("text", pattern).alias("gaps"), values
        )

    gap = get("gaps", col("nth"))
    running_window = Window.partitionBy(*DOC_KEY, "kind").orderBy("nth")
    return (
        docs.select(
            *DOC_KEY,
            inline(
                array(*(extract_matches_and_gaps(*item) for item in patterns.items()))
            ),
        )
        .select(*DOC_KEY, "kind", "gaps", posexplode("values").alias("nth", "value"))
        .select(
            *DOC_KEY,
            "kind",
            "nth",
            "value",
            length(gap).alias("gap"),
            octet_length(gap).alias("byte_gap"),
        )
        .repartition(*DOC_KEY)
        .distinct()
        .select(
            *DOC_KEY,
            "kind",
            "value",
            F.sum(col("gap") + length("value")).over(running_window).alias("end"),
            F.sum(col("byte_gap") + octet_length("value"))
            .over(running_window)
            .alias("byte_end"),
        )
        .withColumn("start", col("end") - length("value"))
        .withColumn("byte_start", col("byte_end") - octet_length("value"))
    )


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(
        regexp_extract_all(reverse(digits), lit("."), 0), apply_luhn_weight
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
