"""Helpers for cleaning theme codes and parsing semicolon-delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
)

SEPARATOR = ";"

# Taxonomy prefixes removed from theme codes during cleaning, applied in this order.
TAXONOMY_PREFIXES = ("TAX_", "WB_")


def clean_codes(codes: Column) -> Column:
    """Turn taxonomy codes into words: ``WB_614_FOOD_PRICES;`` becomes ``  FOOD PRICES;``.

    Prefixes go wherever they occur, even inside a word. Every run of digits and every underscore
    becomes one space. Nothing is trimmed, so new rows look like the ones stored earlier.
    """
    for prefix in TAXONOMY_PREFIXES:
        codes = replace(codes, lit(prefix))
    return regexp_replace(codes, "[0-9]+|_", " ")


def split_entries(text: Column | str) -> Column:
    """Split a delimited list into its raw entries, including empty ones."""
    return split(text, SEPARATOR)


def distinct_items(text: Column | str) -> Column:
    """Return the distinct non-blank entries of a delimited list, with spaces trimmed."""
    trimmed = transform(split_entries(text), lambda entry: trim(entry))
    return array_remove(array_distinct(trimmed), "")
