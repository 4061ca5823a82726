"""Strict parsers for feed values. Malformed input returns null instead of raising an error.

Spark casts accept values that are invalid in the feeds (``NaN``, ``1f``, ``0x1p3``), so each parser
validates the format first. Results do not depend on the session time zone or ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    substring,
    try_to_date,
    try_to_timestamp,
    when,
)

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
FLOAT_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
DATE_PATTERN = r"(?!0000)[0-9]{8}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def read_long(text: Column) -> Column:
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def read_int(text: Column) -> Column:
    return _null_unless_matches(text, INTEGER_PATTERN).try_cast("int")


def read_float(text: Column) -> Column:
    """Parse a finite 32-bit float, returning null on overflow."""
    value = _null_unless_matches(text, FLOAT_PATTERN).cast("float")
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def read_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date."""
    return try_to_date(_null_unless_matches(text, DATE_PATTERN), "yyyyMMdd")


def read_stamp_day(text: Column) -> Column:
    """Parse the date from a ``yyyyMMddHHmmss`` timestamp. The time part must also be valid."""
    return try_to_date(
        _null_unless_matches(text, TIMESTAMP_PATTERN).substr(1, 8), "yyyyMMdd"
    )


def read_stamp(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` timestamp as UTC."""
    utc_text = concat(_null_unless_matches(text, TIMESTAMP_PATTERN), lit("Z"))
    return try_to_timestamp(utc_text, lit("yyyyMMddHHmmssX"))


def parse_delivery_time(file_name: str = "file_name") -> Column:
    """Parse a feed file's delivery time from the timestamp prefix of its name."""
    return read_stamp(substring(file_name, 1, 14))
