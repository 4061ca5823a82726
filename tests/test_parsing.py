"""Tests for parsing numbers, dates and theme codes."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from moodwire.functions import parsing
from moodwire.functions.themes import clean_codes, distinct_items
from moodwire.sources.feeds import FEEDS
from tests.compare import to_rows
from tests.samples import make_df

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "1 2",
    "\t1",
    "1\u2028",
    "\u00a01",
    "٣",
    "--1",
    "1,5",
]
INVALID_TIMESTAMPS = [
    *[
        "20181301000000",
        "20180230120000",
        "20181226240000",
        "20181226106000",
        "20181226101560",
    ],
    *["2018122610150", "201812261015000", " 20181226101500", "00000101000000"],
]

CASES = {
    parsing.read_long: {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12.0": None,
        "1e3": None,
    },
    parsing.read_int: {"2147483647": 2**31 - 1, "2147483648": None},
    parsing.read_float: {
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "25E-1": 2.5,
        "1e-60": 0.0,
        **dict.fromkeys(["1e39", "-1e39", "NaN", "Infinity", "inf"]),
        **dict.fromkeys(["1f", "1d", "0x1p3", ".", "1e"]),
    },
    parsing.read_day: {
        "20160229": date(2016, 2, 29),
        "15821010": date(1582, 10, 10),
        **dict.fromkeys(["20180229", "20181200", "2018121", "00001231", "2018-1-1"]),
    },
    parsing.read_stamp_day: {
        "20181231235959": date(2018, 12, 31),
        **dict.fromkeys(INVALID_TIMESTAMPS),
    },
    parsing.read_stamp: {
        "20181231235959": datetime(2018, 12, 31, 23, 59, 59),
        "20180311023000": datetime(2018, 3, 11, 2, 30),
        **dict.fromkeys(INVALID_TIMESTAMPS),
    },
}


def apply(spark, column_fn, texts) -> dict:
    df = make_df(spark, zip(texts), "text string")
    return dict(to_rows(df.select("text", column_fn(col("text")))))


@pytest.mark.parametrize("reader", CASES)
@pytest.mark.parametrize(
    ("zone", "ansi"), [("UTC", "true"), ("America/Los_Angeles", "false")]
)
def test_parsers_accept_only_valid_feed_syntax(spark, settings, reader, zone, ansi):
    settings("spark.sql.session.timeZone", zone)
    settings("spark.sql.ansi.enabled", ansi)
    expected = {**dict.fromkeys(UNPARSEABLE_VALUES), **CASES[reader]}
    assert apply(spark, reader, expected) == expected


def test_clean_codes_removes_prefixes_in_order_without_trimming(spark):
    expected = {
        "WB_614_FOOD_PRICES;": "  FOOD PRICES;",
        "ALERT_K07_SAFETY": "ALERT K  SAFETY",
        "SURTAX_A;TAWB_X_Y;TAX_12;": "SURA;TAX Y; ;",
        "WTAX_B_A;TATAX_X_A": "A;TAX A",
        "tax_a_٣": "tax a ٣",
        "": "",
        None: None,
    }
    assert apply(spark, clean_codes, expected) == expected


def test_distinct_items_trims_only_ascii_spaces(spark):
    text = " A;A ;; ;a;\u00a0A;B  C;"
    assert apply(spark, distinct_items, [text]) == {text: ["A", "a", "\u00a0A", "B  C"]}


def test_feed_schemas_have_expected_distinct_field_counts():
    assert [len(set(feed.fields)) for feed in FEEDS] == [16, 61, 27]
