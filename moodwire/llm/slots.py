"""Convert text to a template by replacing numbers, names and units with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
    zip_with,
)

from moodwire.llm.stop_words import STOP_WORDS

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|\p{N}++"
NUMBER, NAME = "<number>", "<name>"

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion""".split()
)
# Units grouped by the quantity they measure. Regular plurals are generated below.
UNITS = {
    "<length>": "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre "
    "kilometre inch inches foot feet ft yard mile",
    "<mass>": "mg g kg milligram gram kilogram ton tonne ounce oz pound lb",
    "<volume>": "ml milliliter liter millilitre litre cup pint quart gallon",
    "<time>": "sec min hr second minute hour day week month year",
    "<money>": "cent dollar euro yen rupee usd eur gbp",
    "<speed>": "mph kph kmh knot",
}
_UNIT_SPELLINGS = {
    kind: names.split() + [f"{name}s" for name in names.split() if len(name) > 1]
    for kind, names in UNITS.items()
}


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with parallel arrays of normalised (``plain``) and ``typed`` tokens.

    Case, punctuation and whitespace are discarded. Any capitalised word other than a stop word is
    treated as a name regardless of position, so a passage has the same template in every context.
    """
    tokens = regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    casefolded = transform(
        "tokens", lambda word: replace(lower(word), lit("ß"), lit("ss"))
    )
    return (
        df.withColumn("tokens", tokens)
        .withColumn("plain", casefolded)
        .withColumn("typed", zip_with("tokens", "plain", _to_placeholder))
        .drop("text", "tokens")
    )


def is_slot(typed: Column) -> Column:
    return typed.startswith("<")


def slot_value(plain: Column, typed: Column) -> Column:
    """Return a slot's value, normalising plural units to the singular."""
    singular = regexp_replace(
        replace(plain, lit("feet"), lit("foot")), "(?<=ch)es$|s$", ""
    )
    return when(typed.isin(NUMBER, NAME), plain).otherwise(singular)


def _to_placeholder(token: Column, plain: Column) -> Column:
    unit = coalesce(
        *(when(plain.isin(names), kind) for kind, names in _UNIT_SPELLINGS.items())
    )
    is_name = (
        (token != plain)
        & ~plain.isin(sorted(STOP_WORDS))
        & token.rlike(r"^\p{Lu}\p{Ll}")
    )
    return (
        when((token < ":") | plain.isin(NUMBER_WORDS), NUMBER)
        .when(plain.isin(sum(_UNIT_SPELLINGS.values(), [])), unit)
        .when(is_name, NAME)
        .otherwise(plain)
    )
