"""Schemas and parsers for the three tab-separated feeds and their typed tables.

Every raw input reader returns *lines*: a batch or streaming DataFrame with ``file_name`` and
``raw_line``. A :class:`Feed` parses lines into named fields and typed columns without a shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring_index,
    unhex,
)

from moodwire.functions.parsing import (
    read_day,
    read_float,
    read_int,
    read_long,
    read_stamp,
    read_stamp_day,
)
from moodwire.functions.themes import clean_codes
from moodwire.operators.combine import pre_aggregate_batches

LINES_SCHEMA = "file_name string, raw_line string"
TAB = "\t"
# The array column that holds the fields of a split line.
FIELDS_COLUMN = "fields"


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("raw_line") != "")


def extract_line_text(cut_at_comma: bool = False) -> Column:
    """Return the line, optionally truncated at the first comma to match tables loaded as CSV."""
    return substring_index("raw_line", ",", 1) if cut_at_comma else col("raw_line")


class FieldParser(NamedTuple):
    """A source field and the function that parses it into a typed value."""

    field: str
    read: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition: file naming convention, record layout and target table."""

    name: str
    suffix: str
    archive: str
    table: str
    date_column: str
    # Raw field names, in positional order.
    fields: tuple[str, ...]
    # Column names and data types of the typed table.
    columns: Mapping[str, str]
    # Parsers by output column. Other columns use the raw text of the field with the same name.
    readers: Mapping[str, FieldParser]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def file_pattern(self, year: int | None = None) -> str:
        return f"{year or ''}*{self.suffix}"

    def whole(self, lines: DataFrame) -> DataFrame:
        """Filter out truncated lines that have too few fields."""
        n_tabs = octet_length("raw_line") - octet_length(replace("raw_line", lit(TAB)))
        return lines.filter(n_tabs >= len(self.fields) - 1)

    def split(self, line: Column, names: Iterable[str]) -> Column:
        """Split a line into an array of fields, up to the last one required by ``names``.

        Most of an article line's bytes come after the last required field and are never decoded.
        """
        n_fields = max(self._position(name) for name in names) + 1
        return F.split(substring_index(line, TAB, n_fields), TAB)

    def text(self, name: str, fields_column: str = FIELDS_COLUMN) -> Column:
        """Return the raw text for ``name`` from the ``fields_column`` array, or null if missing."""
        return get(fields_column, self._position(name))

    def value(self, name: str, fields_column: str = FIELDS_COLUMN) -> Column:
        """Parse ``name`` from the ``fields_column`` array; return null if missing or malformed."""
        text = self.text(name, fields_column)
        return self.readers[name].read(text) if name in self.readers else text

    def parse(
        self,
        lines: DataFrame,
        *names: str,
        keep: Sequence[str] = (),
        cut_at_comma: bool = False,
    ) -> DataFrame:
        """Parse each non-empty line into a row with the ``keep`` columns followed by ``names``.

        ``names`` defaults to the columns of the typed table.
        """
        names = names or tuple(self.columns)
        fields = self.split(extract_line_text(cut_at_comma), names).alias(FIELDS_COLUMN)
        parsed_df = (
            drop_empty_lines(lines)
            .select(*keep, fields)
            .select(*keep, *(self.value(name).alias(name) for name in names))
        )
        # The generator blocks predicate pushdown. Otherwise, a downstream filter would be pushed
        # below these projections and split the line again for every column it references.
        return parsed_df.select(*keep, inline(array(struct(*names))))

    def parse_distinct(self, lines: DataFrame, *names: str) -> DataFrame:
        """Like :meth:`parse`, but deduplicate identical raw lines.

        Lines are compared by SHA-256 digest, so the shuffle (or streaming state) holds 32 bytes
        instead of a line that can exceed 50 KB.
        """
        hashed_lines = lines.withColumn("digest", unhex(sha2("raw_line", 256)))
        parsed_df = self.parse(hashed_lines, *names, keep=["digest"])
        if parsed_df.isStreaming:
            return (
                pre_aggregate_batches(parsed_df)
                .dropDuplicates(["digest"])
                .drop("digest")
            )
        return parsed_df.distinct().drop("digest")

    def _position(self, name: str) -> int:
        return self.fields.index(
            self.readers[name].field if name in self.readers else name
        )


def _split_field_names(text: str, prefix: str = "") -> tuple[str, ...]:
    return tuple(prefix + name for name in text.split())


def _read_first_float(figures: Column) -> Column:
    return read_float(substring_index(figures, ",", 1))


MENTIONS = Feed(
    name="mentions",
    suffix=".mentions.csv",
    archive="mention_lines",
    table="mentions",
    date_column="mention_time_date",
    fields=_split_field_names(
        """global_event_id event_stamp mention_stamp mention_type mention_source_name
        mention_identifier sentence_id actor1_offset actor2_offset action_offset in_raw_text
        confidence article_length mention_doc_tone translation_note extras"""
    ),
    columns={
        "global_event_id": "bigint",
        "mention_identifier": "string",
        "mention_time_date": "date",
        "mention_source_name": "string",
        "mention_doc_tone": "float",
    },
    readers={
        "global_event_id": FieldParser("global_event_id", read_long),
        "mention_time": FieldParser("mention_stamp", read_stamp),
        "mention_time_date": FieldParser("mention_stamp", read_stamp_day),
        "sentence_id": FieldParser("sentence_id", read_int),
        "mention_doc_tone": FieldParser("mention_doc_tone", read_float),
    },
)

_ACTOR_FIELDS = (
    "code name country group ethnicity religion1 religion2 type1 type2 type3"
)
_LOCATION_FIELDS = "type full_name country region district lat long feature"

EVENTS = Feed(
    name="events",
    suffix=".export.csv",
    archive="event_lines",
    table="news_events",
    date_column="sql_date",
    fields=(
        *_split_field_names("global_event_id sql_date month year fractional_year"),
        *_split_field_names(_ACTOR_FIELDS, "actor1_"),
        *_split_field_names(_ACTOR_FIELDS, "actor2_"),
        *_split_field_names(
            "is_root_event event_code event_base_code event_root_code event_class"
        ),
        *_split_field_names(
            "goldstein_scale num_mentions num_sources num_articles avg_tone"
        ),
        *_split_field_names(_LOCATION_FIELDS, "actor1_geo_"),
        *_split_field_names(_LOCATION_FIELDS, "actor2_geo_"),
        *_split_field_names(_LOCATION_FIELDS, "action_geo_"),
        *_split_field_names("added_stamp article_identifier"),
    ),
    columns={
        "global_event_id": "bigint",
        "sql_date": "date",
        "actor1_name": "string",
        "actor2_name": "string",
        "event_root_code": "string",
        "goldstein_scale": "float",
        "num_mentions": "int",
        "avg_tone": "string",
        "action_geo_full_name": "string",
        "action_geo_lat": "float",
        "action_geo_long": "float",
    },
    readers={
        "global_event_id": FieldParser("global_event_id", read_long),
        "sql_date": FieldParser("sql_date", read_day),
        "goldstein_scale": FieldParser("goldstein_scale", read_float),
        "num_mentions": FieldParser("num_mentions", read_int),
        "action_geo_lat": FieldParser("action_geo_lat", read_float),
        "action_geo_long": FieldParser("action_geo_long", read_float),
    },
)

GKG = Feed(
    name="gkg",
    suffix=".gkg.csv",
    archive="gkg_lines",
    table="gkg",
    date_column="gkg_date",
    fields=_split_field_names(
        """record_id crawl_stamp collection source_common_name document_identifier counts
        counts_with_offsets theme_codes theme_codes_with_offsets locations locations_with_offsets
        persons persons_with_offsets organizations organizations_with_offsets tone_figures dates
        word_scores lead_image related_images social_images social_videos quotations names amounts
        translation_note extras"""
    ),
    columns={
        "document_identifier": "string",
        "gkg_date": "date",
        "source_common_name": "string",
        "themes": "string",
    },
    readers={
        "crawl_time": FieldParser("crawl_stamp", read_stamp),
        "gkg_date": FieldParser("crawl_stamp", read_stamp_day),
        "themes": FieldParser("theme_codes", clean_codes),
        "tone": FieldParser("tone_figures", _read_first_float),
    },
)

FEEDS = (MENTIONS, EVENTS, GKG)


def get_feed(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(f"feed must be one of {', '.join(feed.name for feed in FEEDS)}")
