"""Test data builders. All names, addresses and malformed lines here are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.feeds import FEEDS, LINES_SCHEMA
from moodwire.sources.tables import RETURNS_SCHEMA, RETURNS_TABLE

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
}


def _make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    columns = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame that tasks can read without a Python worker."""
    return spark.createDataFrame(_make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    schemas = {RETURNS_TABLE: RETURNS_SCHEMA}
    for feed in FEEDS:
        schemas |= {feed.table: feed.schema, feed.archive: LINES_SCHEMA}
    for name, schema in schemas.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(base_dir)


def _make_line(n_fields: int, values: Mapping[int, object]) -> str:
    return "\t".join(str(values.get(index) or "") for index in range(n_fields))


def make_mention_line(
    event_id, timestamp, source="a.example", article="u1", tone="1", sentence="1"
) -> str:
    return _make_line(
        16, {0: event_id, 2: timestamp, 4: source, 5: article, 6: sentence, 13: tone}
    )


def make_gkg_line(
    article,
    timestamp,
    theme_codes,
    source="a.example",
    counts="",
    places="",
    names="",
    tone="",
):
    values = {
        1: timestamp,
        3: source,
        4: article,
        5: counts,
        7: theme_codes,
        9: places,
        13: names,
        15: tone,
    }
    return _make_line(27, values)


def make_entity_line(
    record_id, article, themes="", places="", persons="", organizations=""
) -> str:
    return _make_line(
        27,
        {
            0: record_id,
            4: article,
            8: themes,
            10: places,
            12: persons,
            14: organizations,
        },
    )


def make_event_line(*columns: object, actor_place: str = "") -> str:
    """Build a raw event line from values given in the typed table's column order."""
    positions = (0, 1, 6, 16, 28, 30, 31, 34, 52, 56, 57)
    return _make_line(61, {**dict(zip(positions, columns)), 36: actor_place})


def make_event_row(
    event_id, mentions=1, day=date(2018, 3, 1), lat=0.0, long=0.0, actor="A"
) -> tuple:
    return (event_id, day, actor, "B", "04", 1.0, mentions, "0.5", "Town", lat, long)


def march_date(day: int) -> date:
    """Return the date for a day number, where day 1 is Thursday, 1 March 2018."""
    return date(2018, 3, 1) + timedelta(day - 1)


def make_mention_row(event_id=1, article="u", day=1, source="a", tone=0.0) -> tuple:
    return (event_id, article, day and march_date(day), source, tone)


def make_crawl_row(themes, article="u", day=1) -> tuple:
    return (article, day and march_date(day), "a", themes)


# U+FF21 sorts before U+1F600 by its UTF-8 bytes, but after it in UTF-16.
EDGE_CASE_NAMES = [
    "Ａ",
    "\U0001f600",
    "a",
    "A",
    "a ",
    "a ",
    'q"x,y',
    "é" * 45,
    "w" * 46,
]
SOURCES = [None, "", "hot.example", *EDGE_CASE_NAMES]
THEMES = [
    "",
    " ",
    "  PRICES",
    "PRICES",
    "TWO  GAPS",
    "WAR",
    "FLOOD",
    "TRADE",
    *EDGE_CASE_NAMES,
]
CODES = [
    "",
    " ",
    "TAX_12",
    "WB_614_PRICES",
    "PRICES",
    "SURTAX_A",
    "TAWB_X_Y",
    "K07_٣",
    "WAR",
]
TONES = [None, 0.0, -0.0, 0.5, -0.5, 1.5, -2.5, -4.0, -6.25, -9.0, 3.0, 12.0]
FLOAT_STRINGS = [
    "",
    "n/a",
    "-2,75",
    "1e39",
    "NaN",
    "1f",
    "0x1p3",
    " -2.5 ",
    "+.5",
    "3.",
    "1E1",
    "-4",
]
INTEGER_STRINGS = ["", "1.0", '"7', "9" * 20, " +3 ", "2147483648", "٣", "-1"]
INVALID_TIMESTAMPS = [
    "",
    "20181301000000",
    "20180230120000",
    "20181226240000",
    "20181226101560",
    "2018122",
]
COORDINATES = [
    *[
        (10.2, 179.8),
        (10.3, -179.9),
        (11.1, 180.0),
        (10.0, -180.0),
        (89.9, 5.0),
        (89.8, -170.0),
    ],
    *[
        (90.0, 0.0),
        (0.0, 0.0),
        (-0.25, -0.25),
        (0.5, 0.6),
        (91.0, 0.0),
        (0.0, 181.0),
        (None, 1.0),
    ],
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, malformed text and a hot key (1/3 of rows)."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, replacements, keep_prob=0.8):
        return value if rng.random() < keep_prob else choice(replacements)

    def random_event_id():
        return maybe_replace(
            maybe_replace(rng.randrange(1, 60), [None, 2**40, -1], 0.9), [7], 0.67
        )

    def random_article():
        return maybe_replace(
            maybe_replace(f"u{'x' * rng.randrange(70)}", [None, "", "u,1"], 0.9),
            ["live"],
            0.67,
        )

    def random_source():
        return maybe_replace(choice(SOURCES), ["hot.example"], 0.7)

    def random_date(n_days=50):
        return maybe_replace(
            date(2018, 9, 5) + timedelta(rng.randrange(n_days)), [None], 0.95
        )

    def random_list_field(items):
        return ";".join(rng.choices(items, k=rng.randrange(7))) + choice(["", ";", ";"])

    def random_timestamp(step_minutes=15):
        timestamp = datetime(2018, 12, 31, 8) + timedelta(
            minutes=step_minutes * rng.randrange(80)
        )
        timestamp += timedelta(seconds=choice([0, 0, 0, 1]))
        return maybe_replace(f"{timestamp:%Y%m%d%H%M%S}", INVALID_TIMESTAMPS, 0.9)

    def make_archive_rows(suffix, line_factory, n_lines):
        file_names = [random_timestamp() + suffix for _ in range(25)] + [
            "20181231080000.other.csv"
        ]
        file_names = [name for name in file_names if not name.startswith(".")]
        lines = [line_factory() for _ in range(n_lines)]
        lines = [
            maybe_replace(x, ["", x[: len(x) // 3], x + "\tmore", "," + x, "\t"], 0.9)
            for x in lines
        ]
        return [(choice(file_names), line) for line in add_duplicates(lines)]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6)

    def random_event_row():
        actors = [choice([None, "", "POLICE", "BANK", "bank"]) for _ in range(2)]
        code = choice([None, "", "4", "04", "--"])
        score = choice([None, -10.0, 1.5])
        metrics = choice([None, 1, 1, 5, 9]), choice([None, *FLOAT_STRINGS])
        location = choice([None, "", "Town, Land"])
        return (
            random_event_id(),
            random_date(9),
            *actors,
            code,
            score,
            *metrics,
            location,
            *choice(COORDINATES),
        )

    def random_event_line():
        columns = ["" if value is None else str(value) for value in random_event_row()]
        columns[0] = maybe_replace(
            maybe_replace(columns[0], ["70", "71"]), INTEGER_STRINGS
        )
        columns[1] = random_timestamp()[:8]
        columns[5], columns[6] = maybe_replace(
            columns[5], FLOAT_STRINGS
        ), maybe_replace(columns[6], INTEGER_STRINGS)
        return make_event_line(*columns, actor_place=choice(["", "Town, Land"]))

    def random_gkg_line():
        locations = random_list_field(
            ["1#A, B#XA#1", "1#C#XB", "1#C#xa#", "1#C##2", "1#C", ""]
        )
        names = random_list_field(
            ["Acme", " acme ", "ÉCOLE", "école", " ", "A, B & Sons"]
        )
        tone = choice(FLOAT_STRINGS) + choice(["", ",1,2"])
        counts = choice(["", "", "KILL#Town, Land"])
        return make_gkg_line(
            random_article(),
            random_timestamp(),
            random_list_field(CODES),
            random_source(),
            counts,
            locations,
            names,
            tone,
        )

    mentions = [
        (
            random_event_id(),
            random_article(),
            random_date(),
            random_source(),
            choice(TONES),
        )
        for _ in range(700)
    ]
    mentions += [
        (99, "far", date(2018, 9, 9), "a", 5000.0),
        (98, "u", date(2018, 9, 9), "a", None),
    ]

    def random_mention_line():
        if rng.random() < 0.1:
            existing_event_id, article, mention_date, source, tone = choice(mentions)
            return make_mention_line(
                existing_event_id,
                mention_date and f"{mention_date:%Y%m%d}120000",
                source,
                article,
                str(tone),
            )
        event_id = maybe_replace(random_event_id(), INTEGER_STRINGS, 0.9)
        tone = choice(FLOAT_STRINGS)
        sentence = maybe_replace("1", INTEGER_STRINGS)
        return make_mention_line(
            event_id,
            random_timestamp(),
            random_source(),
            random_article(),
            tone,
            sentence,
        )

    gkg = [
        (
            random_article(),
            random_date(),
            random_source(),
            maybe_replace(random_list_field(THEMES), [None], 0.95),
        )
        for _ in range(170)
    ]
    return {
        "mentions": add_duplicates(mentions),
        "news_events": add_duplicates([random_event_row() for _ in range(150)]),
        "gkg": add_duplicates([*gkg, ("far", date(2018, 9, 9), "a", "OUTLIER;")]),
        "mention_lines": make_archive_rows(".mentions.csv", random_mention_line, 500),
        "event_lines": make_archive_rows(".export.csv", random_event_line, 120),
        "gkg_lines": make_archive_rows(".gkg.csv", random_gkg_line, 120),
        "stock_returns": add_duplicates(
            [
                (
                    choice([None, 1, 2]),
                    random_date(),
                    maybe_replace(rng.gauss(0, 0.01), [None]),
                )
                for _ in range(500)
            ]
        ),
    }
