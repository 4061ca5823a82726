"""Helpers for building synthetic corpora, inspecting plans and checking results against SQL definitions."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodwire.definitions import load_definition
from tests.compare import assert_same_rows, to_rows

# Column names and join aliases that the operators use internally.
CONFLICTING_COLUMNS = """text_hash words position block shard_id start end kind spans host count size left
matches prefix found doc row component_id kept ids term entity tokens plain typed n_words""".split()


def make_random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate a text of random alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    digits_to_letters = str.maketrans("0123456789", "bcdfghjkpq")
    return " ".join(f"w{word_id}".translate(digits_to_letters) for word_id in word_ids)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = make_random_text(
            rng.getrandbits(32), rng.randrange(2)
        ).split()
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to expose name collisions."""
    rows = [(*row, None)[:3] for row in rows]
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. ``df`` must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return counts


def assert_columns_match_definition(result: pa.Table, name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the types and rows of SQL definition ``name``, ignoring extra columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_definition(name)).to_arrow_table()
    actual = result.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, to_rows(expected))
