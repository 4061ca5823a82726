"""Helpers for comparing Spark results with SQL definitions and expected rows computed in Python."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from moodwire.definitions import load_definition, expand_references


def parametrize_reports(
    *reports: Callable, on: Sequence[str] = ("medium", "awkward")
) -> pytest.MarkDecorator:
    """Parametrize the ``result`` and ``data_dir`` fixtures over each report and dataset in ``on``."""
    cases = [(report, dataset) for report in reports for dataset in on]
    return pytest.mark.parametrize(("report", "tables"), cases)


def query_table(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, expanding any ``$name`` definitions."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob, hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(expand_references(statement)).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    return to_rows(query_table(data_dir, statement))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert a table to a list of tuples, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = Counter(
        to_rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual
    )
    expected = Counter(expected)
    unmatched = actual - expected, expected - actual
    for actual_row, expected_row in zip(
        *(sorted(rows.elements(), key=_sort_key) for rows in unmatched)
    ):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert (
        actual.total() == expected.total()
    ), f"got {actual.total()} of {expected.total()} rows"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that ``result`` matches the columns, types and rows of the SQL definition ``name``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_table(data_dir, load_definition(name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(to_rows(actual), to_rows(expected))
