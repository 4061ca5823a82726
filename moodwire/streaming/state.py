"""Per-key stateful processing in which a micro-batch accesses only the state of its own keys.

State is stored as a regular streaming aggregate and passed to Python thousands of keys at a time.
Spark's Python stateful APIs build several DataFrames per key, which costs far more than processing
the few rows of a typical key.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, current_timestamp, size, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes a key's summary and new rows, and returns the updated summary and the rows to emit.
StateUpdateFn = Callable[
    [list[tuple], Iterable[tuple]], tuple[list[tuple], list[tuple]]
]

ROWS_PER_OUTPUT_BATCH = 10_000


def summarise_by_key(
    stream: DataFrame,
    pre_aggregate: Callable[[pd.DataFrame], pd.DataFrame],
    update_state: StateUpdateFn,
    output_ddl: str,
    min_rows: int = 1,
) -> DataFrame:
    """Maintain a summary per key (the first column), emitting the key and ``output_ddl`` columns.

    A summary is a list of rows of the non-key columns; no column may contain nulls. Each task first
    applies ``pre_aggregate`` to its input, so a hot key adds only a few rows to the state store.
    A key's summary is rebuilt from its stored rows whenever new ones arrive, so it must not depend
    on batch boundaries. The stream must be written in update mode.

    Keys with fewer than ``min_rows`` stored rows are buffered in the state store and emit nothing.
    """
    key_column, *value_columns = stream.columns
    output_schema = StructType(
        [stream.schema[key_column], *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_output_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys, earlier, latest = batch.columns
            for key, old_rows, new_rows in zip(
                keys.to_pylist(), _iter_tuple_lists(earlier), _iter_tuple_lists(latest)
            ):
                summary = update_state([], old_rows)[0] if old_rows else []
                for row in update_state(summary, new_rows)[1]:
                    yield key, *row

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter_output_rows(batches)
        while chunk := list(islice(output_rows, ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    # In a streaming query this is the micro-batch start time, which stays the same on retry.
    batch_time = current_timestamp()
    entries_by_key = (
        stream.mapInPandas(lambda chunks: map(pre_aggregate, chunks), stream.schema)
        .select(
            key_column,
            struct(
                batch_time.alias("arrival"), struct(*value_columns).alias("row")
            ).alias("entry"),
        )
        .groupBy(key_column)
        .agg(collect_list("entry").alias("entries"))
        .where(size("entries") >= min_rows)
    )
    return entries_by_key.select(
        key_column,
        F.filter("entries", lambda entry: entry.arrival != batch_time).row.alias(
            "earlier"
        ),
        F.filter("entries", lambda entry: entry.arrival == batch_time).row.alias(
            "latest"
        ),
    ).mapInArrow(process_batches, output_schema)


def _iter_tuple_lists(list_array: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of structs as a list of tuples, converting one column at a time."""
    fields = list_array.flatten().flatten()
    rows = zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))
    return (
        list(islice(rows, length)) for length in list_array.value_lengths().to_pylist()
    )
