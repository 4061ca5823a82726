"""A map-side combine for streams.

Streaming joins and deduplication shuffle every input row, and a stream without a watermark cannot
be aggregated ahead of them. Pre-aggregating within each task gives them the same protection from
hot keys that a batch aggregate has.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate_batches(df: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Sum ``sum_columns`` within each Arrow batch, grouping by all other columns."""
    columns = df.columns
    group_keys = [name for name in columns if name not in sum_columns]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(group_keys, use_threads=False)
            aggregated = grouped.aggregate([(name, "sum") for name in sum_columns])
            renamed = aggregated.rename_columns(
                {f"{name}_sum": name for name in sum_columns}
            )
            yield from renamed.select(columns).cast(batch.schema).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
