"""Single-pass, fixed-size simple random sampling per group.

Each item gets an exponentially distributed arrival time, and the earliest arrivals are sampled. A
row representing ``n`` identical items need not be exploded first: its first item arrives at rate
``n``, the next at rate ``n - 1``, and so on (Renyi, 1953). Only the rows with the earliest first
arrivals can contain sampled items, so each task keeps just those before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from moodwire.operators.top import top_per_group

MANTISSA_BITS = 53


def sample_per_group(
    counts: DataFrame, by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` items from each group without replacement, or all if it has fewer.

    ``counts`` holds distinct rows with their item count ``n``. In the result, ``draw`` numbers the
    sampled items from 1 within a group, and ``nth`` from 0 within an input row. Random values come
    from a hash of the seed and the row, so input order and task retries do not affect the sample.
    """
    columns = [name for name in counts.columns if name != "n"]

    def sample_interarrival_time(item_index: Column) -> Column:
        item_hash = xxhash64(lit(seed), *columns, item_index.cast("bigint"))
        random_bits = shiftrightunsigned(item_hash, 64 - MANTISSA_BITS)
        return -log((random_bits + 1) / 2**MANTISSA_BITS) / (col("n") - item_index)

    first_arrivals = counts.withColumn("arrival", sample_interarrival_time(lit(0)))
    candidate_rows = top_per_group(
        first_arrivals, by, ["arrival", *columns], sample_size, "place"
    )
    # Each earlier row accounts for at least one sampled item.
    max_item_index = least(col("n") - 1, sample_size - col("place"))
    candidate_items = candidate_rows.withColumn(
        "nth", explode(sequence(lit(0), max_item_index))
    )
    arrival_time = F.sum(sample_interarrival_time(col("nth"))).over(
        Window.partitionBy(*by, "place").orderBy("nth")
    )
    sampled = top_per_group(
        candidate_items.withColumn("arrival", arrival_time),
        by,
        ["arrival", "place", "nth"],
        sample_size,
        "draw",
    )
    return sampled.select(*columns, "draw", "nth")
