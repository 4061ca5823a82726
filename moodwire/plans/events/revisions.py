"""Event revision history for point-in-time queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from moodwire.functions.parsing import parse_delivery_time
from moodwire.operators.top import top_per_group
from moodwire.plans.serving.event_tone import build_event_sort_order
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import EVENTS

EVENT_KEY = "global_event_id"


def event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered event with its validity interval (SCD Type 2).

    A version is valid from its delivery time until the next version's; ``valid_until`` is null for
    the current one. Truncated lines and unchanged records do not create a version. Events are first
    deduplicated per delivery, which bounds each window partition by the number of deliveries.
    """
    lines = EVENTS.whole(read_archive(spark, data_dir, EVENTS))
    records = EVENTS.parse(
        lines.withColumn("valid_from", parse_delivery_time()), keep=["valid_from"]
    )
    dedup_keys = [EVENT_KEY, "valid_from"]
    deduplicated = top_per_group(
        records.dropna(subset=dedup_keys), dedup_keys, build_event_sort_order(), 1
    )
    event_window = Window.partitionBy(EVENT_KEY).orderBy("valid_from")
    record = struct(*EVENTS.columns)
    return (
        deduplicated.withColumn(
            "is_repeat", lag(record).over(event_window).eqNullSafe(record)
        )
        .filter(~col("is_repeat"))
        .select(
            *EVENTS.columns,
            row_number().over(event_window).alias("version"),
            "valid_from",
            lead("valid_from").over(event_window).alias("valid_until"),
        )
    )
