"""The dashboard's event serving table: the most mentioned events and their average tone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from moodwire.functions.tone import pooled_mean_tone, tone_totals
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.skew import HotKeys
from moodwire.plans.serving.theme_tone import EVENT_TABLE
from moodwire.sources.feeds import EVENTS
from moodwire.sources.tables import read_events, read_mentions, write_result
from moodwire.workspace import checkpoint

TOP_EVENTS = 1000
CANDIDATE_FACTOR = 4


def compute_event_tone_totals(mentions: DataFrame) -> DataFrame:
    """Aggregate tone totals for each event that has mentions."""
    valid_mentions = mentions.filter(col("global_event_id").isNotNull())
    return valid_mentions.groupBy("global_event_id").agg(*tone_totals())


def compute_event_avg_tone(mentions: DataFrame) -> DataFrame:
    return compute_event_tone_totals(mentions).select(
        "global_event_id", pooled_mean_tone().alias("event_avg_tone")
    )


def with_event_tone(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add the mean mention tone as ``event_avg_tone``, dropping event records without mentions."""
    return HotKeys(events, "global_event_id").join(
        events, compute_event_avg_tone(mentions)
    )


def build_event_sort_order() -> list[Column | str]:
    """Build a total order: the feed's ``num_mentions`` descending, then all other event columns."""
    tie_breakers = [name for name in EVENTS.columns if name != "num_mentions"]
    return [desc_nulls_last("num_mentions"), *tie_breakers]


def rank_events(
    events: DataFrame, mentions: DataFrame, n: int = TOP_EVENTS
) -> DataFrame:
    """Return the ``n`` most mentioned event records that have matching mentions, with their tone.

    The sort order does not depend on the mentions table, and nearly every top event has a match
    there. A small candidate set is therefore tried first, which avoids shuffling either table. If
    it yields fewer than ``n`` records, fall back to joining all events.
    """
    order = build_event_sort_order()
    n_candidates = n * CANDIDATE_FACTOR
    valid_events = events.filter(col("global_event_id").isNotNull())
    candidates = broadcast_if_small(
        valid_events.orderBy(*order).limit(n_candidates), n_candidates
    )
    avg_tones = compute_event_avg_tone(
        mentions.join(candidates, "global_event_id", "left_semi")
    )
    ranked = checkpoint(
        candidates.join(avg_tones, "global_event_id").orderBy(*order).limit(n)
    )
    if ranked.count() == n:
        return ranked
    return checkpoint(with_event_tone(valid_events, mentions).orderBy(*order).limit(n))


def top_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = TOP_EVENTS,
) -> DataFrame:
    """Write table ``event``: the most mentioned events with the mean tone of their mentions."""
    ranked = rank_events(
        read_events(spark, data_dir), read_mentions(spark, data_dir), length
    )
    return write_result(ranked, EVENT_TABLE, output_dir)


def event_avg_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tone of every mentioned event, whether or not it has an event record."""
    return compute_event_avg_tone(read_mentions(spark, data_dir))


def events_with_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event record that has mentions, with their mean tone."""
    return with_event_tone(read_events(spark, data_dir), read_mentions(spark, data_dir))
