"""Streaming jobs that maintain event tables.

Each job keeps small aggregates in Spark's state store and upserts those that a micro-batch changes.
No batch reads a table, so its cost depends on its own size rather than the accumulated history.
"""

from collections.abc import Iterable
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from moodwire.functions.periods import HOUR, period_number, seconds_between
from moodwire.functions.tone import (
    TOTALS_SCHEMA,
    pooled_mean_tone,
    pooled_tone,
    sum_totals,
    tone_totals,
    total,
)
from moodwire.plans.publishers.reporting import parse_timed_reports
from moodwire.plans.serving.event_tone import compute_event_tone_totals
from moodwire.sources.commits import UpsertTable
from moodwire.sources.feeds import MENTIONS
from moodwire.sources.folders import HadoopFolder
from moodwire.sources.tables import read_mentions
from moodwire.streaming.job import StreamingJob, OpenFeed, build_foreach_batch_sink
from moodwire.streaming.replay import replay
from moodwire.streaming.state import summarise_by_key
from moodwire.workspace import make_unique_path

EVENT = "global_event_id"
SOURCE = "mention_source_name"
TIME = "mention_time"
MIN_SOURCES_FOR_ALERT = 5


class StreamingEventTone(StreamingJob):
    """Maintains each event's mean tone across historical and streamed mentions."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history
        schema = (
            f"{EVENT} bigint, {TOTALS_SCHEMA}, n_streamed bigint, previous_tone double"
        )
        self.table = UpsertTable(spark, f"{folder}/event_tone", schema, key=[EVENT])

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        tone = col("mention_doc_tone")
        mentions = MENTIONS.parse(
            open_feed(MENTIONS), EVENT, "mention_doc_tone"
        ).select(
            EVENT,
            lit(1).alias("n_mentions"),
            tone.isNotNull().cast("int").alias("n_toned"),
            tone.alias("tone_sum"),
            lit(1).alias("n_streamed"),
        )
        totals = (
            mentions.dropna(subset=EVENT)
            .unionByName(self._opening_totals(), allowMissingColumns=True)
            .groupBy(EVENT)
            .agg(
                *sum_totals(),
                total("n_streamed").alias("n_streamed"),
                F.max("previous_tone").alias("previous_tone"),
            )
        )
        return {
            "event_tone": build_foreach_batch_sink(
                totals, self.table, self.table.upsert
            )
        }

    def result(self) -> DataFrame:
        return self.table.read().select(
            EVENT,
            "n_mentions",
            "n_streamed",
            pooled_mean_tone().alias("event_avg_tone"),
            "previous_tone",
        )

    def _opening_totals(self) -> DataFrame:
        """Return a stream that emits the historical totals once, in the first micro-batch."""
        initial_totals = compute_event_tone_totals(self.history).withColumn(
            "previous_tone", pooled_mean_tone()
        )
        path = f"{self.folder}/opening_totals"
        markers = HadoopFolder(self.spark, self.folder)
        if not markers.holds("opened"):
            initial_totals.write.parquet(path, "overwrite")
            markers.touch("opened")
        return self.spark.readStream.schema(initial_totals.schema).parquet(path)


class EventBursts(StreamingJob):
    """Sessionises each event's mentions into bursts, split at gaps of over ``silence`` seconds.

    Time is bucketed into slots of ``silence`` seconds, so mentions in one slot always share a burst.
    The state and table store one time span per event, slot and source. This distributes a hot event
    across tasks and keeps source counts exact even when a late record merges two bursts. Spans are
    merged on read, because Spark's session windows would require a watermark.
    """

    def __init__(self, spark: SparkSession, folder: str, silence: int = 2 * HOUR):
        super().__init__(spark, folder)
        self.silence = silence
        span_schema = "first_time timestamp, last_time timestamp"
        schema = f"{EVENT} bigint, slot bigint, {SOURCE} string, {span_schema}, {TOTALS_SCHEMA}"
        self.table = UpsertTable(
            spark, f"{folder}/spans", schema, key=[EVENT, "slot", SOURCE]
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        spans = (
            MENTIONS.parse(open_feed(MENTIONS), EVENT, SOURCE, TIME, "mention_doc_tone")
            .dropna(subset=[EVENT, TIME])
            .groupBy(EVENT, period_number(TIME, self.silence).alias("slot"), SOURCE)
            .agg(
                F.min(TIME).alias("first_time"),
                F.max(TIME).alias("last_time"),
                *tone_totals(),
            )
        )
        return {
            "bursts": build_foreach_batch_sink(spans, self.table, self.table.upsert)
        }

    def result(self) -> DataFrame:
        return (
            self._join_spans(self.table.read())
            .groupBy(EVENT, "first_time", "last_time")
            .agg(
                F.sum("n_mentions").alias("n_mentions"),
                count_if(col(SOURCE) != "").alias("n_sources"),
                pooled_tone().alias("avg_tone"),
            )
        )

    def _join_spans(self, spans: DataFrame) -> DataFrame:
        """Merge spans into per-source burst totals. Only one row per slot needs sorting."""
        event_window = Window.partitionBy(EVENT).orderBy("slot")
        previous_end = F.max("last_time").over(
            event_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        burst_window = Window.partitionBy(EVENT, "burst")
        bursts = (
            spans.groupBy(EVENT, "slot")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
            .withColumn(
                "is_new", seconds_between(previous_end, "first_time") > self.silence
            )
            .withColumn("burst", count_if("is_new").over(event_window))
            .select(
                EVENT,
                "slot",
                F.min("first_time").over(burst_window).alias("first_time"),
                F.max("last_time").over(burst_window).alias("last_time"),
            )
        )
        return (
            spans.drop("first_time", "last_time")
            .join(bursts, [EVENT, "slot"])
            .groupBy(EVENT, "first_time", "last_time", SOURCE)
            .agg(*sum_totals())
        )


class BreakingEvents(StreamingJob):
    """Emits one alert per event as soon as five distinct sources have reported it.

    Only an event's five earliest sources are needed. Another source can displace one only through
    a new record with an earlier timestamp, which updates the alert in place. Most events never
    reach five reports, so their sources are never ranked.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            f"{EVENT} bigint, first_source string, first_time timestamp, fifth_source string, "
            "alert_time timestamp, seconds_to_alert bigint",
            key=[EVENT],
        )

    def writers(self, open_feed: OpenFeed) -> dict[str, DataStreamWriter]:
        reports = parse_timed_reports(open_feed(MENTIONS)).select(
            EVENT, unix_seconds(TIME).alias("second"), SOURCE
        )
        update_schema = (
            "first bigint, first_source string, fifth bigint, fifth_source string"
        )
        alert_updates = summarise_by_key(
            reports,
            _get_earliest_reports,
            _update_alert,
            update_schema,
            min_rows=MIN_SOURCES_FOR_ALERT,
        )
        alerts = alert_updates.withColumns(
            {
                "first_time": timestamp_seconds("first"),
                "alert_time": timestamp_seconds("fifth"),
                "seconds_to_alert": col("fifth") - col("first"),
            }
        )
        return {
            "alerts": build_foreach_batch_sink(alerts, self.alerts, self.alerts.upsert)
        }

    def result(self) -> DataFrame:
        return self.alerts.read()


def _get_earliest_reports(reports: pd.DataFrame) -> pd.DataFrame:
    first_per_source = reports.sort_values(["second", SOURCE]).drop_duplicates(
        [EVENT, SOURCE]
    )
    return first_per_source.groupby(EVENT).head(MIN_SOURCES_FOR_ALERT)


def _update_alert(
    known: list[tuple], new: Iterable[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the earliest (time, source) pairs, plus an alert if there are five and they changed."""
    first_seen = {
        source: timestamp
        for timestamp, source in sorted(chain(known, new), reverse=True)
    }
    earliest = sorted((timestamp, source) for source, timestamp in first_seen.items())[
        :MIN_SOURCES_FOR_ALERT
    ]
    should_alert = len(earliest) == MIN_SOURCES_FOR_ALERT and earliest != known
    return earliest, [earliest[0] + earliest[-1]] if should_alert else []


def stream_event_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions on top of the stored history and return each event's mean tone."""
    job = StreamingEventTone(
        spark, make_unique_path(spark, "live"), read_mentions(spark, data_dir)
    )
    return replay(job, data_dir)


def stream_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions and return the volume, source count and tone of each burst."""
    return replay(EventBursts(spark, make_unique_path(spark, "live")), data_dir)


def stream_breaking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived mentions and return one alert per event with at least five sources."""
    return replay(BreakingEvents(spark, make_unique_path(spark, "live")), data_dir)
