"""Run a streaming job against the landing directory for feed files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodwire.sources.files import stream_files
from moodwire.sources.tables import read_mentions
from moodwire.streaming.events import BreakingEvents, EventBursts, StreamingEventTone
from moodwire.streaming.ingestion import DistinctMentions, FeedIngestion
from moodwire.streaming.themes import StreamingThemeTone, StreamingTopThemes
from moodwire.streaming.windows import HourlyTone, SlidingTone

STANDALONE_JOBS = {
    "ingestion": FeedIngestion,
    "distinct-mentions": DistinctMentions,
    "sliding-tone": SlidingTone,
    "hourly-tone": HourlyTone,
    "top-themes": StreamingTopThemes,
    "event-bursts": EventBursts,
    "breaking-events": BreakingEvents,
}


def follow_feeds(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
    data_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Run a streaming job on incoming feed files, resuming from checkpoints in ``output_dir``.

    ``every`` is the trigger interval (such as "1 minute"); without it, the job processes the
    available data and stops. ``theme-tone`` requires the published lists in ``lists_dir``, and
    ``event-tone`` requires the typed mentions table in ``data_dir``.
    """
    if job in STANDALONE_JOBS:
        streaming_job = STANDALONE_JOBS[job](spark, output_dir)
    elif job == "theme-tone" and lists_dir:
        streaming_job = StreamingThemeTone(spark, output_dir, lists_dir)
    elif job == "event-tone" and data_dir:
        streaming_job = StreamingEventTone(
            spark, output_dir, read_mentions(spark, data_dir)
        )
    else:
        raise ValueError(
            f"job must be one of {', '.join(STANDALONE_JOBS)}, "
            "theme-tone (with lists_dir) or event-tone (with data_dir)"
        )
    streaming_job.run(partial(stream_files, spark, input_dir), every)
    return streaming_job.result()
