"""Backfill a streaming job from the archived feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import LINES_SCHEMA, Feed
from moodwire.sources.files import STREAM_OPTIONS
from moodwire.sources.folders import HadoopFolder
from moodwire.streaming.job import StreamingJob
from moodwire.workspace import make_unique_path, run_concurrently


def replay(job: StreamingJob, data_dir: str, num_batches: int = 2) -> DataFrame:
    """Replay the whole archive through a new ``job`` in batches and return its result.

    Files are assigned to batches by a hash of their name, so they arrive far out of order. The job
    stops after each batch and restarts from its checkpoints for the next.
    """
    spark = job.spark
    replay_dir = make_unique_path(spark, "replay")

    def stage_feed(feed: Feed) -> None:
        batch_index = pmod(xxhash64("file_name"), num_batches)
        lines = read_archive(spark, data_dir, feed).withColumn("wave", batch_index)
        lines.write.partitionBy("wave").parquet(f"{replay_dir}/waiting/{feed.name}")
        HadoopFolder(spark, f"{replay_dir}/arrived/{feed.name}").create()

    def open_feed(feed: Feed) -> DataFrame:
        reader = spark.readStream.schema(LINES_SCHEMA).options(**STREAM_OPTIONS)
        return reader.parquet(f"{replay_dir}/arrived/{feed.name}")

    run_concurrently(spark, stage_feed, job.feeds)
    for batch_index in range(num_batches):
        for feed in job.feeds:
            staging_dir = HadoopFolder(
                spark, f"{replay_dir}/waiting/{feed.name}/wave={batch_index}"
            )
            if staging_dir.names():
                staging_dir.move_to(f"{replay_dir}/arrived/{feed.name}/{batch_index}")
        job.run(open_feed)
    return job.result()
