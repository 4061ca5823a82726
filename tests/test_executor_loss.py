"""Tests that iterative jobs return the same result when executor state is lost between steps."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from moodwire.plans.events.stories import story_clusters
from moodwire.plans.publishers.reporting import source_influence
from moodwire.plans.publishers.slant import adjusted_source_tone
from tests.compare import assert_same_rows, to_rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as the scheduler does on host failure."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "report", [story_clusters, source_influence, adjusted_source_tone]
)
def test_iterative_reports_recover_after_every_checkpoint(
    spark, awkward_dir, monkeypatch, report
):
    expected = to_rows(report(spark, awkward_dir))
    original_checkpoint = DataFrame.checkpoint
    checkpoints = []

    def checkpoint_with_executor_loss(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        checkpoints.append(checkpointed_df)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(report(spark, awkward_dir), expected)
    assert len(checkpoints) > 2
