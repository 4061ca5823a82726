"""Tests for invariants that must hold for any input tables."""

from moodwire.plans.dashboard.cube import tone_cube
from moodwire.plans.serving.detail import mention_theme_filtered, mention_theme_sample
from moodwire.plans.serving.event_tone import top_events
from tests.compare import assert_same_rows, to_rows
from tests.samples import make_edge_case_tables, write_tables


def test_top_n_and_sampling_are_independent_of_row_order_and_partitioning(
    spark, settings, awkward_dir, tmp_path
):
    def collect_report_rows(data_dir: str) -> list[list[tuple]]:
        reports = top_events(spark, data_dir, length=20), mention_theme_sample(
            spark, data_dir, size=20
        )
        return [to_rows(report_df) for report_df in reports]

    baseline = collect_report_rows(awkward_dir)
    reversed_tables = {
        name: rows[::-1] for name, rows in make_edge_case_tables().items()
    }
    settings("spark.sql.shuffle.partitions", "3")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for actual, expected in zip(
        collect_report_rows(write_tables(tmp_path, **reversed_tables)), baseline
    ):
        assert_same_rows(actual, expected)
