"""The dashboard's world map: points for the top events and grid aggregates for all events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from moodwire.functions.geo import grid_cell, is_valid_coordinate
from moodwire.functions.tone import pooled_tone, total
from moodwire.plans.serving.event_tone import compute_event_tone_totals, rank_events
from moodwire.sources.tables import read_events, read_mentions

CELL_DEGREES = (8.0, 2.0, 0.5)


def event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, mention count and tone of each top event with valid coordinates."""
    top_events = rank_events(
        read_events(spark, data_dir), read_mentions(spark, data_dir)
    )
    return top_events.filter(is_valid_coordinate()).select(
        "global_event_id",
        "sql_date",
        "action_geo_full_name",
        "action_geo_lat",
        "action_geo_long",
        "num_mentions",
        "event_avg_tone",
    )


def filter_geolocated_events(events: DataFrame) -> DataFrame:
    """Keep the event records that have an id and valid coordinates."""
    return events.filter(col("global_event_id").isNotNull() & is_valid_coordinate())


def event_map_grid(
    spark: SparkSession, data_dir: str, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Aggregate events, mentions and tone per grid cell at each zoom level.

    Both sides are reduced before the join: totals to one row per event, and locations to one row
    per event and cell.
    """
    cell_size = col("cell_size")
    event_cells = (
        filter_geolocated_events(read_events(spark, data_dir))
        .withColumn(
            "cell_size", explode(lit([float(degrees) for degrees in cell_degrees]))
        )
        .select(
            "global_event_id",
            cell_size,
            grid_cell("action_geo_lat", cell_size).alias("cell_y"),
            grid_cell("action_geo_long", cell_size).alias("cell_x"),
        )
        .distinct()
    )
    return (
        event_cells.join(
            compute_event_tone_totals(read_mentions(spark, data_dir)),
            "global_event_id",
            "left",
        )
        .groupBy(cell_size, "cell_y", "cell_x")
        .agg(
            count("*").alias("n_events"),
            total("n_mentions").alias("n_mentions"),
            pooled_tone().alias("avg_tone"),
        )
    )
