"""Spatial reports: event hotspots and activity near the top events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
)

from moodwire.functions.geo import KM_PER_DEGREE, distance_km, grid_cell
from moodwire.functions.periods import month_start
from moodwire.functions.tone import TOTALS_COLUMNS, pooled_tone, sum_totals, total
from moodwire.operators.components import connected_components_by_group
from moodwire.operators.joins import broadcast_if_small, union_all
from moodwire.operators.skew import HotKeys
from moodwire.plans.dashboard.maps import event_map, filter_geolocated_events
from moodwire.plans.serving.event_tone import compute_event_tone_totals
from moodwire.sources.tables import read_events, read_mentions
from moodwire.workspace import checkpoint

EVENT_KEY = "global_event_id"
DATE_LOCATION_KEY = ["sql_date", "action_geo_lat", "action_geo_long"]
CENTRE_COLUMNS = ["centre_id", "centre_date", "centre_lat", "centre_long"]

# (north, east) offsets for four of a cell's eight neighbours; symmetry covers the other four.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def summarise_nearby_events(
    centres: DataFrame,
    events: DataFrame,
    mentions: DataFrame,
    radius_km: float,
    days: int,
) -> DataFrame:
    """Summarise the coverage of other events within ``radius_km`` and ``days`` of each centre.

    Events are matched to centres by an equi-join on the date and a latitude band as wide as the
    radius, which needs no special case at the poles or the antimeridian. To limit fan-out, events
    are pre-aggregated by date and location. Only centres and events with several dates or
    locations keep their id, so that each counts once and is not counted as its own neighbour.
    """
    centres = (
        centres.select(EVENT_KEY, *DATE_LOCATION_KEY)
        .dropna()
        .distinct()
        .toDF(*CENTRE_COLUMNS)
    )
    band_degrees = radius_km / KM_PER_DEGREE
    band = grid_cell("centre_lat", band_degrees)
    date = col("centre_date")
    centre_bins = centres.withColumn("band", explode(sequence(band - 1, band + 1)))
    centre_bins = centre_bins.withColumn(
        "day", explode(sequence(date - days, date + days))
    )
    centre_bins = broadcast_if_small(centre_bins, centres.count() * 3 * (2 * days + 1))
    join_conditions = [
        col("sql_date") == col("day"),
        grid_cell("action_geo_lat", band_degrees) == col("band"),
        distance_km("action_geo_lat", "action_geo_long", "centre_lat", "centre_long")
        <= radius_km,
    ]
    nearby_events = (
        filter_geolocated_events(events)
        .select(EVENT_KEY, *DATE_LOCATION_KEY)
        .join(centre_bins, join_conditions, "left_semi")
        .distinct()
    )
    location_totals, event_totals = _aggregate_by_date_location(
        checkpoint(nearby_events), centres, compute_event_tone_totals(mentions)
    )
    neighbours = union_all(
        [
            centres,
            location_totals.join(centre_bins, join_conditions),
            event_totals.join(
                centre_bins, [*join_conditions, col(EVENT_KEY) != col("centre_id")]
            )
            .select(
                *CENTRE_COLUMNS, EVENT_KEY, *TOTALS_COLUMNS, lit(1).alias("n_events")
            )
            .distinct(),
        ]
    )
    return (
        neighbours.groupBy(*CENTRE_COLUMNS)
        .agg(total("n_events"), total("n_mentions"), pooled_tone())
        .toDF(
            EVENT_KEY,
            *DATE_LOCATION_KEY,
            "n_neighbours",
            "n_mentions",
            "neighbour_tone"
        )
    )


def _aggregate_by_date_location(
    event_locations: DataFrame, centres: DataFrame, totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return totals by date and location, and separate rows for events that must keep their id.

    Centres and events with several dates or locations appear only in the second result.
    """
    centre_ids = centres.groupBy(col("centre_id").alias(EVENT_KEY)).agg(
        lit(True).alias("is_centre")
    )
    events = checkpoint(
        event_locations.groupBy(EVENT_KEY)
        .agg(
            count("*").alias("n_spots"),
            *(F.min(name).alias(name) for name in DATE_LOCATION_KEY)
        )
        .join(totals, EVENT_KEY, "left")
        .join(centre_ids, EVENT_KEY, "left")
    )
    can_preaggregate = (col("n_spots") == 1) & col("is_centre").isNull()
    by_date_location = events.filter(can_preaggregate).groupBy(*DATE_LOCATION_KEY)
    return (
        by_date_location.agg(count("*").alias("n_events"), *sum_totals()),
        HotKeys(event_locations, EVENT_KEY).join(
            event_locations,
            events.filter(~can_preaggregate).select(EVENT_KEY, *TOTALS_COLUMNS),
        ),
    )


def event_surroundings(
    spark: SparkSession, data_dir: str, radius_km: float = 100.0, days: int = 3
) -> DataFrame:
    """Summarise the other events within ``radius_km`` and ``days`` of each event on the map."""
    events = read_events(spark, data_dir)
    mentions = read_mentions(spark, data_dir)
    return summarise_nearby_events(
        event_map(spark, data_dir), events, mentions, radius_km, days
    )


def _cell_number(north_offset: int = 0, east_offset: int = 0) -> Column:
    """Return the row-major index of a one-degree cell, wrapping at the antimeridian."""
    return (col("cell_y") + 90 + north_offset) * 360 + pmod(
        col("cell_x") + 180 + east_offset, 360
    )


def find_dense_cells(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Return one-degree cells whose event count reaches ``min_events`` and the month's average."""
    cells = (
        filter_geolocated_events(events)
        .filter(col("sql_date").isNotNull())
        .groupBy(
            month_start("sql_date").alias("month_start"),
            grid_cell("action_geo_lat", 1).alias("cell_y"),
            (pmod(grid_cell("action_geo_long", 1) + 180, 360) - 180).alias("cell_x"),
        )
        .agg(count_distinct(EVENT_KEY).alias("n_events"))
        .withColumn("usual", avg("n_events").over(Window.partitionBy("month_start")))
    )
    return cells.filter(col("n_events") >= greatest("usual", lit(min_events))).drop(
        "usual"
    )


def event_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's dense cells with the contiguous region that they belong to.

    A month has at most 181 by 360 cells regardless of event volume, so it fits in one task.
    """
    cells = find_dense_cells(read_events(spark, data_dir)).withColumn(
        "node", _cell_number()
    )
    neighbourhood = array(
        "node", *(_cell_number(*offset) for offset in NEIGHBOUR_OFFSETS)
    )
    candidate_edges = cells.select(
        "month_start", col("node").alias("a"), explode(neighbourhood).alias("b")
    )
    dense_nodes = cells.select("month_start", col("node").alias("b"))
    regions = connected_components_by_group(
        candidate_edges.join(dense_nodes, dense_nodes.columns, "left_semi"),
        ["month_start"],
    )
    region_window = Window.partitionBy("month_start", "component")
    return cells.join(regions, ["month_start", "node"]).select(
        "month_start",
        "cell_y",
        "cell_x",
        "n_events",
        min_by("cell_y", "node").over(region_window).alias("hotspot_y"),
        min_by("cell_x", "node").over(region_window).alias("hotspot_x"),
        count("*").over(region_window).alias("hotspot_cells"),
        F.sum("n_events").over(region_window).alias("hotspot_events"),
    )
