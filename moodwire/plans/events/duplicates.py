"""Entity resolution for event ids that refer to the same real-world event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    date_add,
    explode,
    floor,
    isnull,
    lit,
    radians,
    sequence,
    sin,
)

from moodwire.functions.geo import EARTH_RADIUS_KM, distance_km, is_valid_coordinate
from moodwire.functions.tone import pooled_mean_tone, pooled_tone, total
from moodwire.operators.components import connected_components
from moodwire.operators.joins import materialize_lookup_table
from moodwire.operators.top import top_per_group
from moodwire.plans.serving.event_tone import (
    compute_event_tone_totals,
    build_event_sort_order,
)
from moodwire.sources.tables import read_events, read_mentions
from moodwire.workspace import checkpoint

EVENT_KEY = "global_event_id"
ACTION_COLUMNS = ["actor1_name", "actor2_name", "event_root_code"]
SITE_KEY = [*ACTION_COLUMNS, "sql_date", "action_geo_lat", "action_geo_long"]
# Cell edge length as a multiple of the search radius; each location probes three or four cells.
CELL_SIZE = 4
DISTANCE_TOLERANCE_KM = 1e-6


def find_event_matches(records: DataFrame, max_days: int, max_km: float) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all nearby events with the same action.

    Events with the same action, date and location form one *site* and are linked to its smallest
    event id, which avoids a quadratic self-join at dense locations. Sites are joined on the cells
    of a 3D Cartesian grid, which has no discontinuity at the antimeridian or the poles.
    """
    has_actor_and_code = (col("actor1_name") != "") & (col("event_root_code") != "")
    valid_records = records.dropna(subset=SITE_KEY).filter(
        has_actor_and_code & is_valid_coordinate()
    )
    sites = checkpoint(
        valid_records.groupBy(*SITE_KEY).agg(
            F.min(EVENT_KEY).alias("a"), count("*").alias("n")
        )
    )
    same_site_matches = valid_records.join(sites.filter("n > 1"), SITE_KEY).select(
        "a", col(EVENT_KEY).alias("b")
    )

    radius_km = max_km + DISTANCE_TOLERANCE_KM
    site_cells = sites.withColumn("day", col("sql_date"))
    probe_dates = sequence("sql_date", date_add("sql_date", max_days))
    probe_cells = sites.withColumn("day", explode(probe_dates))
    for axis, coord_km in _position().items():
        min_cell, site_cell, max_cell = (
            floor((coord_km + offset) / (CELL_SIZE * radius_km))
            for offset in (-radius_km, 0, radius_km)
        )
        site_cells = site_cells.withColumn(axis, site_cell)
        probe_cells = probe_cells.withColumn(
            axis, explode(sequence(min_cell, max_cell))
        )
    coord_cols = [
        f"{side}.action_geo_{axis}"
        for side in ("home", "visit")
        for axis in ("lat", "long")
    ]
    cross_site_matches = (
        site_cells.alias("home")
        .join(probe_cells.alias("visit"), [*ACTION_COLUMNS, "day", *_position()])
        .filter(distance_km(*coord_cols) <= max_km)
    )
    return same_site_matches.union(cross_site_matches.select("home.a", "visit.a"))


def _position() -> dict[str, Column]:
    """Convert the event location to Earth-centred Cartesian coordinates in kilometres."""
    lat = radians("action_geo_lat")
    long = radians("action_geo_long")
    unit_vector = {"x": cos(lat) * cos(long), "y": cos(lat) * sin(long), "z": sin(lat)}
    return {axis: EARTH_RADIUS_KM * value for axis, value in unit_vector.items()}


def duplicate_events(
    spark: SparkSession, data_dir: str, max_days: int = 1, max_km: float = 25.0
) -> DataFrame:
    """Assign duplicate events the same ``canonical_id`` and report their combined coverage.

    Events match if they have the same actors and event type and are at most ``max_days`` and
    ``max_km`` apart. Each group is a connected component of matches, identified by its smallest id.
    """
    events_with_id = read_events(spark, data_dir).dropna(subset=EVENT_KEY)
    current_events = top_per_group(
        events_with_id, [EVENT_KEY], build_event_sort_order(), 1
    )
    records = checkpoint(current_events.select(EVENT_KEY, *SITE_KEY))
    components = connected_components(find_event_matches(records, max_days, max_km))
    events = checkpoint(
        records.select(EVENT_KEY)
        .join(
            compute_event_tone_totals(read_mentions(spark, data_dir)), EVENT_KEY, "left"
        )
        .join(components.withColumnRenamed("node", EVENT_KEY), EVENT_KEY, "left")
    )
    matched_events = events.dropna(subset="component")
    group_stats = matched_events.groupBy("component").agg(
        F.min(EVENT_KEY).alias("canonical_id"),
        count("*").alias("group_events"),
        total("n_mentions").alias("group_mentions"),
        pooled_tone().alias("group_tone"),
    )
    singletons = events.filter(isnull("component")).select(
        EVENT_KEY, EVENT_KEY, lit(1), coalesce("n_mentions", lit(0)), pooled_mean_tone()
    )
    group_members = matched_events.join(
        materialize_lookup_table(group_stats), "component"
    ).select(EVENT_KEY, *group_stats.columns[1:])
    return group_members.union(singletons)
