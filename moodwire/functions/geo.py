"""Geospatial helpers for coordinates in degrees, assuming a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def is_valid_coordinate(
    lat: str = "action_geo_lat", long: str = "action_geo_long"
) -> Column:
    """Check both coordinates: false if either is out of range, otherwise null if either is null."""
    return col(lat).between(-90, 90) & col(long).between(-180, 180)


def grid_cell(degrees_col: str, cell_size: Column | float) -> Column:
    return floor(col(degrees_col).cast("double") / cell_size).cast("int")


def distance_km(lat_a: str, long_a: str, lat_b: str, long_b: str) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(a: str, b: str) -> Column:
        return F.pow(sin((radians(a) - radians(b)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(long_a, long_b)
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))
