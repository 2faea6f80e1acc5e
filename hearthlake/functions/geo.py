"""Geospatial expressions over the `latitude` and `longitude` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def in_box(south: float, north: float, west: float, east: float) -> Column:
    """Check whether a point is within a bounding box (inclusive); null if it has no coordinates."""
    return col("latitude").between(south, north) & col("longitude").between(west, east)


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are both in range."""
    return in_box(-90, 90, -180, 180)


def is_not_null_island() -> Column:
    """Check that the point is not (0, 0), the source's placeholder for an unknown location."""
    return (col("latitude") != 0) | (col("longitude") != 0)


def has_position() -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    return has_valid_coordinates() & is_not_null_island()


def map_cell(cells_per_degree: Column | int) -> dict[str, Column]:
    """Return the `cell_y` and `cell_x` indexes on a uniform latitude/longitude grid."""
    return {
        "cell_y": floor(col("latitude") * cells_per_degree),
        "cell_x": floor(col("longitude") * cells_per_degree),
    }


def to_cartesian() -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y, z coordinates in kilometres.

    Euclidean distance never exceeds great-circle distance and preserves its ordering, so a
    uniform grid over these points needs no special handling for the poles or the antimeridian.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    return [
        EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]


def great_circle_km(one: Column, other: Column) -> Column:
    """Compute the haversine distance between two structs with `latitude` and `longitude` fields."""
    sin_half_dlat = sin(radians(other["latitude"] - one["latitude"]) / 2)
    sin_half_dlon = sin(radians(other["longitude"] - one["longitude"]) / 2)
    cos_lat_product = cos(radians(one["latitude"])) * cos(radians(other["latitude"]))
    haversine = sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
