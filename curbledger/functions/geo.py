"""Geospatial helpers for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    concat_ws,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_METERS = 6_371_000.0


def has_valid_point() -> Column:
    """Check that a request's coordinates are in range and not the (0, 0) "unknown" sentinel."""
    lat = col("location_lat")
    lon = col("location_long")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def grid_cell_index(degrees: Column, zoom: int) -> Column:
    """Return a valid point's row or column index in a grid of ``2 ** zoom`` cells per degree."""
    return floor(degrees * 2**zoom).cast("int")


def grid_cell_label(zoom: int) -> Column:
    """Return a request's grid cell as ``row:column``, or null if it has no valid point."""
    row = grid_cell_index(col("location_lat"), zoom)
    column = grid_cell_index(col("location_long"), zoom)
    return when(has_valid_point(), concat_ws(":", row, column))


def great_circle_meters(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_METERS * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_meters(lat: Column, lon: Column) -> dict[str, Column]:
    """Return Earth-centered ``x``, ``y`` and ``z``, continuous at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_METERS * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_METERS * sin(radians(lat)),
    }
