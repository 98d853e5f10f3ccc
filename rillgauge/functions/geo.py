"""Coordinate and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are in range, which excludes NaN and sentinel values such as -999."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate down to a few metres."""
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def cartesian_km(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and antimeridian."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_KM,
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
