"""Geospatial helpers for latitude and longitude coordinates in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, lit, nanvl, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
_DIAMETER_KM = 2 * EARTH_RADIUS_KM


def is_valid_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    lat_col, lng_col = col(lat), col(lng)
    return (
        lat_col.between(-90, 90)
        & lng_col.between(-180, 180)
        & ((lat_col != 0) | (lng_col != 0))
    )


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two positions, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng**2
    )
    return chord_to_arc_km(sqrt(haversine) * _DIAMETER_KM)


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, the straight-line distance through the earth."""
    return _DIAMETER_KM * math.sin(arc / _DIAMETER_KM)


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    # Rounding error can make the chord between antipodal points slightly longer than the diameter.
    return nanvl(asin(chord / _DIAMETER_KM), lit(math.pi / 2)) * _DIAMETER_KM


def to_ecef_km(lat: str, lng: str) -> dict[str, Column]:
    """Convert a position to earth-centred (ECEF) x, y and z, avoiding pole and antimeridian edge cases."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * cos(radians(lng)),
        "y": axis_distance * sin(radians(lng)),
        "z": sin(radians(lat)) * EARTH_RADIUS_KM,
    }
