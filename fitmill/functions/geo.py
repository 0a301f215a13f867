"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.columns import quoted
from fitmill.functions.numeric import all_finite

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_longitude: str, from_latitude: str, to_longitude: str, to_latitude: str
) -> Column:
    """Compute the great-circle distance in km between two points, given coordinate columns in degrees.

    Returns null unless all four coordinates are finite, and exactly 0 for identical points. Out-of-range
    coordinates are used as is.
    """
    coordinates = (from_longitude, from_latitude, to_longitude, to_latitude)
    lon1, lat1, lon2, lat2 = map(quoted, coordinates)
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # Clamp to [0, 1]: floating-point error can push the sum just out of range, which would produce NaN.
    half_angle = F.expr(f"asin(sqrt(greatest(0d, least(1d, {haversine}))))")
    return F.when(all_finite(coordinates), 2 * EARTH_RADIUS_KM * half_angle)
