"""Distances on the globe and cells of a map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance along the surface between two points given in degrees; NULL when a coordinate is NULL."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(latitude, other_latitude) + (
        F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude))
    # ``least`` skips NULLs, so the bound is set by a condition.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def cell_edge(degrees: Column, size: float) -> Column:
    """The greatest multiple of ``size`` that is not above ``degrees``."""
    return F.floor(degrees / size) * F.lit(size)
