"""Spherical geometry. Points are structs with ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points in kilometres."""
    lat_a = F.radians(a["latitude"])
    lat_b = F.radians(b["latitude"])
    sin_half_dlat = F.sin((lat_b - lat_a) / 2)
    sin_half_dlon = F.sin((F.radians(b["longitude"]) - F.radians(a["longitude"])) / 2)
    haversine = F.abs(sin_half_dlat**2 + F.cos(lat_a) * F.cos(lat_b) * sin_half_dlon**2)
    # For antipodal points, rounding can push the value just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def unit_vector(point: Column) -> list[Column]:
    """Convert a point to x, y and z on the unit sphere, avoiding pole and date line edge cases."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    cos_lat = F.cos(latitude)
    return [cos_lat * F.cos(longitude), cos_lat * F.sin(longitude), F.sin(latitude)]
