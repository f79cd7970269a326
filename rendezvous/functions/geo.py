"""Geometry on the sphere as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MPS_TO_KNOTS = 1.94384


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; the haversine term is capped at 1."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians(lat2 - lat1) * 0.5), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) * 0.5), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude into [-180, 180)."""
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def point_density(gap_seconds: Column, increment_s: int) -> Column:
    """Share of grid steps backed by a real fix: round-half-even(inc / max(gap, inc), 2)."""
    return F.bround(F.lit(float(increment_s)) / F.greatest(gap_seconds, F.lit(float(increment_s))), 2)


def dead_reckon(lat0: Column, lon0: Column, speed: Column, course_rad: Column, dt_s: Column):
    """Project a position dt seconds along a course (radians) at a speed in knots.

    Returns (lat, lon); longitude wraps into [-180, 180), latitude is not clamped.
    """
    deg_per_s = speed / F.lit(3600.0) / F.lit(60.0)
    lat = lat0 + dt_s * (F.cos(course_rad) * deg_per_s)
    lon = lon0 + dt_s * (F.sin(course_rad) * deg_per_s / F.greatest(F.cos(F.radians(lat0)), F.lit(0.1)))
    return lat, wrap_longitude(lon)


def circular_mean_degrees(sin_sum: Column, cos_sum: Column) -> Column:
    """Angle in degrees of a summed (or averaged) unit vector."""
    return F.degrees(F.atan2(sin_sum, cos_sum))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """3-D unit vector of a position; used to block neighbours without special cases
    at the poles or the dateline."""
    rlat, rlon = F.radians(lat), F.radians(lon)
    return F.cos(rlat) * F.cos(rlon), F.cos(rlat) * F.sin(rlon), F.sin(rlat)


def chord_for_km(radius_km: float) -> float:
    """Straight-line distance through the unit sphere for a great-circle distance."""
    return 2.0 * math.sin(radius_km / (2.0 * EARTH_RADIUS_KM))


def gridcode_raw(lat: Column, lon: Column) -> Column:
    """0.01-degree cell code 'lon:%+07.2f_lat:%+07.2f', printf rounding, not normalised."""
    return F.format_string("lon:%+07.2f_lat:%+07.2f", lon, lat)


def gridcode_normalized(lat: Column, lon: Column) -> Column:
    """Cell code in normal form: latitude clipped to +-89.99, '-000.00' as '+000.00',
    '+180.00' as '-180.00'."""
    code = gridcode_raw(F.least(F.greatest(lat, F.lit(-89.99)), F.lit(89.99)), lon)
    code = F.replace(code, F.lit("-000.00"), F.lit("+000.00"))
    return F.replace(code, F.lit("+180.00"), F.lit("-180.00"))
