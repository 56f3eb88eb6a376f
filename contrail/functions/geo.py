"""Great-circle geometry as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines on radius 6371 km, the cosine clamped to [-1, 1]."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cosine = F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1)) + F.sin(p1) * F.sin(p2)
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine)))


def great_circle_km_pre(cos_lat1: Column, sin_lat1: Column, rad_lon1: Column,
                        cos_lat2: Column, sin_lat2: Column, rad_lon2: Column) -> Column:
    """The same distance from precomputed cosines, sines and radian longitudes."""
    cosine = cos_lat1 * cos_lat2 * F.cos(rad_lon2 - rad_lon1) + sin_lat1 * sin_lat2
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cosine)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a (lat, lon) point on the unit sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
