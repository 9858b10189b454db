"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat_a: Column, long_a: Column, lat_b: Column, long_b: Column
) -> Column:
    """Return the haversine distance between two coordinates in degrees; null if either is invalid."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlong = F.sin(F.radians(long_b - long_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlong**2
    )
    is_valid = is_valid_coordinate(lat_a, long_a) & is_valid_coordinate(lat_b, long_b)
    return F.when(
        is_valid, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    )


def distance_from_home_km() -> Column:
    """Return the distance between the cardholder's home and the merchant location."""
    return haversine_km(
        F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long")
    )


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    """Return whether the latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & long.between(-180, 180)
