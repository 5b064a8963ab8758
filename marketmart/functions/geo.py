"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between points given in degrees; null if any input is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lng_b - lng_a)
    # Clamp to 1: for antipodal points, rounding error can push the value outside asin's domain.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
