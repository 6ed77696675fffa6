"""Geospatial expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def valid_coordinates_sql(latitude: str, longitude: str) -> str:
    """Build a SQL predicate that rejects null, NaN and out-of-range coordinates."""
    return f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"


def great_circle_km(lat1: str, long1: str, lat2: str, long2: str) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null, NaN or out of range."""
    is_valid = (
        f"{valid_coordinates_sql(lat1, long1)} AND {valid_coordinates_sql(lat2, long2)}"
    )
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({long2} - {long1}) / 2), 2)"
    )
    return F.expr(
        f"CASE WHEN {is_valid} THEN 2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))) END"
    )


def degree_cell(coordinate: str) -> Column:
    """Floor a coordinate to a whole degree. Return null if it is null, NaN or outside [-180, 180]."""
    return F.when(F.abs(coordinate) <= 180, F.floor(coordinate).cast("int"))
