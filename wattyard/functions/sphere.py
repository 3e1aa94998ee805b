"""Coordinates and distances on a spherical earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance. Swapping the endpoints gives exactly the same double."""
    sin_half_dlat = F.sin(
        F.radians(as_column(to_latitude) - as_column(from_latitude)) / 2
    )
    sin_half_dlng = F.sin(
        F.radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlng * sin_half_dlng
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.asin(chord_km / (2 * EARTH_RADIUS_KM))


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z``, continuous across the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lng_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lng_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lng_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }
