"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.identifiers import as_column

# The Earth's radius and the conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between points given in degrees, or null unless all coordinates are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = (
        F.radians(as_column(coordinate)) for coordinate in (lat1, lon1, lat2, lon2)
    )
    h = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(lon2 - lon1)
    # Rounding error can push h just outside [0, 1]; a NaN or infinite coordinate makes it NaN.
    clamped_h = (
        F.when(h < 0, 0.0).when(h <= 1, h).when(~F.isnan(h) & h.isNotNull(), 1.0)
    )
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped_h)) * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
