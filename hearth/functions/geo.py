"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Fixed city-centre point used for the distance-to-centre feature.
CITY_CENTRE = (53.3498053, -6.2603097)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km (earth radius 6371); NULL when any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # clamp rounding noise into [0, 1]; a NULL input must stay NULL (greatest and
    # least would skip it and answer 0)
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def km_to_city_centre(lat: Column, lon: Column) -> Column:
    return haversine_km(lat, lon, F.lit(CITY_CENTRE[0]), F.lit(CITY_CENTRE[1]))
