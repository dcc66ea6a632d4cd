"""Geographic expressions: distances and city boxes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# City bounding boxes as (code, min latitude, max latitude, min longitude,
# max longitude); bounds are inclusive.
CITY_BOXES = [
    ("PRT_porto", 41.1150, 41.2100, -8.6890, -8.5400),
    ("PRT_lisbon", 38.6914, 38.8070, -9.2308, -9.0921),
]


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between points given in degrees.

    The asin argument is clamped to 1 with ``when`` so rounding cannot give NaN,
    while a null input still gives null.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2.0 * radius_km) * F.asin(clamped)


def planar_radian_distance(lat1, lon1, lat2, lon2) -> Column:
    """sqrt(dlat^2 + dlon^2) with the differences in radians (no cos(lat) factor)."""
    dlat = F.radians(_c(lat2)) - F.radians(_c(lat1))
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    return F.sqrt(dlat * dlat + dlon * dlon)


def city_of(lat, lon) -> Column:
    """City code of the first box containing the point, else null."""
    lat_c, lon_c = _c(lat), _c(lon)
    expr = None
    for code, lat_min, lat_max, lon_min, lon_max in CITY_BOXES:
        cond = lat_c.between(lat_min, lat_max) & lon_c.between(lon_min, lon_max)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr
