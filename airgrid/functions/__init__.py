"""Column builders: pure functions from Columns to Columns, all JVM-side."""

from airgrid.functions.text import strip_unicode_whitespace, UNICODE_WHITESPACE
from airgrid.functions.time import (
    parse_iso_timestamp,
    iso_time_is_invalid,
    parse_time,
    time_is_invalid,
    calendar_parts,
    weekend_flag,
    hour_start,
)
from airgrid.functions.values import (
    MISSING_VALUE_TOKENS,
    parse_reading_value,
    reading_value_is_invalid,
    reading_value_is_missing,
    count_or_null,
)
from airgrid.functions.geo import (
    EARTH_RADIUS_KM,
    haversine_km,
    planar_radian_distance,
    CITY_BOXES,
    city_of,
)

__all__ = [
    "strip_unicode_whitespace",
    "UNICODE_WHITESPACE",
    "parse_iso_timestamp",
    "iso_time_is_invalid",
    "parse_time",
    "time_is_invalid",
    "calendar_parts",
    "weekend_flag",
    "hour_start",
    "MISSING_VALUE_TOKENS",
    "parse_reading_value",
    "reading_value_is_invalid",
    "reading_value_is_missing",
    "count_or_null",
    "EARTH_RADIUS_KM",
    "haversine_km",
    "planar_radian_distance",
    "CITY_BOXES",
    "city_of",
]
