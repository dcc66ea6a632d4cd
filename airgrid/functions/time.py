"""Time parsing and calendar expressions.

Times are stored as ``timestamp_ntz`` holding UTC wall time.  Parsing does not
depend on the session time zone: the local part is read as a wall time and any
offset in the text is subtracted explicitly.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date and time with an optional 'T' or space separator, optional
# fraction and an optional 'Z' or +HH:MM / +HHMM / +HH offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)"
    r"(Z|z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?$"
)


def _c(col):
    return F.col(col) if isinstance(col, str) else col


# The shape of nearly every time: date, 'T' or space, hh:mm:ss, then nothing or 'Z'.
PLAIN_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$"


def _any_shape(text: Column) -> Column:
    """Parse of any accepted ISO 8601 shape (offsets, fractions, no seconds, date only)."""
    local = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 1)
    zone = F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, 2)
    # +05, +0530 and +05:30 all become hhmm; no zone and Z become 0000.
    hhmm = F.rpad(F.replace(F.substring(zone, 2, 5), F.lit(":"), F.lit("")), 4, "0").cast("int")
    minutes = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1)) * (hhmm - F.floor(hhmm / 100).cast("int") * 40)
    return local.try_cast("timestamp_ntz") - F.make_dt_interval(mins=minutes)


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse ISO 8601 text to a UTC ``timestamp_ntz``; invalid or null text gives null.

    Plain UTC times take a cheap path (``CASE`` evaluates one branch).  Both paths
    are kept short: Spark repeats them in every test and filter on the time, and the
    JVM only interprets generated methods above 8,000 bytes, which is many times slower.
    """
    text = _c(col)
    plain = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(text.rlike(PLAIN_UTC_PATTERN), plain).otherwise(_any_shape(text))


def parse_time(col: Column | str, time_format: str | None = None) -> Column:
    """Parse text in one of Spark's datetime patterns to a UTC ``timestamp_ntz``; invalid or null text gives null.

    Without a pattern the text is ISO 8601.  A pattern without a zone is taken as
    UTC, and one with a zone or offset is converted to it, whatever the session's zone.
    """
    if time_format is None:
        return parse_iso_timestamp(col)
    text, pattern = _c(col), time_format
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", time_format)):
        text, pattern = F.concat(text, F.lit(" +0000")), f"{time_format} Z"
    seconds = F.unix_micros(F.try_to_timestamp(text, F.lit(pattern))) / F.lit(1_000_000).cast("decimal(7,0)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def time_is_invalid(col: Column | str, time_format: str | None = None) -> Column:
    """True when the text is present but is not a valid time."""
    text = _c(col)
    return text.isNotNull() & parse_time(text, time_format).isNull()


def iso_time_is_invalid(col: Column | str) -> Column:
    """True when the text is present but is not a valid ISO 8601 time."""
    return time_is_invalid(col)


def weekend_flag(ts: Column | str) -> Column:
    """Saturday or Sunday (UTC); false for a null time."""
    return F.coalesce(F.weekday(_c(ts)) >= 5, F.lit(False))


def calendar_parts(ts: Column | str, names=("YEAR", "MONTH", "DAY", "HOUR")) -> list[Column]:
    """Year, month, day of month and hour of a time, as int columns."""
    t = _c(ts)
    y, m, d, h = names
    return [
        F.year(t).cast("int").alias(y),
        F.month(t).cast("int").alias(m),
        F.dayofmonth(t).cast("int").alias(d),
        F.hour(t).cast("int").alias(h),
    ]


def hour_start(ts: Column | str) -> Column:
    """The time truncated to the hour, kept as ``timestamp_ntz`` (no time-zone conversion)."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
