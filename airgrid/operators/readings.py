"""Deduplicated readings: one measurement per natural key.

A measurement key is (DTM_UTC, LOCAL, LATITUDE, LONGITUDE, Type, PARAMETRO,
UNIDADE), nulls equal to nulls.  When a key arrives more than once (late files
resending a reading, files landed twice) the row from the greatest source_file
wins, then the lowest line_number, even when its value is null.

The choice is made with one aggregation keyed on the measurement key: ``max``
of a struct whose leading fields are the ordering (Spark runs it sort-based,
since the buffer is a struct).  Partial maxima are combined map-side before
the shuffle, so repeated keys never travel twice and a hot key costs no more
than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.time import calendar_parts, hour_start, weekend_flag

MEASUREMENT_KEY = ["DTM_UTC", "LOCAL", "LATITUDE", "LONGITUDE", "Type", "PARAMETRO", "UNIDADE"]


def times_last(df: DataFrame, keys: list[str]) -> list[str]:
    """``keys`` in an order that puts alike rows side by side when they are sorted for grouping."""
    return sorted(keys, key=lambda k: df.schema[k].dataType.typeName() == "timestamp_ntz")


def winner_struct(*payload: str) -> Column:
    """Struct ordered so that ``max`` picks the greatest source_file, then the lowest line."""
    return F.struct(
        F.col("source_file").alias("_file"),
        (-F.col("line_number").cast("long")).alias("_neg_line"),
        *[F.col(c) for c in payload],
    )


def keep_first_value(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per ``keys`` with the ``value`` of the winning row (greatest source_file,
    then lowest line_number).  The aggregation buffer holds only file, line and value."""
    won = df.groupBy(*times_last(df, keys)).agg(
        F.max(F.struct(F.col("source_file"), (-F.col("line_number")).alias("_neg_line"), F.col(value))).alias("_w")
    )
    return won.select(
        *keys, F.col(f"_w.{value}").alias(value), F.col("_w.source_file").alias("source_file"),
        (-F.col("_w._neg_line")).cast("int").alias("line_number"),
    )


def deduplicated_measurements(measurements: DataFrame) -> DataFrame:
    """Measurements with a time, one per key, null values kept.

    Calendar columns are functions of the key's time, so they are recomputed
    after the aggregation instead of being carried through it.
    """
    timed = measurements.where(F.col("DTM_UTC").isNotNull())
    won = keep_first_value(timed, MEASUREMENT_KEY, "VALOR")
    return won.select(*MEASUREMENT_KEY, "VALOR", *calendar_parts("DTM_UTC"),
                      weekend_flag("DTM_UTC").alias("is_weekend"), "source_file", "line_number")


def readings(measurements: DataFrame, sensor_type: str | None = None) -> DataFrame:
    """Deduplicated measurements with a value, plus ``hour_start`` and ``reading_date``.

    ``sensor_type`` filters before the shuffle, so the filter reaches the scan side.
    """
    src = measurements if sensor_type is None else measurements.where(F.col("Type") == sensor_type)
    return (
        deduplicated_measurements(src)
        .where(F.col("VALOR").isNotNull())
        .withColumn("hour_start", hour_start("DTM_UTC"))
        .withColumn("reading_date", F.to_date("DTM_UTC"))
    )


def readings_sql(measurements_sql: str, type_filter: str = "TRUE") -> str:
    """DuckDB text of :func:`readings` over a measurements query."""
    return f"""
SELECT *, date_trunc('hour', DTM_UTC) AS hour_start, CAST(DTM_UTC AS DATE) AS reading_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY DTM_UTC, LOCAL, LATITUDE, LONGITUDE, Type, PARAMETRO, UNIDADE
    ORDER BY source_file DESC, line_number ASC) AS _rn
  FROM ({measurements_sql}) m0
  WHERE DTM_UTC IS NOT NULL AND ({type_filter})
) m1
WHERE _rn = 1 AND VALOR IS NOT NULL
"""
