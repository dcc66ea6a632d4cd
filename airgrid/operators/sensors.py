"""The registry of sensors: one row per sensor, however its name was spelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airgrid.functions.text import strip_unicode_whitespace
from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL, _duck_strip


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode normalisation form C, in which equal letters have equal codes."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def named_spellings(measurements: DataFrame) -> DataFrame:
    """One row per type and exact spelling: its registry ``name``, time span and latest position.

    Rows are reduced to spellings first, so names are normalised once per
    spelling and not once per reading.
    """
    place = F.struct("DTM_UTC", "source_file", (-F.col("line_number")).alias("line"), "LATITUDE", "LONGITUDE")
    positioned = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    spelled = measurements.where(F.col("DTM_UTC").isNotNull() & F.col("LOCAL").isNotNull()).groupBy("Type", "LOCAL").agg(
        F.min("DTM_UTC").alias("first_seen"), F.max("DTM_UTC").alias("last_seen"), F.max(F.when(positioned, place)).alias("place")
    )
    return spelled.withColumn("name", strip_unicode_whitespace(composed("LOCAL")))


def sensor_registry(spellings: DataFrame) -> DataFrame:
    """One row per sensor from the rows of :func:`named_spellings`, with its current position."""
    merged = spellings.groupBy("Type", "name").agg(
        F.count("*").alias("spellings"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max("place").alias("place"),
    )
    return merged.select(
        "Type", "name", "spellings", "first_seen", "last_seen",
        F.col("place.LATITUDE").alias("latitude"), F.col("place.LONGITUDE").alias("longitude"),
    )


SENSOR_REGISTRY_SQL = f"""
SELECT Type, name, count(DISTINCT LOCAL) AS spellings, min(DTM_UTC) AS first_seen, max(DTM_UTC) AS last_seen,
  first(LATITUDE ORDER BY DTM_UTC DESC, source_file DESC, line_number)
    FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS latitude,
  first(LONGITUDE ORDER BY DTM_UTC DESC, source_file DESC, line_number)
    FILTER (WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS longitude
FROM (SELECT *, {_duck_strip('nfc_normalize(LOCAL)')} AS name FROM ({COMBINED_MEASUREMENTS_SQL}) m
      WHERE DTM_UTC IS NOT NULL AND LOCAL IS NOT NULL) n
GROUP BY Type, name"""
