"""Batch transformations of stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table


def normalise(records: DataFrame) -> DataFrame:
    """Lower-case the label (full Unicode mapping, no locale rules, no trimming)
    and double the value; nulls stay null."""
    return records.select(
        "record_offset", "batch_no", "id", F.lower("label").alias("label"), (F.col("value") * 2).alias("value")
    )


def normalise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stream record with its label lower-cased and its value doubled."""
    return normalise(read_table(spark, data_dir, "stream_records"))
