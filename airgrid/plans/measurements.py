"""Jobs over the cleaned measurement table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import measurements as m
from airgrid.session import new_run_dir
from airgrid.sources.tables import read_table


def raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "air_readings"), read_table(spark, data_dir, "traffic_counts")


def measurements_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined measurements as a lazy plan (no write)."""
    air, traffic = raw_feeds(spark, data_dir)
    return m.combine_measurements(air, traffic)


def clean_air(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Air-quality feed alone, cleaned one row per valid input row.

    Rejected rows are written to ``quarantine`` under ``out_dir``.
    """
    raw = read_table(spark, data_dir, "air_readings")
    m.write_quarantine(m.quarantine_air(raw), f"{out_dir or new_run_dir(spark, 'air')}/quarantine", mode="overwrite")
    return m.clean_air(raw)


def clean_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Road-traffic feed alone, four measurement rows per valid counter row.

    Rejected rows are written to ``quarantine`` under ``out_dir``.
    """
    raw = read_table(spark, data_dir, "traffic_counts")
    m.write_quarantine(
        m.quarantine_traffic(raw), f"{out_dir or new_run_dir(spark, 'traffic')}/quarantine", mode="overwrite"
    )
    return m.clean_traffic(raw)


def combined_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean both feeds, write measurements (by YEAR/MONTH) and the quarantine,
    and return the written measurement table."""
    out = out_dir or new_run_dir(spark, "measurements")
    air, traffic = raw_feeds(spark, data_dir)
    m.write_measurements(m.combine_measurements(air, traffic), f"{out}/measurements", mode="overwrite")
    m.write_quarantine(m.quarantine(air, traffic), f"{out}/quarantine", mode="overwrite")
    return m.read_measurements(spark, f"{out}/measurements")


def measurements_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten measurements by source file, line and parameter."""
    return m.preview(measurements_frame(spark, data_dir))


def serving_table_load(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                       mode: str = "append") -> DataFrame:
    """Shape the measurements into the serving table, append (or overwrite) them,
    log the rows written and return the table."""
    import logging

    from airgrid.operators.serving import shape_serving, write_serving

    path = table_dir or new_run_dir(spark, "serving-table")
    written = write_serving(shape_serving(measurements_frame(spark, data_dir)), path, mode)
    logging.getLogger("airgrid").info("serving table: %d rows written (%s)", written, mode)
    return spark.read.parquet(path)


SERVING_TABLE_LOAD_SQL = f"""
SELECT DTM_UTC AS dtm_utc, LOCAL AS name, LATITUDE AS latitude, LONGITUDE AS longitude,
  PARAMETRO AS parameter_name, UNIDADE AS unit, VALOR AS value, Type AS sensor_type,
  DTM_UTC AS datetime, CAST(hour(DTM_UTC) AS INTEGER) AS hour, CAST(day(DTM_UTC) AS INTEGER) AS day,
  CAST(month(DTM_UTC) AS INTEGER) AS month, CAST(year(DTM_UTC) AS INTEGER) AS year,
  coalesce(isodow(DTM_UTC) >= 6, false) AS is_weekend
FROM ({m.COMBINED_MEASUREMENTS_SQL}) c"""
