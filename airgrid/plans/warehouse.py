"""Star-schema jobs: full build, incremental load, reporting views and checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import corrections as fixes
from airgrid.operators import warehouse as wh
from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL
from airgrid.plans.measurements import measurements_frame
from airgrid.session import new_run_dir
from airgrid.sources.tables import read_table, table_path

log = logging.getLogger("airgrid")

STORED_TABLES = {
    wh.LOCATION: "star_location",
    wh.DATETIME: "star_datetime",
    wh.PARAMETER: "star_parameter",
    wh.FACTS: "star_facts",
}


def stored_warehouse(spark: SparkSession, data_dir: str) -> wh.Warehouse:
    """The stored star as a read-only warehouse over ``star_*.parquet`` tables."""
    return wh.Warehouse(spark, paths={name: table_path(data_dir, t) for name, t in STORED_TABLES.items()})


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, t) for name, t in STORED_TABLES.items()}


def star_full_build(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                    csv_dir: str | None = None) -> DataFrame:
    """Build Location, Datetime, Parameter and Fact_Measurements from the measurements,
    replacing any earlier star; return the fact table."""
    root = warehouse_dir or new_run_dir(spark, "star")
    warehouse = wh.Warehouse(spark, root)
    wh.write_star(warehouse, wh.build_star(measurements_frame(spark, data_dir)), csv_dir)
    return warehouse.table(wh.FACTS)


def star_incremental_load(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Load the measurements of ``data_dir`` into the star at ``warehouse_dir``;
    return the facts this run appended."""
    warehouse = wh.Warehouse(spark, warehouse_dir)
    result = wh.load_incremental(warehouse, measurements_frame(spark, data_dir))
    log.info("star load: %s", result.report())
    return result.new_facts


def stored_fact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts whose key is already stored with another value."""
    return wh.stored_conflicts(stored_warehouse(spark, data_dir), measurements_frame(spark, data_dir))


def late_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts that a later correction file would change, with old and new value."""
    return fixes.late_corrections(stored_warehouse(spark, data_dir), measurements_frame(spark, data_dir))


def star_correction_load(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Bring the corrections among the measurements of ``data_dir`` into the star at
    ``warehouse_dir``; return its fact table.  Replaced values go to ``Fact_Corrections``."""
    warehouse = wh.Warehouse(spark, warehouse_dir)
    changed = fixes.apply_corrections(warehouse, fixes.late_corrections(warehouse, measurements_frame(spark, data_dir)))
    log.info("correction load: %d facts changed", changed)
    return warehouse.table(wh.FACTS)


LATE_FACT_CORRECTIONS_SQL = fixes.late_fact_corrections_sql(COMBINED_MEASUREMENTS_SQL)


def fact_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts with their location, time and parameter."""
    t = stored_tables(spark, data_dir)
    return wh.fact_wide_view(t[wh.LOCATION], t[wh.DATETIME], t[wh.PARAMETER], t[wh.FACTS])


def monthly_parameter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fact counts and mean values per parameter."""
    return wh.monthly_parameter_stats(fact_wide_view(spark, data_dir))


def star_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated primary keys and over-long text in the stored star."""
    names = {wh.LOCATION: "star_location", wh.DATETIME: "star_datetime", wh.PARAMETER: "star_parameter", wh.FACTS: "star_facts"}
    return wh.key_problems(stored_tables(spark, data_dir)).replace(names, subset=["table_name"])


def star_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts naming a member that does not exist."""
    t = stored_tables(spark, data_dir)
    return wh.orphan_facts(t[wh.LOCATION], t[wh.DATETIME], t[wh.PARAMETER], t[wh.FACTS])


def star_cascade_delete(spark: SparkSession, warehouse_dir: str, location_ids: DataFrame | None = None) -> DataFrame:
    """Delete locations (default: every road-traffic location) with their facts and distances."""
    warehouse = wh.Warehouse(spark, warehouse_dir)
    if location_ids is None:
        location_ids = warehouse.table(wh.LOCATION).where(F.col("sensor_type") == "ROAD TRAFFIC").select(
            "location_id"
        )
    return wh.cascade_delete(warehouse, location_ids)
