"""Single steps of the batch and star flows as jobs of their own.

Each returns the intermediate table a step produces, over the whole input,
so a step can be inspected, tested or reused: one dimension of a full build,
a batch's members looked up in the stored star, facts with resolved keys, the
facts a load would add, the stored id maxima and the per-row vehicle totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.time import parse_iso_timestamp
from airgrid.functions.values import count_or_null
from airgrid.operators import warehouse as wh
from airgrid.operators.ids import assign_dense_ids
from airgrid.operators.measurements import VEHICLE_TOTALS
from airgrid.operators.readings import deduplicated_measurements
from airgrid.plans.measurements import measurements_frame
from airgrid.plans.warehouse import stored_tables, stored_warehouse
from airgrid.sources.tables import read_table


def _dimension(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    dim = next(d for d in wh.DIMENSIONS if d.table == table)
    members = wh.MEMBER_BUILDERS[table](measurements_frame(spark, data_dir))
    return wh._finish(dim, assign_dense_ids(members, dim.natural_key, dim.id_col))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location members of the measurements numbered 1..n in natural-key order."""
    return _dimension(spark, data_dir, wh.LOCATION)


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed timestamps numbered 1..n, with their calendar parts."""
    return _dimension(spark, data_dir, wh.DATETIME)


def dim_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter members (name, unit, type) numbered 1..n."""
    return _dimension(spark, data_dir, wh.PARAMETER)


def fact_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of a full build, without writing anything."""
    return wh.build_star(measurements_frame(spark, data_dir))[wh.FACTS]


def dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch location members with the lowest matching stored id, null when unseen."""
    dim = next(d for d in wh.DIMENSIONS if d.table == wh.LOCATION)
    batch = wh.location_members(measurements_frame(spark, data_dir))
    stored = read_table(spark, data_dir, "star_location")
    known = stored.groupBy(*dim.natural_key).agg(F.min(dim.id_col).alias("_id"))
    renamed = known.select("_id", *[F.col(k).alias(f"_{k}") for k in dim.natural_key])
    cond = wh.null_safe_on(batch, renamed, dim.natural_key, [f"_{k}" for k in dim.natural_key])
    return batch.join(renamed, cond, "left").select(F.col("_id").alias(dim.id_col), *dim.natural_key)


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch location members with ids: stored ids reused, unseen members max+1.. (nothing written)."""
    dim = next(d for d in wh.DIMENSIONS if d.table == wh.LOCATION)
    batch = wh.location_members(measurements_frame(spark, data_dir))
    members, _ = wh.resolve_members(batch, read_table(spark, data_dir, "star_location"), dim)
    return members


def resolve_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch facts with their three member ids resolved against the stored star."""
    facts, _ = wh.batch_facts_with_ids(stored_warehouse(spark, data_dir), measurements_frame(spark, data_dir))
    return facts


def new_facts_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch facts whose key is not yet stored: what an incremental load appends."""
    stored = read_table(spark, data_dir, "star_facts").select(*wh.FACT_KEY)
    return resolve_star_keys(spark, data_dir).join(stored, wh.FACT_KEY, "left_anti")


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facts a load of the measurements would add (0 when none)."""
    return new_facts_anti_join(spark, data_dir).agg(F.count(F.lit(1)).alias("facts_added"))


def max_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest stored id of each dimension, 0 for an empty one."""
    parts = []
    for name, table in stored_tables(spark, data_dir).items():
        if name == wh.FACTS:
            continue
        dim = next(d for d in wh.DIMENSIONS if d.table == name)
        parts.append(table.agg(F.lit(name).alias("table_name"),
                               F.coalesce(F.max(dim.id_col), F.lit(0)).cast("long").alias("max_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One measurement per natural key: greatest source file, then lowest line, null values kept."""
    return deduplicated_measurements(measurements_frame(spark, data_dir))


def two_way_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw traffic row, both directions summed for each vehicle class (null if either is missing)."""
    raw = read_table(spark, data_dir, "traffic_counts")
    return raw.select(
        "source_file", "line_number", "LOCAL", parse_iso_timestamp("DTM_UTC").alias("DTM_UTC"),
        *[(count_or_null(a) + count_or_null(b)).alias(name) for name, a, b in VEHICLE_TOTALS],
    )


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

def _sql():
    from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL
    return COMBINED_MEASUREMENTS_SQL


KEEP_FIRST_PER_KEY_SQL = f"""
SELECT DTM_UTC, LOCAL, LATITUDE, LONGITUDE, Type, PARAMETRO, UNIDADE, VALOR, YEAR, MONTH, DAY, HOUR, is_weekend,
       source_file, line_number
FROM (SELECT *, row_number() OVER (PARTITION BY DTM_UTC, LOCAL, LATITUDE, LONGITUDE, Type, PARAMETRO, UNIDADE
                                   ORDER BY source_file DESC, line_number) AS _rn
      FROM ({_sql()}) m WHERE DTM_UTC IS NOT NULL) k
WHERE _rn = 1"""

_LOC_MEMBERS = (f"SELECT DISTINCT LOCAL AS name, LATITUDE AS latitude, LONGITUDE AS longitude, Type AS sensor_type "
                f"FROM ({_sql()}) m")
_KNOWN = ("SELECT name, latitude, longitude, sensor_type, min(location_id) AS _id FROM star_location "
          "GROUP BY name, latitude, longitude, sensor_type")
_MATCH = " AND ".join(f"b.{c} IS NOT DISTINCT FROM k.{c}" for c in ["name", "latitude", "longitude", "sensor_type"])

DIMENSION_LOOKUP_SQL = f"""
SELECT k._id AS location_id, b.name, b.latitude, b.longitude, b.sensor_type
FROM ({_LOC_MEMBERS}) b LEFT JOIN ({_KNOWN}) k ON {_MATCH}"""

UPSERT_DIMENSION_SQL = f"""
SELECT coalesce(_id, (SELECT coalesce(max(location_id), 0) FROM star_location)
         + row_number() OVER (PARTITION BY _id IS NULL ORDER BY name NULLS FIRST, latitude NULLS FIRST,
                              longitude NULLS FIRST, sensor_type NULLS FIRST)) AS location_id,
       name, latitude, longitude, sensor_type
FROM ({DIMENSION_LOOKUP_SQL.replace("k._id AS location_id", "k._id AS _id")}) l"""


def _load_count_sql():
    from airgrid.operators.warehouse import star_incremental_load_sql
    return f"SELECT count(*) AS facts_added FROM ({star_incremental_load_sql(_sql())}) f"


LOAD_ROW_COUNT_SQL = _load_count_sql()

MAX_SURROGATE_ID_SQL = """
SELECT 'Location' AS table_name, CAST(coalesce(max(location_id), 0) AS BIGINT) AS max_id FROM star_location
UNION ALL SELECT 'Datetime', CAST(coalesce(max(datetime_id), 0) AS BIGINT) FROM star_datetime
UNION ALL SELECT 'Parameter', CAST(coalesce(max(parameter_id), 0) AS BIGINT) FROM star_parameter"""


def _two_way_sql():
    from airgrid.operators.measurements import _duck_count, _duck_ts
    totals = ", ".join(f"{_duck_count(a)} + {_duck_count(b)} AS \"{n}\"" for n, a, b in VEHICLE_TOTALS)
    return f"SELECT source_file, line_number, LOCAL, {_duck_ts('DTM_UTC')} AS DTM_UTC, {totals} FROM traffic_counts"


TWO_WAY_TOTALS_SQL = _two_way_sql()
