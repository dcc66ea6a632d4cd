"""A star schema of Parquet tables: full build, incremental load and checks.

Tables live in one folder, one sub-folder per table: ``Location``,
``Datetime``, ``Parameter``, ``Fact_Measurements`` and ``Distance``.

Members are matched null-safely and exactly (``<=>``): a reading without a unit
still finds its parameter, and coordinates are never rounded.  Joins from the
facts to the dimensions are plain equi-joins; adaptive execution broadcasts a
dimension when its measured size is under the broadcast threshold and falls
back to a shuffle join when it is not.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.time import weekend_flag
from airgrid.operators.ids import assign_dense_ids, max_id
from airgrid.operators.readings import MEASUREMENT_KEY, keep_first_value
from airgrid import session
from airgrid.session import ensure_checkpoint_dir, materialise, path_exists, splits_up_to
from airgrid.sources.tables import (
    CORRECTION_SCHEMA,
    DATETIME_SCHEMA,
    DISTANCE_SCHEMA,
    FACT_SCHEMA,
    LOCATION_SCHEMA,
    PARAMETER_SCHEMA,
)

LOCATION = "Location"
DATETIME = "Datetime"
PARAMETER = "Parameter"
FACTS = "Fact_Measurements"
DISTANCE = "Distance"
CORRECTIONS = "Fact_Corrections"

SCHEMAS = {
    LOCATION: LOCATION_SCHEMA,
    DATETIME: DATETIME_SCHEMA,
    PARAMETER: PARAMETER_SCHEMA,
    FACTS: FACT_SCHEMA,
    DISTANCE: DISTANCE_SCHEMA,
    CORRECTIONS: CORRECTION_SCHEMA,
}
PRIMARY_KEYS = {
    LOCATION: ["location_id"],
    DATETIME: ["datetime_id"],
    PARAMETER: ["parameter_id"],
    FACTS: ["datetime_id", "location_id", "parameter_id"],
    DISTANCE: ["air_id", "traffic_id"],
}
FACT_KEY = PRIMARY_KEYS[FACTS]
MAX_TEXT_LENGTH = 68
# Sensor tables take few bytes a row.  A split of Spark's usual size holds tens of
# millions of measurements, more than one task can sort in memory.
BATCH_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Dimension:
    table: str
    id_col: str
    natural_key: list[str]          # columns of the dimension table, in id order
    measurement_cols: list[str]     # the matching measurement columns


DIMENSIONS = [
    Dimension(LOCATION, "location_id", ["name", "latitude", "longitude", "sensor_type"],
              ["LOCAL", "LATITUDE", "LONGITUDE", "Type"]),
    Dimension(DATETIME, "datetime_id", ["datetime"], ["DTM_UTC"]),
    Dimension(PARAMETER, "parameter_id", ["parameter_name", "unit", "type"],
              ["PARAMETRO", "UNIDADE", "Type"]),
]


class Warehouse:
    """Star tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.paths = dict(paths or {})

    def path(self, table: str) -> str:
        if table in self.paths:
            return self.paths[table]
        if self.root is None:
            raise KeyError(f"no location for table {table}")
        return f"{self.root}/{table}"

    def exists(self, name: str) -> bool:
        self.finish_replacements()
        return path_exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        self.finish_replacements()
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def write(self, name: str, df: DataFrame, mode: str, path: str | None = None) -> None:
        cols = [f.name for f in SCHEMAS[name].fields]
        df.select(*[F.col(c).cast(SCHEMAS[name][c].dataType) for c in cols]).write.mode(mode).parquet(
            path or self.path(name)
        )

    def replace(self, name: str, df: DataFrame, records: dict[str, DataFrame] | None = None) -> None:
        """Replace a table by ``df``, which may be derived from the table itself.

        The new contents are written beside the old, which are then renamed to
        ``<table>.old-<run>`` and kept.  A run that stops before that rename leaves
        the table as it was; after it, the next access completes the replacement.
        ``records`` are rows to append to other tables if the replacement happens,
        and only then.
        """
        if not self.exists(name):
            raise ValueError(f"no table {name} to replace")
        run = uuid.uuid4().hex[:12]
        for table, rows in {**(records or {}), name: df}.items():
            self.write(table, rows, "errorifexists", f"{self.path(table)}.new-{run}")
        session.move(self.spark, self.path(name), f"{self.path(name)}.old-{run}")
        self.finish_replacements()

    def finish_replacements(self) -> None:
        """Move the new contents and records of replaced tables to their place, if a run left them."""
        if self.root is None:
            return
        staged = session.paths_like(self.spark, f"{self.root}/*.new-*")
        replaced = session.paths_like(self.spark, f"{self.root}/*.old-*") if staged else []
        tables = {path.rsplit(".old-", 1)[1]: path.rsplit(".old-", 1)[0] for path in replaced}
        for path in staged:
            table, run = path.rsplit(".new-", 1)
            if run in tables:
                session.move(self.spark, path, table if table == tables[run] else f"{table}/run={run}")

    def append(self, name: str, df: DataFrame) -> None:
        self.write(name, df, "append")

    def restore_from(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Initialise the warehouse from existing tables (e.g. a backup), replacing it."""
        for name, df in tables.items():
            self.write(name, df, "overwrite")
        return self


# ---------------------------------------------------------------- members

def location_members(measurements: DataFrame) -> DataFrame:
    return measurements.select(
        F.col("LOCAL").alias("name"), F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"), F.col("Type").alias("sensor_type"),
    ).distinct()


def datetime_members(measurements: DataFrame) -> DataFrame:
    return measurements.select(F.col("DTM_UTC").alias("datetime")).distinct()


def parameter_members(measurements: DataFrame) -> DataFrame:
    return measurements.select(
        F.col("PARAMETRO").alias("parameter_name"), F.col("UNIDADE").alias("unit"),
        F.col("Type").alias("type"),
    ).distinct()


MEMBER_BUILDERS = {LOCATION: location_members, DATETIME: datetime_members, PARAMETER: parameter_members}


def with_calendar(datetimes: DataFrame) -> DataFrame:
    t = F.col("datetime")
    return datetimes.select(
        "datetime_id", "datetime",
        F.hour(t).cast("int").alias("hour"), F.dayofmonth(t).cast("int").alias("day"),
        F.month(t).cast("int").alias("month"), F.year(t).cast("int").alias("year"),
        weekend_flag(t).alias("is_weekend"),
    )


def _finish(dim: Dimension, numbered: DataFrame) -> DataFrame:
    if dim.table == DATETIME:
        return with_calendar(numbered)
    cols = [f.name for f in SCHEMAS[dim.table].fields]
    return numbered.select(*cols)


def null_safe_on(left: DataFrame, right: DataFrame, left_cols: list[str], right_cols: list[str]):
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


# ---------------------------------------------------------------- facts

def batch_facts(measurements: DataFrame) -> DataFrame:
    """One measurement per natural key (greatest source_file, then lowest line)."""
    return keep_first_value(measurements, MEASUREMENT_KEY, "VALOR").drop("source_file", "line_number")


def stored_batch_facts(measurements: DataFrame) -> DataFrame:
    """:func:`batch_facts` written once, from splits that a task can sort without spilling."""
    with splits_up_to(measurements.sparkSession, BATCH_SPLIT_BYTES):
        return materialise(batch_facts(measurements), "star-batch")


def attach_member_ids(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Measurements with the ids of their three members, by null-safe joins; those without a member are left out."""
    out = facts
    # The table of times is the longest and may need a shuffle: by then the
    # texts of the other members are replaced by their ids.
    for dim in sorted(DIMENSIONS, key=lambda d: d.table == DATETIME):
        m = members[dim.table].select(dim.id_col, *dim.natural_key)
        renamed = m.select(dim.id_col, *[F.col(k).alias(f"_{k}") for k in dim.natural_key])
        cond = null_safe_on(out, renamed, dim.measurement_cols, [f"_{k}" for k in dim.natural_key])
        out = out.join(renamed, cond, "inner").drop(*[f"_{k}" for k in dim.natural_key])
    return out


def resolve_fact_ids(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Deduplicated measurements as rows of the fact table."""
    return attach_member_ids(facts, members).select(*FACT_KEY, F.col("VALOR").alias("value"), F.col("UNIDADE").alias("unit"))


# ---------------------------------------------------------------- full build

def build_star(measurements: DataFrame) -> dict[str, DataFrame]:
    """The four star tables from nothing; ids 1..n in natural-key order."""
    return build_star_from_keyed(stored_batch_facts(measurements))


def build_star_from_keyed(keyed: DataFrame) -> dict[str, DataFrame]:
    """The star from measurements already reduced to one row per natural key.

    Every member occurs in some key, so the dimensions are projections of the
    keyed rows; a caller materialises this narrow table once for all four outputs.
    """
    members = {}
    for dim in DIMENSIONS:
        numbered = assign_dense_ids(MEMBER_BUILDERS[dim.table](keyed), dim.natural_key, dim.id_col)
        members[dim.table] = materialise(_finish(dim, numbered), f"star-{dim.id_col}")
    members[FACTS] = resolve_fact_ids(keyed, members)
    return members


def write_star(warehouse: Warehouse, star: dict[str, DataFrame], csv_dir: str | None = None) -> None:
    """Replace the star tables: dimensions first, then facts; optionally export CSV copies."""
    for name in [LOCATION, DATETIME, PARAMETER, FACTS]:
        warehouse.write(name, star[name], "overwrite")
    if csv_dir:
        for name in [LOCATION, DATETIME, PARAMETER, FACTS]:
            (warehouse.table(name).write.mode("overwrite")
             .option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
             .csv(f"{csv_dir.rstrip('/')}/{name}"))


# ---------------------------------------------------------------- incremental load

def known_members(stored: DataFrame, dim: Dimension) -> DataFrame:
    """The lowest stored id of each member."""
    return stored.groupBy(*dim.natural_key).agg(F.min(dim.id_col).alias(dim.id_col))


def resolve_members(batch_members: DataFrame, stored: DataFrame, dim: Dimension) -> tuple[DataFrame, DataFrame]:
    """Batch members with ids: known members keep their lowest stored id, unseen
    ones get max+1.. in natural-key order.  Returns (all members, new members)."""
    known = known_members(stored, dim).withColumnRenamed(dim.id_col, "_known_id")
    renamed = known.select("_known_id", *[F.col(k).alias(f"_{k}") for k in dim.natural_key])
    cond = null_safe_on(batch_members, renamed, dim.natural_key, [f"_{k}" for k in dim.natural_key])
    matched = batch_members.join(renamed, cond, "left").drop(*[f"_{k}" for k in dim.natural_key])
    unseen = matched.where(F.col("_known_id").isNull()).drop("_known_id")
    new = _finish(dim, assign_dense_ids(unseen, dim.natural_key, dim.id_col, max_id(stored, dim.id_col)))
    old = _finish(dim, matched.where(F.col("_known_id").isNotNull()).withColumnRenamed("_known_id", dim.id_col))
    return old.unionByName(new), new


@dataclass
class LoadResult:
    new_members: dict[str, DataFrame]
    new_facts: DataFrame
    facts_added: int

    def report(self) -> str:
        if self.facts_added == 0:
            return "no new facts"
        return f"{self.facts_added} facts added"


def batch_facts_with_ids(warehouse: Warehouse, measurements: DataFrame,
                         keyed: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Batch facts with member ids, and the unseen members per dimension.

    The resolved members are materialised, so appending the new members to
    the stored dimensions afterwards cannot change them.
    """
    # Materialised once: members and facts below all read the keyed batch.
    keyed = stored_batch_facts(measurements) if keyed is None else keyed
    members, new = {}, {}
    for dim in DIMENSIONS:
        batch = MEMBER_BUILDERS[dim.table](keyed)
        resolved, new[dim.table] = resolve_members(batch, warehouse.table(dim.table), dim)
        members[dim.table] = materialise(resolved, f"star-{dim.id_col}")
    return resolve_fact_ids(keyed, members), new


def load_incremental(warehouse: Warehouse, measurements: DataFrame) -> LoadResult:
    """Append unseen members to each dimension, then unseen facts.

    Stored ids never change and stored fact values are never corrected.  New
    members are materialised before they are appended, and dimensions are
    written before facts, so a rerun, or a rerun after a failed run, adds
    nothing twice.
    """
    facts, new = batch_facts_with_ids(warehouse, measurements)
    for dim in DIMENSIONS:
        warehouse.append(dim.table, new[dim.table])
    stored_keys = warehouse.table(FACTS).select(*FACT_KEY)
    unseen = facts.join(stored_keys, FACT_KEY, "left_anti")
    unseen = materialise(unseen, "star-new-facts")
    added = unseen.count()
    if added:
        warehouse.append(FACTS, unseen)
    return LoadResult(new, unseen, added)


def stored_conflicts(warehouse: Warehouse, measurements: DataFrame) -> DataFrame:
    """Batch facts whose key is stored with a different value (null-safe)."""
    facts, _ = batch_facts_with_ids(warehouse, measurements)
    stored = warehouse.table(FACTS).select(*FACT_KEY, F.col("value").alias("stored_value"))
    joined = facts.join(stored, FACT_KEY, "inner")
    return joined.where(~F.col("value").eqNullSafe(F.col("stored_value"))).select(
        *FACT_KEY, "stored_value", F.col("value").alias("new_value")
    )


# ---------------------------------------------------------------- reporting views

def unique_members(dim_table: DataFrame, id_col: str) -> DataFrame:
    """Dimension rows whose id occurs exactly once.

    Counted with a partial aggregation and kept with a semi-join, so an id
    repeated on many rows is counted map-side rather than gathered in one task.
    """
    once = dim_table.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return dim_table.join(once.select(id_col), id_col, "left_semi")


def fact_wide_view(location: DataFrame, datetime: DataFrame, parameter: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts joined to the single dimension row each id names; ambiguous or orphan facts are left out."""
    loc = unique_members(location, "location_id").select("location_id", "name", "latitude", "longitude", "sensor_type")
    dt = unique_members(datetime, "datetime_id").select("datetime_id", "datetime")
    par = unique_members(parameter, "parameter_id").select(
        "parameter_id", "parameter_name", F.col("unit").alias("parameter_unit")
    )
    return (
        facts.join(dt, "datetime_id").join(loc, "location_id").join(par, "parameter_id")
        .select("datetime", "name", "latitude", "longitude", "sensor_type", "parameter_name",
                "parameter_unit", "value", "unit")
    )


def monthly_parameter_stats(wide: DataFrame) -> DataFrame:
    return wide.groupBy(
        F.year("datetime").cast("int").alias("year"), F.month("datetime").cast("int").alias("month"),
        "sensor_type", "parameter_name",
    ).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.avg("value").alias("mean_value"),
    )


# ---------------------------------------------------------------- constraint checks

def key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary keys, and text longer than 68 code points."""
    parts = []
    for name, df in tables.items():
        pk = PRIMARY_KEYS[name]
        key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in pk])
        grouped = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("occurrences"))
        null_flag = None
        for k in pk:
            null_flag = F.col(k).isNull() if null_flag is None else null_flag | F.col(k).isNull()
        problem = F.when(null_flag, F.lit("null_key")).when(F.col("occurrences") > 1, F.lit("repeated_key"))
        parts.append(
            grouped.select(
                F.lit(name).alias("table_name"), key_text.alias("key_text"), problem.alias("problem"),
                F.lit(None).cast("string").alias("column_name"), "occurrences",
            ).where(F.col("problem").isNotNull())
        )
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        for c in text_cols:
            parts.append(
                df.where(F.char_length(c) > MAX_TEXT_LENGTH)
                .groupBy(key_text.alias("key_text"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .select(F.lit(name).alias("table_name"), "key_text", F.lit("long_text").alias("problem"),
                        F.lit(c).alias("column_name"), "occurrences")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(location: DataFrame, datetime: DataFrame, parameter: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact rows, once per id column, whose id names no dimension row (null included)."""
    parts = []
    for col, dim, id_col in [("datetime_id", datetime, "datetime_id"), ("location_id", location, "location_id"),
                             ("parameter_id", parameter, "parameter_id")]:
        ids = dim.select(F.col(id_col).alias("_id")).distinct()
        parts.append(
            facts.join(ids, facts[col] == ids["_id"], "left_anti").select(
                *FACT_KEY, "value", F.lit(col).alias("missing")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_distances(location: DataFrame, distance: DataFrame) -> DataFrame:
    """Distance pairs that name a missing location, once for each id column that does (null included)."""
    ids = location.select(F.col("location_id").alias("_id")).distinct()
    ends = distance.withColumn("missing", F.explode(F.array(F.lit("air_id"), F.lit("traffic_id"))))
    ends = ends.withColumn("_end", F.when(F.col("missing") == "air_id", F.col("air_id")).otherwise(F.col("traffic_id")))
    return ends.join(ids, F.col("_end") == F.col("_id"), "left_anti").select("air_id", "traffic_id", "distance", "missing")


def cascade_delete(warehouse: Warehouse, location_ids: DataFrame, with_distance: bool = True) -> DataFrame:
    """Delete locations and every fact and distance pair that names one of them.

    ``location_ids`` is a one-column DataFrame of ids.  Returns the fact table
    after the delete.
    """
    ensure_checkpoint_dir(warehouse.spark)
    # Materialised first: the ids may be derived from the table being rewritten.
    doomed = location_ids.select(F.col(location_ids.columns[0]).alias("_id")).distinct().checkpoint(eager=True)
    loc = warehouse.table(LOCATION)
    facts = warehouse.table(FACTS)
    warehouse.replace(LOCATION, loc.join(doomed, loc["location_id"] == doomed["_id"], "left_anti"))
    warehouse.replace(FACTS, facts.join(doomed, facts["location_id"] == doomed["_id"], "left_anti"))
    if with_distance and warehouse.exists(DISTANCE):
        dist = warehouse.table(DISTANCE)
        kept = dist.join(doomed, dist["air_id"] == doomed["_id"], "left_anti")
        kept = kept.join(doomed, kept["traffic_id"] == doomed["_id"], "left_anti")
        warehouse.replace(DISTANCE, kept)
    return warehouse.table(FACTS)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

def _members_sql(measurements_sql: str) -> dict[str, str]:
    return {
        LOCATION: f"SELECT DISTINCT LOCAL AS name, LATITUDE AS latitude, LONGITUDE AS longitude, "
                  f"Type AS sensor_type FROM ({measurements_sql}) m",
        DATETIME: f"SELECT DISTINCT DTM_UTC AS datetime FROM ({measurements_sql}) m",
        PARAMETER: f"SELECT DISTINCT PARAMETRO AS parameter_name, UNIDADE AS unit, Type AS type "
                   f"FROM ({measurements_sql}) m",
    }


def _order(cols):
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def _nsafe(a, b, cols_a, cols_b):
    return " AND ".join(f"{a}.{x} IS NOT DISTINCT FROM {b}.{y}" for x, y in zip(cols_a, cols_b))


def _facts_sql(measurements_sql: str, member_sql: dict[str, str]) -> str:
    key = ", ".join(MEASUREMENT_KEY)
    joins = []
    for dim in DIMENSIONS:
        alias = dim.table.lower()
        joins.append(f"JOIN ({member_sql[dim.table]}) {alias} ON "
                     + _nsafe("f", alias, dim.measurement_cols, dim.natural_key))
    return f"""
SELECT datetime.datetime_id, location.location_id, parameter.parameter_id, f.VALOR AS value, f.UNIDADE AS unit
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}
        ORDER BY source_file DESC, line_number ASC) AS _rn FROM ({measurements_sql}) m0) m1
      WHERE _rn = 1) f
{" ".join(joins)}"""


def dimension_sql(measurements_sql: str, table: str) -> str:
    """One dimension of a full build: members numbered in natural-key order."""
    dim = next(d for d in DIMENSIONS if d.table == table)
    numbered = (f"SELECT *, row_number() OVER (ORDER BY {_order(dim.natural_key)}) AS {dim.id_col} "
                f"FROM ({_members_sql(measurements_sql)[table]}) x")
    cols = [f.name for f in SCHEMAS[table].fields]
    if table == DATETIME:
        return (f"SELECT datetime_id, datetime, CAST(hour(datetime) AS INTEGER) AS hour, "
                f"CAST(day(datetime) AS INTEGER) AS day, CAST(month(datetime) AS INTEGER) AS month, "
                f"CAST(year(datetime) AS INTEGER) AS year, coalesce(isodow(datetime) >= 6, false) AS is_weekend "
                f"FROM ({numbered}) n")
    return f"SELECT {', '.join(cols)} FROM ({numbered}) n"


def star_full_build_sql(measurements_sql: str) -> str:
    members = _members_sql(measurements_sql)
    numbered = {
        dim.table: f"SELECT *, row_number() OVER (ORDER BY {_order(dim.natural_key)}) AS {dim.id_col} "
                   f"FROM ({members[dim.table]}) x"
        for dim in DIMENSIONS
    }
    return _facts_sql(measurements_sql, numbered)


def incremental_facts_sql(measurements_sql: str) -> str:
    """Batch facts with ids resolved against the stored star (before skipping stored keys)."""
    members = _members_sql(measurements_sql)
    stored = {LOCATION: "star_location", DATETIME: "star_datetime", PARAMETER: "star_parameter"}
    resolved = {}
    for dim in DIMENSIONS:
        nk = ", ".join(dim.natural_key)
        known = f"SELECT {nk}, min({dim.id_col}) AS _known FROM {stored[dim.table]} GROUP BY {nk}"
        matched = (f"SELECT b.*, k._known FROM ({members[dim.table]}) b LEFT JOIN ({known}) k ON "
                   + _nsafe("b", "k", dim.natural_key, dim.natural_key))
        top = f"(SELECT coalesce(max({dim.id_col}), 0) FROM {stored[dim.table]})"
        resolved[dim.table] = f"""
SELECT {nk}, _known AS {dim.id_col} FROM ({matched}) a WHERE _known IS NOT NULL
UNION ALL
SELECT {nk}, {top} + row_number() OVER (ORDER BY {_order(dim.natural_key)}) AS {dim.id_col}
FROM ({matched}) a WHERE _known IS NULL"""
    return _facts_sql(measurements_sql, resolved)


def star_incremental_load_sql(measurements_sql: str) -> str:
    return f"""
SELECT * FROM ({incremental_facts_sql(measurements_sql)}) f
WHERE NOT EXISTS (SELECT 1 FROM star_facts s WHERE s.datetime_id = f.datetime_id
                  AND s.location_id = f.location_id AND s.parameter_id = f.parameter_id)"""


def stored_fact_conflicts_sql(measurements_sql: str) -> str:
    return f"""
SELECT f.datetime_id, f.location_id, f.parameter_id, s.value AS stored_value, f.value AS new_value
FROM ({incremental_facts_sql(measurements_sql)}) f
JOIN star_facts s ON s.datetime_id = f.datetime_id AND s.location_id = f.location_id
  AND s.parameter_id = f.parameter_id
WHERE f.value IS DISTINCT FROM s.value"""


def _unique_sql(table, id_col):
    return (f"SELECT * FROM {table} WHERE {id_col} IN "
            f"(SELECT {id_col} FROM {table} GROUP BY {id_col} HAVING count(*) = 1)")


FACT_WIDE_VIEW_SQL = f"""
SELECT d.datetime, l.name, l.latitude, l.longitude, l.sensor_type, p.parameter_name,
       p.unit AS parameter_unit, f.value, f.unit
FROM star_facts f
JOIN ({_unique_sql('star_datetime', 'datetime_id')}) d ON f.datetime_id = d.datetime_id
JOIN ({_unique_sql('star_location', 'location_id')}) l ON f.location_id = l.location_id
JOIN ({_unique_sql('star_parameter', 'parameter_id')}) p ON f.parameter_id = p.parameter_id
"""

MONTHLY_PARAMETER_STATS_SQL = f"""
SELECT CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
  sensor_type, parameter_name, count(*) AS facts, count(*) FILTER (WHERE value IS NULL) AS null_values,
  avg(value) AS mean_value
FROM ({FACT_WIDE_VIEW_SQL}) w
GROUP BY year(datetime), month(datetime), sensor_type, parameter_name
"""


def _key_check_sql(table: str, pk: list[str], text_cols: list[str]) -> str:
    key_text = " || ',' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in pk)
    null_cond = " OR ".join(f"{k} IS NULL" for k in pk)
    parts = [f"""SELECT '{table}' AS table_name, {key_text} AS key_text,
  CASE WHEN {null_cond} THEN 'null_key' ELSE 'repeated_key' END AS problem,
  CAST(NULL AS VARCHAR) AS column_name, count(*) AS occurrences
FROM {table} GROUP BY {", ".join(pk)} HAVING ({null_cond}) OR count(*) > 1"""]
    for c in text_cols:
        parts.append(f"""SELECT '{table}', {key_text}, 'long_text', '{c}', count(*)
FROM {table} WHERE length({c}) > {MAX_TEXT_LENGTH} GROUP BY {key_text}""")
    return " UNION ALL ".join(parts)


STAR_KEY_CHECK_SQL = " UNION ALL ".join([
    _key_check_sql("star_location", PRIMARY_KEYS[LOCATION], ["name", "sensor_type"]),
    _key_check_sql("star_datetime", PRIMARY_KEYS[DATETIME], []),
    _key_check_sql("star_parameter", PRIMARY_KEYS[PARAMETER], ["parameter_name", "type", "unit"]),
    _key_check_sql("star_facts", PRIMARY_KEYS[FACTS], ["unit"]),
])

STAR_ORPHAN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT datetime_id, location_id, parameter_id, value, '{col}' AS missing FROM star_facts f
WHERE f.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col})"""
    for col, dim in [("datetime_id", "star_datetime"), ("location_id", "star_location"),
                     ("parameter_id", "star_parameter")]
)

STAR_CASCADE_DELETE_SQL = """
SELECT * FROM star_facts f WHERE f.location_id IS NULL OR f.location_id NOT IN (
  SELECT location_id FROM star_location WHERE sensor_type = 'ROAD TRAFFIC' AND location_id IS NOT NULL)
"""
