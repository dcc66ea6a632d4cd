"""Corrections of stored facts.

The incremental load never changes a stored value.  Sensors resend wrong readings
in files whose names end in ``-fix.csv``; these are compared with the stored facts
and brought in here, with a record of every value that was replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators import warehouse as wh
from airgrid.operators.measurements import AIR_QUALITY
from airgrid.operators.readings import keep_first_value
from airgrid.session import ensure_checkpoint_dir

FIX_SUFFIX = "-fix.csv"


def late_corrections(warehouse: wh.Warehouse, measurements: DataFrame) -> DataFrame:
    """Stored facts that a correction file would change, with the old and the new value.

    Of several corrections of one fact the one with the greatest file name, then
    the lowest line, counts, even if its value is null.  A fact that is stored more
    than once is compared row by row.
    """
    fixes = measurements.where((F.col("Type") == AIR_QUALITY) & F.col("source_file").endswith(FIX_SUFFIX))
    members = {dim.table: wh.known_members(warehouse.table(dim.table), dim) for dim in wh.DIMENSIONS}
    newest = keep_first_value(wh.attach_member_ids(fixes, members), wh.FACT_KEY, "VALOR")
    stored = warehouse.table(wh.FACTS).select(*wh.FACT_KEY, F.col("value").alias("old_value"))
    return newest.join(stored, wh.FACT_KEY).where(~F.col("VALOR").eqNullSafe(F.col("old_value"))).select(
        *wh.FACT_KEY, "old_value", F.col("VALOR").alias("new_value"), "source_file", "line_number"
    )


def apply_corrections(warehouse: wh.Warehouse, corrections: DataFrame) -> int:
    """Give the stored facts their corrected values; returns how many rows changed.

    ``corrections`` has the columns of :func:`late_corrections`.  The new fact table
    and the record of changes take effect together, so after a run that stopped
    midway a rerun neither loses a fact nor records a change twice.
    """
    ensure_checkpoint_dir(warehouse.spark)
    corrections = corrections.checkpoint()
    changed = corrections.count()
    if changed:
        new = corrections.select(*wh.FACT_KEY, "new_value", F.lit(True).alias("_corrected")).dropDuplicates(wh.FACT_KEY)
        facts = warehouse.table(wh.FACTS).join(new, wh.FACT_KEY, "left")
        facts = facts.withColumn("value", F.when(F.col("_corrected"), F.col("new_value")).otherwise(F.col("value")))
        warehouse.replace(wh.FACTS, facts, records={wh.CORRECTIONS: corrections})
    return changed


def late_fact_corrections_sql(measurements_sql: str) -> str:
    """DuckDB text of :func:`late_corrections` over the stored star tables."""
    known = {
        dim.table: f"(SELECT {', '.join(dim.natural_key)}, min({dim.id_col}) AS {dim.id_col} FROM {table} "
                   f"GROUP BY {', '.join(dim.natural_key)})"
        for dim, table in zip(wh.DIMENSIONS, ["star_location", "star_datetime", "star_parameter"])
    }
    joins = " ".join(
        f"JOIN {known[dim.table]} {dim.id_col[0]} ON "
        + " AND ".join(f"m.{a} IS NOT DISTINCT FROM {dim.id_col[0]}.{b}" for a, b in zip(dim.measurement_cols, dim.natural_key))
        for dim in wh.DIMENSIONS
    )
    key = ", ".join(wh.FACT_KEY)
    return f"""
SELECT {key}, s.value AS old_value, f.VALOR AS new_value, f.source_file, f.line_number
FROM (SELECT {key}, VALOR, source_file, line_number FROM ({measurements_sql}) m {joins}
      WHERE m.Type = 'AIR QUALITY' AND m.source_file LIKE '%-fix.csv'
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, line_number) = 1) f
JOIN star_facts s USING ({key})
WHERE s.value IS DISTINCT FROM f.VALOR"""


def corrected_facts_sql(measurements_sql: str) -> str:
    """DuckDB text of the fact table after :func:`apply_corrections`."""
    key = ", ".join(wh.FACT_KEY)
    return f"""
SELECT {key}, CASE WHEN c.hit THEN c.new_value ELSE s.value END AS value, s.unit
FROM star_facts s LEFT JOIN (
  SELECT DISTINCT {key}, new_value, true AS hit FROM ({late_fact_corrections_sql(measurements_sql)}) x) c USING ({key})"""
