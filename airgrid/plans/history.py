"""Versioned-table jobs driven by the stream-record batches.

Batch k of the stream records becomes version k of the table: its rows
(id, label, value) replace the contents when the batch's write mode is
'overwrite' and are added to them when it is 'append'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators.history import VersionedTable
from airgrid.session import new_run_dir
from airgrid.sources.tables import read_table

RECORD_COLUMNS = ["id", "label", "value"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream-record table."""
    return read_table(spark, data_dir, "stream_records")


def _highest_batch(recs: DataFrame, mode: str | None = None) -> int:
    src = recs if mode is None else recs.where(F.col("write_mode") == mode)
    value = src.agg(F.max("batch_no")).first()[0]
    if value is None:
        raise ValueError(f"no batch with write mode {mode!r}")
    return int(value)


def history_table(spark: SparkSession, data_dir: str, upto: int | None = None,
                  table_dir: str | None = None) -> VersionedTable:
    """A new versioned table holding batches 0..upto (all batches by default) as versions."""
    recs = records(spark, data_dir)
    if upto is not None:
        recs = recs.where(F.col("batch_no") <= upto)
    table = VersionedTable(spark, table_dir or new_run_dir(spark, "versioned"))
    table.replay(recs, "batch_no", "write_mode", RECORD_COLUMNS)
    return table


def table_overwrite(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Contents after the overwrite batch b (default: the last overwrite batch)."""
    b = batch if batch is not None else _highest_batch(records(spark, data_dir), "overwrite")
    return history_table(spark, data_dir, b).read_as_of(b)


def table_append(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Contents after the append batch b (default: the last append batch)."""
    b = batch if batch is not None else _highest_batch(records(spark, data_dir), "append")
    return history_table(spark, data_dir, b).read_as_of(b)


def table_read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current contents after all batches."""
    return history_table(spark, data_dir).read_latest()


def table_update_where(spark: SparkSession, data_dir: str, condition: str = "id = 2",
                       assignments: dict[str, str] | None = None) -> DataFrame:
    """Apply an update as a new version and return the new contents."""
    table = history_table(spark, data_dir)
    version = table.update_where(condition, assignments or {"label": "'Rome'", "value": "value + 1"})
    return table.read_as_of(version)


def table_read_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Contents at an earlier version (default: the middle one, floor(N / 2))."""
    table = history_table(spark, data_dir)
    if version is None:
        version = (table.latest_version() + 1) // 2
    return table.read_as_of(version)


def table_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with their operation, rows written and rows in the contents."""
    return history_table(spark, data_dir).history()


def table_restore_version(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Write the contents at ``version`` as a new version and return them."""
    table = history_table(spark, data_dir)
    return table.read_as_of(table.restore(version))


def _contents_sql(version_sql: str) -> str:
    return f"""
SELECT id, label, value FROM stream_records
WHERE batch_no <= ({version_sql}) AND batch_no >= coalesce((
  SELECT max(batch_no) FROM stream_records WHERE write_mode = 'overwrite' AND batch_no <= ({version_sql})), 0)"""


TABLE_OVERWRITE_SQL = _contents_sql("SELECT max(batch_no) FROM stream_records WHERE write_mode = 'overwrite'")
TABLE_APPEND_SQL = _contents_sql("SELECT max(batch_no) FROM stream_records WHERE write_mode = 'append'")
TABLE_READ_LATEST_SQL = _contents_sql("SELECT max(batch_no) FROM stream_records")
TABLE_READ_AS_OF_SQL = _contents_sql("SELECT count(DISTINCT batch_no) // 2 FROM stream_records")
TABLE_RESTORE_VERSION_SQL = _contents_sql("SELECT 0")
TABLE_UPDATE_WHERE_SQL = f"""
SELECT id, CASE WHEN coalesce(id = 2, FALSE) THEN 'Rome' ELSE label END AS label,
       CASE WHEN coalesce(id = 2, FALSE) THEN value + 1 ELSE value END AS value
FROM ({TABLE_READ_LATEST_SQL}) t"""
TABLE_VERSION_LOG_SQL = """
SELECT version, operation, rows_written,
  sum(rows_written) OVER (PARTITION BY base ORDER BY version) AS rows_total
FROM (SELECT *, max(CASE WHEN operation = 'overwrite' THEN version END) OVER (ORDER BY version) AS base
      FROM (SELECT CAST(batch_no AS BIGINT) AS version, any_value(write_mode) AS operation,
                   count(*) AS rows_written FROM stream_records GROUP BY batch_no) v) b"""
