"""Versioned tables on plain Parquet: overwrite, append, update, time travel, restore.

Layout of a table folder:

``data/_version=<k>/``
    the rows written by version k.
``log/``
    one row per committed version: version, operation, rows_written,
    rows_total, base (the last full version at or before it) and the schema.

A full write (overwrite, update, restore) starts a new base; an append adds
to the previous contents.  The contents at version v are the rows of versions
``base(v)`` .. v, read with partition pruning on ``_version``.  Data is written
first (replacing only its own ``_version`` partition, so a retried write never
doubles rows) and the log row last, so a half-written version is never read.
Versions are numbered from 0.  This gives history for a single writer, not
transactions between concurrent writers.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airgrid.session import ensure_checkpoint_dir, path_exists

FULL_OPERATIONS = ("overwrite", "update", "restore")
LOG_SCHEMA = (
    "version bigint, operation string, rows_written bigint, rows_total bigint, base bigint, schema_json string"
)


class VersionError(ValueError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    # ------------------------------------------------------------ metadata
    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def history(self) -> DataFrame:
        """One row per version: version, operation, rows_written, rows_total."""
        return self.log().select("version", "operation", "rows_written", "rows_total")

    def _latest(self):
        return self.log().orderBy(F.col("version").desc()).limit(1).collect()

    def latest_version(self) -> int | None:
        row = self._latest()
        return int(row[0].version) if row else None

    def _entry(self, version: int):
        rows = self.log().where(F.col("version") == version).collect()
        if not rows:
            raise VersionError(f"unknown version {version} of {self.root}")
        return rows[0]

    def _check_schema(self, df: DataFrame) -> None:
        """Names and types must agree; whether a column may be null is not part of them."""
        latest = self._latest()
        if not latest:
            return
        stored = StructType.fromJson(json.loads(latest[0].schema_json))
        if [(f.name, f.dataType.simpleString()) for f in stored] != [(f.name, f.dataType.simpleString()) for f in df.schema]:
            raise VersionError(
                f"schema {df.schema.simpleString()} differs from the table's; no version added"
            )

    # ------------------------------------------------------------ reads
    def read_as_of(self, version: int) -> DataFrame:
        """Contents at ``version``; an unknown version is an error."""
        entry = self._entry(version)
        schema = entry.schema_json
        st = StructType.fromJson(json.loads(schema))
        full = StructType(st.fields + [StructField("_version", LongType())])
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], st)
        data = self.spark.read.schema(full).parquet(self.data_path)
        return data.where(F.col("_version").between(int(entry.base), version)).drop("_version")

    def read_latest(self) -> DataFrame:
        v = self.latest_version()
        if v is None:
            raise VersionError(f"{self.root} has no versions")
        return self.read_as_of(v)

    # ------------------------------------------------------------ writes
    def _write_rows(self, df: DataFrame, version_col: Column) -> None:
        self._write_partitioned(df.select("*", version_col.cast("long").alias("_version")))

    def _write_partitioned(self, df: DataFrame) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_version")
            .parquet(self.data_path)
        )

    def _commit(self, entries: DataFrame) -> None:
        entries.select(*[c.strip().split(" ")[0] for c in LOG_SCHEMA.split(",")]).write.mode("append").parquet(
            self.log_path
        )

    def _write_version(self, df: DataFrame, operation: str) -> int:
        latest = self._latest()
        version = int(latest[0].version) + 1 if latest else 0
        if operation == "append":
            self._check_schema(df)
        ensure_checkpoint_dir(self.spark)
        # Materialised first: the rows may be derived from this table.
        rows = df.checkpoint(eager=True)
        self._write_rows(rows, F.lit(version))
        written = rows.count()
        if not written and operation == "append" and latest:
            # Nothing was written over what a failed attempt may have left under
            # this version, so the version gets the whole contents instead.
            rows = self.read_latest().checkpoint(eager=True)
            self._write_rows(rows, F.lit(version))
            total = rows.count()
            base = version if total else version + 1
        elif operation in FULL_OPERATIONS or not latest:
            # An empty version starts after itself: whatever lies there isn't its.
            base, total = (version if written else version + 1), written
        else:
            base, total = int(latest[0].base), int(latest[0].rows_total) + written
        entry = self.spark.createDataFrame(
            [(version, operation, written, total, base, df.schema.json())], LOG_SCHEMA
        )
        self._commit(entry)
        return version

    def overwrite(self, df: DataFrame) -> int:
        return self._write_version(df, "overwrite")

    def append(self, df: DataFrame) -> int:
        return self._write_version(df, "append")

    def update_where(self, condition: str, assignments: dict[str, str]) -> int:
        """Set columns to SQL expressions where ``condition`` is true; all
        assignments see the old row; a false or null condition leaves the row alone."""
        current = self.read_latest()
        cond = F.coalesce(F.expr(condition), F.lit(False))
        cols = [
            F.when(cond, F.expr(assignments[c]).cast(current.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in assignments else F.col(c)
            for c in current.columns
        ]
        return self._write_version(current.select(*cols), "update")

    def restore(self, version: int) -> int:
        """Write the contents at ``version`` as a new version."""
        return self._write_version(self.read_as_of(version), "restore")

    def replay(self, batches: DataFrame, batch_col: str, mode_col: str, columns: list[str]) -> None:
        """Write a log of batches as versions in one job: batch k becomes version k,
        replacing the contents when its mode is 'overwrite' and adding to them when
        'append'.  The table must be new.  Version entries are recorded after all
        data is written."""
        if self._latest():
            raise VersionError(f"{self.root} already has versions")
        self._write_partitioned(batches.select(*columns, F.col(batch_col).cast("long").alias("_version")))
        # One row per version (small metadata); the windows below run over it.
        per_version = batches.groupBy(F.col(batch_col).cast("long").alias("version")).agg(
            F.first(mode_col).alias("operation"), F.count(F.lit(1)).alias("rows_written")
        )
        order = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full = F.when(F.col("operation").isin(*FULL_OPERATIONS), F.col("version"))
        with_base = per_version.withColumn(
            "base", F.coalesce(F.max(full).over(order), F.first("version").over(order))
        )
        base_window = Window.partitionBy("base").orderBy("version").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        schema_json = batches.select(*columns).schema.json()
        entries = with_base.withColumn("rows_total", F.sum("rows_written").over(base_window)).withColumn(
            "schema_json", F.lit(schema_json)
        )
        self._commit(entries)
