"""Streaming jobs over the record stream (id, label, value, event time).

Sources are folders that receive Parquet files, read in arrival order.  A
micro-batch takes files up to a total size, so that many small files cost few
micro-batches.  Jobs whose result depends on what arrived first (offset dedup,
the event-time watermark) order the files of a micro-batch themselves.
Progress, and any state, lives in the query's checkpoint folder or beside its
output, so a stopped job restarted on the same checkpoint reads only new files
and keeps its state.

Sinks are exactly-once:

* the lake's file sink commits each batch in its own log;
* ``foreachBatch`` sinks write partitions named by the batch id with dynamic
  partition overwrite, or merge idempotently into a keyed table, so a
  replayed batch rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.operators.keyed import KeyedTable
from airgrid.session import path_exists
from airgrid.sources.tables import STREAM_RECORD_SCHEMA

LAKE_COLUMNS = ["record_offset", "batch_no", "id", "label", "value", "event_time"]
LAKE_SCHEMA = "record_offset bigint, batch_no int, id bigint, label string, value bigint, event_time timestamp_ntz"


LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# How much of the arrived files one micro-batch takes.
BYTES_PER_TRIGGER = 1 << 30


def record_stream(spark: SparkSession, source_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    return (
        spark.readStream.schema(STREAM_RECORD_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("maxFileAge", "3650d")
        .parquet(source_dir)
    )


def arrival():
    """When the file of a row arrived; files of the same time are ordered by path."""
    return F.struct(F.col("_metadata.file_modification_time").alias("time"), F.col("_metadata.file_path").alias("path"))


def run_available(writer) -> None:
    """Start a stream writer on everything available now and wait for it to finish.

    Spark looks up the files of a micro-batch in a task for each, up to 10,000
    of them.  A few for each core do the same without the time to start them.
    """
    spark = SparkSession.active()
    before = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        # The query keeps the settings that it starts with.
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(LOOKUP_TASKS, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ntz_literal(value: dt.datetime):
    """A wall-time literal as ``timestamp_ntz``, whatever the session or machine time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _write_batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    (
        df.withColumn("_batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch_id").parquet(path)
    )


# ------------------------------------------------------------------ lake

def stream_to_lake(spark: SparkSession, source_dir: str, lake_dir: str, checkpoint_dir: str,
                   bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Append every arriving batch to the lake table, each input row exactly once.

    Several arrived files may share a micro-batch: appending is the same
    however arrivals are grouped.
    """
    stream = record_stream(spark, source_dir, bytes_per_trigger).select(*LAKE_COLUMNS)
    run_available(
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", lake_dir)
    )


def read_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_dir).select(*LAKE_COLUMNS)


# ------------------------------------------------------------------ serving

SERVING_COLUMNS = ["id", "label", "value_transformed", "record_offset", "batch_no"]


def stream_to_serving(spark: SparkSession, lake_dir: str, serving_dir: str, checkpoint_dir: str,
                      bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Move new lake rows to the serving table, renaming value to value_transformed.

    Each batch replaces its own ``_batch_id`` partition, so a replayed batch
    sends no row twice.
    """
    lake = spark.readStream.schema(LAKE_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger).parquet(lake_dir)
    shaped = lake.withColumnRenamed("value", "value_transformed").select(*SERVING_COLUMNS)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, batch_id, serving_dir)

    run_available(shaped.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir))


def read_serving(spark: SparkSession, serving_dir: str) -> DataFrame:
    return spark.read.parquet(serving_dir).select(*SERVING_COLUMNS)


# ------------------------------------------------------------------ dedup

def dedup_offsets(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                  bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Keep each record_offset once, from its earliest arrival.

    Within a micro-batch the earliest file wins; offsets written by earlier
    batches are left out.  An offset may arrive at any time and in any order,
    so it is compared with all that were written; a watermark would lose
    records that come late.  Each batch replaces its own ``_batch_id``
    partition, so a replayed batch writes the same rows.
    """
    schema = f"{LAKE_SCHEMA}, _batch_id bigint"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in LAKE_COLUMNS if c != "record_offset"]
        first = batch.groupBy("record_offset").agg(F.min(F.struct("_arrival", *others)).alias("_first")).select(
            "record_offset", *[f"_first.{c}" for c in others]
        )
        if path_exists(spark, out_dir):
            written = spark.read.schema(schema).parquet(out_dir).where(F.col("_batch_id") < batch_id)
            seen = written.select(F.col("record_offset").alias("_seen"))
            first = first.join(seen, F.col("record_offset").eqNullSafe(F.col("_seen")), "left_anti")
        _write_batch_partition(first, batch_id, out_dir)

    stream = record_stream(spark, source_dir, bytes_per_trigger).select(*LAKE_COLUMNS, arrival().alias("_arrival"))
    run_available(stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir))


# ------------------------------------------------------------------ upsert

UPSERT_COLUMNS = ["id", "label", "value", "record_offset", "batch_no", "event_time"]


def upsert_by_id(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 buckets: int = 16, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Merge each batch into a table holding the latest record per id
    (highest batch_no, then highest record_offset).  The merge keeps the
    greatest (batch_no, record_offset) however arrivals share micro-batches."""
    table = KeyedTable(spark, table_dir, ["id"], buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.select(*UPSERT_COLUMNS), ["batch_no", "record_offset"])

    stream = record_stream(spark, source_dir, bytes_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))


def read_upserts(spark: SparkSession, table_dir: str, buckets: int = 16) -> DataFrame:
    schema = STREAM_RECORD_SCHEMA
    from pyspark.sql.types import StructType

    cols = StructType([schema[c] for c in UPSERT_COLUMNS])
    return KeyedTable(spark, table_dir, ["id"], buckets).read(cols).select(*UPSERT_COLUMNS)


# ------------------------------------------------------------------ running counts

def label_running_counts(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         buckets: int = 16, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Running count and value sum per exact label (null is its own label).

    The aggregation state lives in the checkpoint; each batch's changed
    labels are merged into a keyed table, the newest batch winning.
    """
    counts = record_stream(spark, source_dir, bytes_per_trigger).groupBy("label").agg(
        F.count(F.lit(1)).alias("records"), F.sum("value").alias("value_sum")
    )
    table = KeyedTable(spark, table_dir, ["label"], buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("_batch_id", F.lit(batch_id).cast("long")), ["_batch_id"])

    run_available(
        counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    )


def read_label_counts(spark: SparkSession, table_dir: str, buckets: int = 16) -> DataFrame:
    schema = "label string, records bigint, value_sum bigint, _batch_id bigint"
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    return KeyedTable(spark, table_dir, ["label"], buckets).read(st).select("label", "records", "value_sum")


# ------------------------------------------------------------------ event-time windows

WINDOW_STATE_SCHEMA = "window_start timestamp_ntz, records bigint, value_sum bigint, max_event_time timestamp_ntz, _batch_id bigint"
WINDOW_OUT_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, records bigint, value_sum bigint, _batch_id bigint"


def window_counts(spark: SparkSession, source_dir: str, out_dir: str, state_dir: str, checkpoint_dir: str,
                  window_minutes: int = 10, delay_minutes: int = 10,
                  bytes_per_trigger: int = BYTES_PER_TRIGGER) -> None:
    """Count records in event-time windows aligned to midnight UTC.

    The watermark before a file is the latest event time of all files that
    arrived earlier minus ``delay_minutes``; a record older than it is dropped.  A
    window is emitted once the watermark passes its end.  Open windows and
    the latest event time are kept as a state snapshot per batch id, so a
    replayed batch recomputes from the snapshot before it and a restart
    continues from the last one.
    """
    width = dt.timedelta(minutes=window_minutes)
    delay = dt.timedelta(minutes=delay_minutes)

    # The latest event time seen so far, remembered between consecutive batches
    # of this run; after a restart or a replay it is read back from the snapshots.
    memory = {"batch_id": None, "max": None}

    def snapshot_before(batch_id: int):
        if memory["batch_id"] is not None and memory["batch_id"] == batch_id - 1:
            states = spark.read.schema(WINDOW_STATE_SCHEMA).parquet(state_dir)
            return states.where(F.col("_batch_id") == memory["batch_id"]), memory["max"]
        if not path_exists(spark, state_dir):
            return None, None
        states = spark.read.schema(WINDOW_STATE_SCHEMA).parquet(state_dir)
        last = states.where(F.col("_batch_id") < batch_id).agg(F.max("_batch_id")).first()[0]
        if last is None:
            return None, None
        snap = states.where(F.col("_batch_id") == last)
        return snap, snap.agg(F.max("max_event_time")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        snap, prev_max = snapshot_before(batch_id)
        # One row for each file of the batch, so ordering them in one task is cheap.
        files = batch.groupBy("_arrival").agg(F.max("event_time").alias("_latest")).persist()
        batch_max = files.agg(F.max("_latest")).first()[0]
        earlier = Window.orderBy("_arrival").rowsBetween(Window.unboundedPreceding, -1)
        before = F.lit(None).cast("timestamp_ntz") if prev_max is None else ntz_literal(prev_max)
        marks = files.select("_arrival", (F.greatest(F.max("_latest").over(earlier), before) - F.lit(delay)).alias("_mark"))
        kept = batch.join(F.broadcast(marks), "_arrival").where("_mark is null or event_time >= _mark")
        fresh = kept.groupBy(F.window("event_time", f"{window_minutes} minutes").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("records"), F.sum("value").alias("value_sum")
        )
        parts = [fresh]
        if snap is not None:
            parts.append(snap.where(F.col("window_start").isNotNull()).select("window_start", "records", "value_sum"))
        open_windows = parts[0]
        for p in parts[1:]:
            open_windows = open_windows.unionByName(p)
        open_windows = open_windows.groupBy("window_start").agg(
            F.sum("records").alias("records"), F.sum("value_sum").alias("value_sum")
        )
        candidates = [t for t in (prev_max, batch_max) if t is not None]
        new_max = max(candidates) if candidates else None
        if new_max is None:
            closed = open_windows.where(F.lit(False))
            still_open = open_windows
        else:
            closes = (F.col("window_start") + F.lit(width)) <= ntz_literal(new_max - delay)
            closed = open_windows.where(closes)
            still_open = open_windows.where(~closes)
        _write_batch_partition(
            closed.select("window_start", (F.col("window_start") + F.lit(width)).alias("window_end"),
                          "records", "value_sum"),
            batch_id, out_dir,
        )
        marker = spark.createDataFrame([(None, None, None)], "window_start timestamp_ntz, records bigint, value_sum bigint")
        max_time = ntz_literal(new_max) if new_max is not None else F.lit(None).cast("timestamp_ntz")
        state = still_open.unionByName(marker).withColumn("max_event_time", max_time)
        _write_batch_partition(state, batch_id, state_dir)
        files.unpersist()
        memory["batch_id"], memory["max"] = batch_id, new_max

    stream = record_stream(spark, source_dir, bytes_per_trigger).select("event_time", "value", arrival().alias("_arrival"))
    run_available(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir))


def read_window_counts(spark: SparkSession, out_dir: str, state_dir: str, window_minutes: int = 10) -> DataFrame:
    """Emitted windows plus the windows still open in the latest state snapshot."""
    width = dt.timedelta(minutes=window_minutes)
    emitted = spark.read.schema(WINDOW_OUT_SCHEMA).parquet(out_dir).drop("_batch_id")
    states = spark.read.schema(WINDOW_STATE_SCHEMA).parquet(state_dir)
    last = states.agg(F.max("_batch_id")).first()[0]
    pending = states.where((F.col("_batch_id") == last) & F.col("window_start").isNotNull()).select(
        "window_start", (F.col("window_start") + F.lit(width)).alias("window_end"), "records", "value_sum"
    )
    return emitted.unionByName(pending)

