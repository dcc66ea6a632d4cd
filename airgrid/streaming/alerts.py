"""An up-to-date table of traffic alerts, fed by snapshots as they land.

A batch only appends: the newest state of each alert that it lists.  Every few
batches the changes since the last compaction are merged into a new current
table, so reading stays cheap and no batch rewrites the whole table.  Which state
is newest depends on the snapshots' own times, never on their order of arrival.

``changes`` and ``documents`` hold one partition per batch, ``current`` one folder
per compaction and ``quarantine`` the snapshots that are not valid JSON.  A batch
that is replayed writes the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.session import path_exists, paths_like
from airgrid.sources.snapshots import WAZE, snapshot_documents, vget
from airgrid.sources.tables import FEED_SNAPSHOT_SCHEMA
from airgrid.streaming.records import _write_batch_partition, run_available

STATE_FIELDS = [
    ("type", "$.type", "string"), ("subtype", "$.subtype", "string"), ("street", "$.street", "string"),
    ("reliability", "$.reliability", "bigint"), ("location_x", "$.location.x", "double"), ("location_y", "$.location.y", "double"),
]
ALERT_COLUMNS = ["uuid", "last_seen", *[name for name, _, _ in STATE_FIELDS]]
STATE_SCHEMA = "uuid string, last_seen timestamp_ntz, document string, " + ", ".join(f"{n} {t}" for n, _, t in STATE_FIELDS)
DOCUMENT_SCHEMA = "fetched_at timestamp_ntz, document string, payload string, _batch_id bigint"


def listed_alerts(documents: DataFrame) -> DataFrame:
    """The state of every alert in each document; of an alert listed twice in one, the first entry."""
    entries = documents.select(
        F.col("fetched_at").alias("last_seen"), "document", F.posexplode(vget("doc", "$.alerts", "array<variant>")).alias("place", "alert")
    ).select("last_seen", "document", "place", vget("alert", "$.uuid", "string").alias("uuid"),
             *[vget("alert", path, kind).alias(name) for name, path, kind in STATE_FIELDS])
    state = F.struct("place", *[name for name, _, _ in STATE_FIELDS])
    first = entries.where("uuid is not null").groupBy("uuid", "last_seen", "document").agg(F.min(state).alias("state"))
    return first.select("uuid", "last_seen", "document", *[F.col(f"state.{name}").alias(name) for name, _, _ in STATE_FIELDS])


def newest_states(states: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per alert: that of the latest document, and of equally late ones the greatest payload.

    Payloads are only compared where several documents share a second.
    """
    times = documents.select("fetched_at", "document").distinct().groupBy("fetched_at").agg(F.count("*").alias("n"))
    shared = documents.join(times.where("n > 1").select("fetched_at"), "fetched_at", "left_semi")
    shared = shared.select("fetched_at", "document", "payload").distinct()
    order = shared.select(
        F.col("document"), F.col("fetched_at").alias("last_seen"),
        F.row_number().over(Window.partitionBy("fetched_at").orderBy("payload")).alias("order"),
    )
    ordered = states.join(order, ["document", "last_seen"], "left").withColumn("order", F.coalesce("order", F.lit(0)))
    state = F.struct("last_seen", "order", "document", *[name for name, _, _ in STATE_FIELDS])
    newest = ordered.groupBy("uuid").agg(F.max(state).alias("state"))
    return newest.select("uuid", *[F.col(f"state.{c}").alias(c) for c in ["last_seen", "document", *ALERT_COLUMNS[2:]]])


def _states(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The last whole compaction (of those before a batch) and the changes since."""
    done = [int(path.split("through=")[1].split("/")[0]) for path in paths_like(spark, f"{table_dir}/current/through=*/_SUCCESS")]
    last = max((n for n in done if before is None or n < before), default=None)
    changes = spark.read.schema(f"{STATE_SCHEMA}, _batch_id bigint").parquet(f"{table_dir}/changes")
    if last is None:
        return changes.drop("_batch_id")
    current = spark.read.schema(STATE_SCHEMA).parquet(f"{table_dir}/current/through={last}")
    return current.unionByName(changes.where(F.col("_batch_id") > last).drop("_batch_id"))


def _documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{table_dir}/documents")


def ingest_alerts(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 16, compact_every: int = 32
) -> None:
    """Take in the snapshots that landed since the last run."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = snapshot_documents(batch.where(F.col("file_name").startswith(WAZE))).withColumn("document", F.sha2("payload", 256))
        found = found.persist()
        try:
            _write_batch_partition(found.where("not is_valid").select("file_name", "payload"), batch_id, f"{table_dir}/quarantine")
            valid = found.where("is_valid and fetched_at is not null")
            documents = valid.select("fetched_at", "document", "payload")
            _write_batch_partition(documents, batch_id, f"{table_dir}/documents")
            _write_batch_partition(newest_states(listed_alerts(valid), documents), batch_id, f"{table_dir}/changes")
        finally:
            found.unpersist()
        if (batch_id + 1) % compact_every == 0:
            merged = newest_states(_states(session, table_dir, before=batch_id), _documents(session, table_dir))
            merged.write.mode("overwrite").parquet(f"{table_dir}/current/through={batch_id}")

    stream = spark.readStream.schema(FEED_SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    run_available(stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint_dir))


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per alert ever listed, as last seen."""
    if not path_exists(spark, f"{table_dir}/changes"):
        return spark.createDataFrame([], STATE_SCHEMA).select(*ALERT_COLUMNS)
    return newest_states(_states(spark, table_dir), _documents(spark, table_dir)).select(*ALERT_COLUMNS)
