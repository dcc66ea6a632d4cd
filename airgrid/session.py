"""Session settings and the shared work folder.

Jobs that write tables (the star schema, lake tables, stream checkpoints) put
them under a folder taken from the session: ``spark.airgrid.workdir`` when set,
otherwise the cluster's shared ``spark.checkpoint.dir``, otherwise a folder
under the session's ``spark.sql.warehouse.dir`` (the cluster's table
location).  Nothing is written to machine-local temporary folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKDIR_CONF = "spark.airgrid.workdir"

# Session settings the jobs are written for: adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast) and UTC as the
# session zone, so calendar functions read timestamp_ntz values as UTC.  JSON
# documents that repeat a key are valid; the last value counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the session's
    ``spark.checkpoint.dir`` when set, else ``checkpoints`` under the work root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKDIR_CONF, None) or checkpoint_root(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                f"No work folder: set {WORKDIR_CONF} or spark.checkpoint.dir to a shared folder"
            )
        root = f"{warehouse.rstrip('/')}/airgrid"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/airgrid-runs/{job}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the shared work folder as Parquet and read back.

    Later steps then start from files, so a lost executor costs a reread and
    not a recomputation.  The files take a small part of the space of a
    checkpoint, which holds whole rows uncompressed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bytes_setting(spark: SparkSession, name: str) -> int:
    """A session setting such as ``128MB`` in bytes."""
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name)))


@contextmanager
def splits_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    """Let the jobs that run inside read at most ``size`` bytes of a file in one task."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, min(size, bytes_setting(spark, name)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_tasks(rows: DataFrame, size: int) -> Iterator[None]:
    """Let the jobs that run inside read at most ``size`` bytes of files in one task, and shuffle to as many tasks.

    ``rows`` is what those jobs read, before any shuffle.  A task then holds about as many rows after a shuffle
    as before it, however large the tables are.
    """
    spark = rows.sparkSession
    partitions, merged, opening = (
        "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.openCostInBytes"
    )
    before = {name: spark.conf.get(name) for name in (partitions, merged, opening)}
    try:
        with splits_up_to(spark, size):
            spark.conf.set(merged, min(size, bytes_setting(spark, merged)))
            # Spark's usual cost of opening a file would give each small file a task of its own.
            spark.conf.set(opening, min(size // 32, bytes_setting(spark, opening)))
            spark.conf.set(partitions, max(int(before[partitions]), rows.rdd.getNumPartitions()))
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern such as ``/data/table.*``."""
    hadoop_path, fs = _file_system(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, making the folders above the target first."""
    old, fs = _file_system(spark, source)
    new, _ = _file_system(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))
