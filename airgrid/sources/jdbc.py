"""Relational database reads and writes through Spark's JDBC data source.

Reads are split into ``num_partitions`` ranges of a numeric id so executors
read in parallel; Spark adds open-ended first and last ranges, so rows outside
the bounds and null ids are still read exactly once.  Writes append in
batches of ``batch_size`` rows per statement, creating the table if absent;
``num_partitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, id_col: str, properties: dict | None = None):
    """Lowest and highest id, read with one small aggregate query."""
    query = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_table_ranges(spark: SparkSession, url: str, table: str, columns: list[str], id_col: str,
                      num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Selected columns of a table, read in parallel ranges of ``id_col``."""
    lo, hi = id_bounds(spark, url, table, id_col, properties)
    reader = spark.read.option("pushDownPredicate", True)
    if lo is None:
        df = reader.jdbc(url, table, properties=properties or {})
    else:
        df = reader.jdbc(
            url, table, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, num_partitions), properties=properties or {},
        )
    return df.select(*columns)


def append_table(df: DataFrame, url: str, table: str, batch_size: int = 1000, num_partitions: int = 8,
                 properties: dict | None = None) -> None:
    """Append rows, 1,000 per statement by default, creating the table if absent."""
    (
        df.write.option("batchsize", batch_size).option("numPartitions", num_partitions)
        .jdbc(url, table, mode="append", properties=properties or {})
    )
