"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid import session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the shared work folder and read back."""
    return session.materialise(df, f"llm-{label}")


def settled(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` last, so built that later filters use their values.

    Spark moves a filter down to the scan and writes out its condition there in
    full, which for a column built in many steps repeats the early ones
    countless times.  It moves nothing past a generator, even one of one row.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline_outer(F.array(F.struct(*columns))))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says; null and 0 drop it."""
    rows = df.withColumn("_time", F.explode_outer(F.when(F.col(times) > 0, F.sequence(F.lit(1), F.col(times).cast("int")))))
    return rows.where("_time is not null").drop("_time")
