"""A keyed table that absorbs batches of updates (a merge without a table format).

Rows live in ``_bucket`` partitions, the key's hash modulo a fixed bucket
count.  A merge reads only the buckets its updates touch (partition pruning
on a short list of bucket numbers), keeps one row per key by an ordering, and
rewrites just those buckets with dynamic partition overwrite.  Merging the
same batch twice gives the same table, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from airgrid.session import ensure_checkpoint_dir, path_exists


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: list[str], buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket_of(self):
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _stored(self, schema) -> DataFrame | None:
        full = StructType(list(schema.fields) + [StructField("_bucket", IntegerType())])
        if not path_exists(self.spark, self.root):
            return None
        return self.spark.read.schema(full).parquet(self.root)

    def read(self, schema) -> DataFrame:
        stored = self._stored(schema)
        if stored is None:
            return self.spark.createDataFrame([], schema)
        return stored.drop("_bucket")

    def merge(self, updates: DataFrame, order: list[str]) -> None:
        """Keep, per key, the row with the greatest ``order`` among stored rows and ``updates``."""
        ensure_checkpoint_dir(self.spark)
        schema = updates.schema
        staged = updates.withColumn("_bucket", self.bucket_of()).checkpoint(eager=True)
        touched = [r[0] for r in staged.select("_bucket").distinct().collect()]
        if not touched:
            return
        stored = self._stored(schema)
        rows = staged
        if stored is not None:
            rows = stored.where(F.col("_bucket").isin(touched)).unionByName(staged)
        others = [c for c in schema.fieldNames() if c not in self.key and c not in order]
        best = rows.groupBy(*self.key).agg(
            F.max(F.struct(*order, *others, "_bucket")).alias("_w")
        ).select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in order + others + ["_bucket"]])
        merged = best.select(*schema.fieldNames(), "_bucket").checkpoint(eager=True)
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket").parquet(self.root)
        )
