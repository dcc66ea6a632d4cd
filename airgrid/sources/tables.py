"""Parquet tables of the raw feeds and the stored warehouse, with declared schemas.

Reading with a declared schema binds columns by name, so a file whose columns
come in another order, or carry extra columns, still lands correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AIR_RAW_SCHEMA = T.StructType([
    T.StructField("DTM_UTC", T.StringType()),
    T.StructField("LOCAL", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("PARAMETRO", T.StringType()),
    T.StructField("UNIDADE", T.StringType()),
    T.StructField("VALOR", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("file_time", T.TimestampNTZType()),
])

TRAFFIC_COUNT_COLUMNS = [
    "SMO_FROMTO_TOTAL", "SMO_TOFROM_TOTAL",
    "SMO_FROMTO_L", "SMO_TOFROM_L",
    "SMO_FROMTO_M", "SMO_TOFROM_M",
    "SMO_FROMTO_P", "SMO_TOFROM_P",
]

TRAFFIC_RAW_SCHEMA = T.StructType(
    [
        T.StructField("DTM_UTC", T.StringType()),
        T.StructField("LOCAL", T.StringType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("UNIDADE", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in TRAFFIC_COUNT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("file_time", T.TimestampNTZType()),
    ]
)

FEED_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("payload", T.StringType()),
])

STREAM_RECORD_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("write_mode", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sensor_type", T.StringType()),
])

DATETIME_SCHEMA = T.StructType([
    T.StructField("datetime_id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

PARAMETER_SCHEMA = T.StructType([
    T.StructField("parameter_id", T.LongType()),
    T.StructField("parameter_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("unit", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("datetime_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("parameter_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

DISTANCE_SCHEMA = T.StructType([
    T.StructField("air_id", T.LongType()),
    T.StructField("traffic_id", T.LongType()),
    T.StructField("distance", T.DoubleType()),
])

CORRECTION_SCHEMA = T.StructType([
    T.StructField("datetime_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("parameter_id", T.LongType()),
    T.StructField("old_value", T.DoubleType()),
    T.StructField("new_value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "air_readings": AIR_RAW_SCHEMA,
    "traffic_counts": TRAFFIC_RAW_SCHEMA,
    "feed_snapshots": FEED_SNAPSHOT_SCHEMA,
    "stream_records": STREAM_RECORD_SCHEMA,
    "star_location": LOCATION_SCHEMA,
    "star_datetime": DATETIME_SCHEMA,
    "star_parameter": PARAMETER_SCHEMA,
    "star_facts": FACT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name from a folder of ``<name>.parquet`` tables."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
