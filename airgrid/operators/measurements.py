"""Cleaning of the two sensor feeds into one long measurement table.

Air rows give one measurement each.  Traffic rows give four, one per vehicle
class total, each the sum of the two directions.  Both paths are narrow
(projection, ``Expand`` for the unpivot, ``Union``): no shuffle is needed, so
the cleaning scales with the scan.

Rows whose time text is not ISO 8601, or whose air value text is neither a
number nor a missing-value token, are quarantined with a reason instead of
being output.  Nothing else is dropped; repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid.functions.text import strip_unicode_whitespace
from airgrid.functions.time import (
    calendar_parts,
    parse_time,
    time_is_invalid,
    weekend_flag,
)
from airgrid.functions.values import (
    count_or_null,
    parse_reading_value,
    reading_value_is_invalid,
)

AIR_QUALITY = "AIR QUALITY"
ROAD_TRAFFIC = "ROAD TRAFFIC"

# Traffic parameters and the pair of direction columns that sum to each.
VEHICLE_TOTALS = [
    ("Total Vehicles", "SMO_FROMTO_TOTAL", "SMO_TOFROM_TOTAL"),
    ("Total Large Vehicles", "SMO_FROMTO_L", "SMO_TOFROM_L"),
    ("Total Medium Vehicles", "SMO_FROMTO_M", "SMO_TOFROM_M"),
    ("Total Small Vehicles", "SMO_FROMTO_P", "SMO_TOFROM_P"),
]

MEASUREMENT_COLUMNS = [
    "DTM_UTC", "LOCAL", "LATITUDE", "LONGITUDE", "PARAMETRO", "UNIDADE", "VALOR",
    "Type", "YEAR", "MONTH", "DAY", "HOUR", "is_weekend", "source_file", "line_number",
]

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("DTM_UTC", T.TimestampNTZType()),
    T.StructField("LOCAL", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
    T.StructField("PARAMETRO", T.StringType()),
    T.StructField("UNIDADE", T.StringType()),
    T.StructField("VALOR", T.DoubleType()),
    T.StructField("Type", T.StringType()),
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("HOUR", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
])

QUARANTINE_COLUMNS = ["feed", "source_file", "line_number", "reason", "DTM_UTC", "VALOR"]

REASON = "reject_reason"


def _time_columns(ts: Column) -> list[Column]:
    return calendar_parts(ts) + [weekend_flag(ts).alias("is_weekend")]


def tag_air(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Air rows as measurements plus a ``reject_reason`` column (null when valid).

    Times are ISO 8601, or in the pattern ``time_format``.
    """
    ts = parse_time("DTM_UTC", time_format)
    reason = F.concat_ws(
        ",",
        F.when(time_is_invalid("DTM_UTC", time_format), F.lit("bad_time")),
        F.when(reading_value_is_invalid("VALOR"), F.lit("bad_value")),
    )
    timed = raw.select(
        ts.alias("_ts"),
        F.col("DTM_UTC").alias("_dtm_text"),
        F.col("VALOR").alias("_valor_text"),
        "LOCAL", "LATITUDE", "LONGITUDE", "PARAMETRO", "UNIDADE",
        "source_file", "line_number",
        F.when(reason != "", reason).alias(REASON),
    )
    return timed.select(
        F.col("_ts").alias("DTM_UTC"),
        "LOCAL", "LATITUDE", "LONGITUDE", "PARAMETRO",
        strip_unicode_whitespace("UNIDADE").alias("UNIDADE"),
        parse_reading_value("_valor_text").alias("VALOR"),
        F.lit(AIR_QUALITY).alias("Type"),
        *_time_columns(F.col("_ts")),
        "source_file", "line_number",
        REASON, "_dtm_text", "_valor_text",
    )


def tag_traffic(raw: DataFrame, time_format: str | None = None) -> DataFrame:
    """Traffic rows unpivoted to four measurements each, plus ``reject_reason``; times as in :func:`tag_air`."""
    ts = parse_time("DTM_UTC", time_format)
    totals = []
    for name, fromto, tofrom in VEHICLE_TOTALS:
        totals.append((count_or_null(fromto) + count_or_null(tofrom)).alias(name))
    wide = raw.select(
        ts.alias("DTM_UTC"),
        F.col("DTM_UTC").alias("_dtm_text"),
        "LOCAL", "LATITUDE", "LONGITUDE",
        strip_unicode_whitespace("UNIDADE").alias("UNIDADE"),
        *totals,
        "source_file", "line_number",
        F.when(time_is_invalid("DTM_UTC", time_format), F.lit("bad_time")).alias(REASON),
    )
    long = wide.unpivot(
        ["DTM_UTC", "_dtm_text", "LOCAL", "LATITUDE", "LONGITUDE", "UNIDADE",
         "source_file", "line_number", REASON],
        [name for name, _, _ in VEHICLE_TOTALS],
        "PARAMETRO",
        "VALOR",
    )
    return long.select(
        "DTM_UTC", "LOCAL", "LATITUDE", "LONGITUDE", "PARAMETRO", "UNIDADE",
        F.col("VALOR").cast("double").alias("VALOR"),
        F.lit(ROAD_TRAFFIC).alias("Type"),
        *_time_columns(F.col("DTM_UTC")),
        "source_file", "line_number",
        REASON, "_dtm_text", F.lit(None).cast("string").alias("_valor_text"),
    )


def _valid(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col(REASON).isNull()).select(*MEASUREMENT_COLUMNS)


def clean_air(raw_air: DataFrame) -> DataFrame:
    """Air feed rows to measurement rows, one for one; invalid rows are left out."""
    return _valid(tag_air(raw_air))


def clean_traffic(raw_traffic: DataFrame) -> DataFrame:
    """Traffic feed rows to four measurement rows each; invalid rows are left out."""
    return _valid(tag_traffic(raw_traffic))


def combine_measurements(raw_air: DataFrame, raw_traffic: DataFrame) -> DataFrame:
    """Both feeds cleaned into one long table (a bag union, aligned by name)."""
    return clean_air(raw_air).unionByName(clean_traffic(raw_traffic))


def _rejected(tagged: DataFrame, feed: str) -> DataFrame:
    return tagged.where(F.col(REASON).isNotNull()).select(
        F.lit(feed).alias("feed"), "source_file", "line_number", F.col(REASON).alias("reason"),
        F.col("_dtm_text").alias("DTM_UTC"), F.col("_valor_text").alias("VALOR"),
    )


def quarantine_air(raw_air: DataFrame) -> DataFrame:
    """Rejected air rows with their position in the file and the reason."""
    return _rejected(tag_air(raw_air), "air")


def quarantine_traffic(raw_traffic: DataFrame) -> DataFrame:
    """Rejected counter rows, one per raw row although each holds several counts."""
    return _rejected(tag_traffic(raw_traffic).where(F.col("PARAMETRO") == VEHICLE_TOTALS[0][0]), "traffic")


def quarantine(raw_air: DataFrame, raw_traffic: DataFrame) -> DataFrame:
    """Rejected rows of both feeds."""
    return quarantine_air(raw_air).unionByName(quarantine_traffic(raw_traffic))


def write_measurements(measurements: DataFrame, path: str, mode: str = "append") -> None:
    """Write measurements as Parquet partitioned by YEAR and MONTH."""
    (
        measurements.select(*MEASUREMENT_COLUMNS)
        .write.mode(mode)
        .partitionBy("YEAR", "MONTH")
        .parquet(path)
    )


def write_quarantine(rejects: DataFrame, path: str, mode: str = "append") -> None:
    rejects.select(*QUARANTINE_COLUMNS).write.mode(mode).parquet(path)


def read_measurements(spark, path: str) -> DataFrame:
    """Read a measurement table written by :func:`write_measurements`."""
    return spark.read.schema(MEASUREMENT_SCHEMA).parquet(path).select(*MEASUREMENT_COLUMNS)


def preview(measurements: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` measurements in a fixed order (file, line, parameter)."""
    return (
        measurements.orderBy("source_file", "line_number", "PARAMETRO")
        .limit(n)
        .select("DTM_UTC", "LOCAL", "PARAMETRO", "UNIDADE", "VALOR", "Type",
                "source_file", "line_number")
    )


# DuckDB text of the same cleaning, over views air_readings and traffic_counts.
# It is composed into the expected-result SQL of the jobs built on the measurements.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(Z|z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?$"
_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
])


def _duck_ts(col: str) -> str:
    date = f"regexp_extract({col}, '{_ISO}', 1)"
    tm = f"regexp_extract({col}, '{_ISO}', 2)"
    zone = f"regexp_extract({col}, '{_ISO}', 3)"
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    off = (
        f"(CASE WHEN starts_with({zone}, '-') THEN -1 ELSE 1 END) * "
        f"((CASE WHEN length({digits}) >= 2 THEN CAST(substr({digits}, 1, 2) AS INTEGER) ELSE 0 END) * 60 + "
        f"(CASE WHEN length({digits}) >= 4 THEN CAST(substr({digits}, 3, 2) AS INTEGER) ELSE 0 END))"
    )
    local = (
        f"(CASE WHEN {date} <> '' THEN TRY_CAST({date} || ' ' || "
        f"(CASE WHEN {tm} = '' THEN '00:00:00' ELSE {tm} END) AS TIMESTAMP) END)"
    )
    return f"({local} - to_minutes(CAST({off} AS BIGINT)))"


def _duck_strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _duck_missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def _duck_count(col: str) -> str:
    return f"(CASE WHEN NOT isnan({col}) THEN {col} END)"


_DUCK_CAL = """
  CAST(year(ts) AS INTEGER) AS YEAR, CAST(month(ts) AS INTEGER) AS MONTH,
  CAST(day(ts) AS INTEGER) AS DAY, CAST(hour(ts) AS INTEGER) AS HOUR,
  coalesce(isodow(ts) >= 6, false) AS is_weekend"""

AIR_MEASUREMENTS_SQL = f"""
SELECT ts AS DTM_UTC, LOCAL, LATITUDE, LONGITUDE, PARAMETRO, {_duck_strip('UNIDADE')} AS UNIDADE,
  CASE WHEN NOT {_duck_missing('VALOR')} THEN TRY_CAST(VALOR AS DOUBLE) END AS VALOR,
  'AIR QUALITY' AS Type, {_DUCK_CAL}, source_file, line_number
FROM (SELECT *, {_duck_ts('DTM_UTC')} AS ts FROM air_readings) a
WHERE NOT (DTM_UTC IS NOT NULL AND ts IS NULL)
  AND ({_duck_missing('VALOR')} OR regexp_matches(VALOR, '{_NUM}'))
"""

TRAFFIC_MEASUREMENTS_SQL = f"""
SELECT ts AS DTM_UTC, LOCAL, LATITUDE, LONGITUDE, p.PARAMETRO, {_duck_strip('UNIDADE')} AS UNIDADE,
  CAST(CASE p.PARAMETRO
    WHEN 'Total Vehicles' THEN {_duck_count('SMO_FROMTO_TOTAL')} + {_duck_count('SMO_TOFROM_TOTAL')}
    WHEN 'Total Large Vehicles' THEN {_duck_count('SMO_FROMTO_L')} + {_duck_count('SMO_TOFROM_L')}
    WHEN 'Total Medium Vehicles' THEN {_duck_count('SMO_FROMTO_M')} + {_duck_count('SMO_TOFROM_M')}
    ELSE {_duck_count('SMO_FROMTO_P')} + {_duck_count('SMO_TOFROM_P')} END AS DOUBLE) AS VALOR,
  'ROAD TRAFFIC' AS Type, {_DUCK_CAL}, source_file, line_number
FROM (SELECT *, {_duck_ts('DTM_UTC')} AS ts FROM traffic_counts) t,
  (VALUES ('Total Vehicles'), ('Total Large Vehicles'), ('Total Medium Vehicles'),
          ('Total Small Vehicles')) p(PARAMETRO)
WHERE NOT (DTM_UTC IS NOT NULL AND ts IS NULL)
"""

COMBINED_MEASUREMENTS_SQL = (
    f"SELECT * FROM ({AIR_MEASUREMENTS_SQL}) UNION ALL SELECT * FROM ({TRAFFIC_MEASUREMENTS_SQL})"
)

MEASUREMENTS_PREVIEW_SQL = f"""
SELECT DTM_UTC, LOCAL, PARAMETRO, UNIDADE, VALOR, Type, source_file, line_number
FROM ({COMBINED_MEASUREMENTS_SQL}) m
ORDER BY source_file COLLATE "C", line_number, PARAMETRO COLLATE "C"
LIMIT 10
"""
