"""Traffic-feed snapshot jobs: landing, archive scan, alert tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import feeds as fd
from airgrid.operators.geo_join import radius_join
from airgrid.operators.measurements import ROAD_TRAFFIC
from airgrid.plans.geo import stored_members
from airgrid.session import ensure_checkpoint_dir, new_run_dir, path_exists
from airgrid.sources.snapshots import (
    TOMTOM_LIVE,
    WAZE,
    parsed_documents,
    snapshot_documents,
)
from airgrid.sources.tables import read_table

LANDING_SCHEMA = "fetched_at timestamp_ntz, file_name string, payload string, provider string, kind string, fetch_date date"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw snapshot table."""
    return read_table(spark, data_dir, "feed_snapshots")


def waze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid distinct traffic-alert documents parsed to VARIANT."""
    return parsed_documents(snapshots(spark, data_dir), WAZE)


def snapshot_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed files as one table of provider, kind, fetch time, validity and payload."""
    return snapshot_documents(snapshots(spark, data_dir)).select(
        "file_name", "provider", "kind", "fetched_at", "is_valid", "payload"
    )


def land_snapshots(spark: SparkSession, documents: DataFrame, landing_dir: str) -> int:
    """Append documents to the landing store, partitioned by provider, kind and fetch date.

    Documents already landed (same file name and payload) are skipped, so
    landing the same input again adds nothing.  Returns the number of new documents.
    """
    rows = documents.select(
        "fetched_at", "file_name", "payload", "provider", "kind", F.to_date("fetched_at").alias("fetch_date")
    )
    if path_exists(spark, landing_dir):
        landed = spark.read.schema(LANDING_SCHEMA).parquet(landing_dir).select("file_name", "payload")
        rows = rows.join(landed, ["file_name", "payload"], "left_anti")
    ensure_checkpoint_dir(spark)
    new = rows.checkpoint(eager=True)
    added = new.count()
    if added:
        new.write.mode("append").partitionBy("provider", "kind", "fetch_date").parquet(landing_dir)
    return added


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_dir).select(
        "provider", "kind", "fetch_date", "fetched_at", "file_name", "payload"
    )


def snapshot_landing(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the raw payloads and return the store read back, one row per stored document."""
    root = landing_dir or new_run_dir(spark, "landing")
    land_snapshots(spark, snapshot_archive_scan(spark, data_dir), root)
    return read_landed(spark, root)


def snapshot_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, jams and users in every valid traffic-alert snapshot."""
    return fd.feed_counts(waze_documents(spark, data_dir))


def alerts_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten every alert and comment; quarantine invalid snapshots; write the table as CSV."""
    out = out_dir or new_run_dir(spark, "alerts")
    docs = snapshot_documents(snapshots(spark, data_dir).where(F.col("file_name").startswith(WAZE)))
    docs.where(~F.col("is_valid")).select("file_name", "payload").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    flat = fd.flatten_alerts(fd.alerts(waze_documents(spark, data_dir))).select(*fd.ALERTS_TABLE_COLUMNS)
    (flat.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{out}/alerts"))
    return flat


def alerts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located alert with the city box containing it."""
    return fd.alerts_in_cities(fd.alerts(waze_documents(spark, data_dir))).select(
        "file_name", "uuid", "location_x", "location_y", "city"
    )


def alert_type_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerts per city, day and alert type."""
    return fd.type_daily_counts(fd.alerts_in_cities(fd.alerts(waze_documents(spark, data_dir))))


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each alert stayed listed across snapshots."""
    return fd.alert_lifetimes(fd.alerts(waze_documents(spark, data_dir))).select(
        "uuid", "first_seen", "last_seen", "snapshots", "type", "city"
    )


def top_jam_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five streets with the most jam delay per city and day."""
    return fd.top_jam_streets(waze_documents(spark, data_dir), 5)


def tomtom_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live congestion index per city over time."""
    return fd.live_index_series(parsed_documents(snapshots(spark, data_dir), TOMTOM_LIVE))


def approx_top_alert_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten streets with the most distinct alerts (exact counts, which meet any error bound)."""
    return fd.top_streets_by_alerts(fd.alert_lifetimes(fd.alerts(waze_documents(spark, data_dir))), 10)


def alerts_near_traffic_sensors(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Alerts reported within 500 m of each stored traffic counter (0 when none)."""
    first = fd.alert_lifetimes(fd.alerts(waze_documents(spark, data_dir))).select(
        "uuid", F.col("location_y").alias("a_lat"), F.col("location_x").alias("a_lon")
    )
    counters = stored_members(spark, data_dir).where(F.col("sensor_type") == ROAD_TRAFFIC).select(
        "location_id", "name", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    near = radius_join(counters.select("location_id", "c_lat", "c_lon"), first, radius_km, "haversine",
                       ("c_lat", "c_lon"), ("a_lat", "a_lon"))
    counts = near.groupBy("location_id").agg(F.count(F.lit(1)).alias("alerts"))
    return counters.join(counts, "location_id", "left").select(
        "location_id", "name", F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts")
    )


# ---------------------------------------------------------------- expected-result SQL (DuckDB, JSON extension)

_NAME = r"^([A-Za-z]+)_(?:([A-Za-z]+)_)?response_(\d+)\.json$"


def _duck_epoch(col: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({col} AS BIGINT)))"


def _duck_docs(prefix: str) -> str:
    epoch = f"regexp_extract(file_name, '{_NAME}', 3)"
    return f"""SELECT file_name, payload, {_duck_epoch(epoch)} AS fetched_at FROM (
  SELECT DISTINCT file_name, payload FROM feed_snapshots
  WHERE starts_with(file_name, '{prefix}') AND json_valid(payload)) d"""


def _duck_array(expr: str) -> str:
    return f"(CASE WHEN json_type({expr}) = 'ARRAY' THEN CAST({expr} AS JSON[]) END)"


def _duck_len(expr: str) -> str:
    return f"CAST(CASE WHEN json_type({expr}) = 'ARRAY' THEN json_array_length({expr}) END AS INTEGER)"


SNAPSHOT_ARCHIVE_SCAN_SQL = f"""
SELECT file_name,
  nullif(regexp_extract(file_name, '{_NAME}', 1), '') AS provider,
  nullif(regexp_extract(file_name, '{_NAME}', 2), '') AS kind,
  CASE WHEN regexp_extract(file_name, '{_NAME}', 3) <> ''
       THEN {_duck_epoch(f"regexp_extract(file_name, '{_NAME}', 3)")} END AS fetched_at,
  json_valid(payload) AS is_valid, payload
FROM (SELECT DISTINCT file_name, payload FROM feed_snapshots) d"""

SNAPSHOT_LANDING_SQL = f"""
SELECT provider, kind, CAST(fetched_at AS DATE) AS fetch_date, fetched_at, file_name, payload
FROM ({SNAPSHOT_ARCHIVE_SCAN_SQL}) s"""

SNAPSHOT_FEED_COUNTS_SQL = f"""
SELECT file_name, fetched_at, {_duck_len("payload->'alerts'")} AS alerts,
  {_duck_len("payload->'jams'")} AS jams, {_duck_len("payload->'users'")} AS users
FROM ({_duck_docs('waze_response_')}) d"""

_DUCK_ALERTS = f"""
SELECT file_name, payload, fetched_at, a->>'uuid' AS uuid, a->>'type' AS type, a->>'subtype' AS subtype,
  a->>'street' AS street, TRY_CAST(a->>'pubMillis' AS BIGINT) AS pubMillis,
  TRY_CAST(a->>'reportRating' AS BIGINT) AS reportRating, TRY_CAST(a->>'reliability' AS BIGINT) AS reliability,
  TRY_CAST(a->>'confidence' AS BIGINT) AS confidence,
  CASE WHEN json_type(a->'location') = 'OBJECT' THEN TRY_CAST(a->'location'->>'x' AS DOUBLE) END AS location_x,
  CASE WHEN json_type(a->'location') = 'OBJECT' THEN TRY_CAST(a->'location'->>'y' AS DOUBLE) END AS location_y,
  {_duck_array("a->'comments'")} AS comments
FROM (SELECT file_name, payload, fetched_at, unnest({_duck_array("payload->'alerts'")}) AS a
      FROM ({_duck_docs('waze_response_')}) d) x"""

ALERTS_TABLE_SQL = f"""
SELECT file_name, uuid, type, subtype, street, pubMillis, reportRating, reliability, confidence,
  location_x, location_y, CAST(c.idx AS INTEGER) AS comment_index, c.cm->>'text' AS comment_text,
  TRY_CAST(c.cm->>'reportMillis' AS BIGINT) AS comment_reportMillis,
  TRY_CAST(c.cm->>'isThumbsUp' AS BOOLEAN) AS comment_isThumbsUp
FROM ({_DUCK_ALERTS}) al
LEFT JOIN LATERAL (SELECT unnest(al.comments) AS cm, generate_subscripts(al.comments, 1) - 1 AS idx) c ON TRUE"""


def _duck_city(lat, lon):
    from airgrid.functions.geo import CITY_BOXES
    whens = " ".join(
        f"WHEN {lat} BETWEEN {a} AND {b} AND {lon} BETWEEN {c} AND {d} THEN '{code}'"
        for code, a, b, c, d in CITY_BOXES
    )
    return f"(CASE {whens} END)"


ALERTS_BY_CITY_SQL = f"""
SELECT file_name, uuid, location_x, location_y, city FROM (
  SELECT *, {_duck_city('location_y', 'location_x')} AS city FROM ({_DUCK_ALERTS}) a) x
WHERE city IS NOT NULL"""

LATEST_ALERTS_SQL = f"""
SELECT uuid, fetched_at AS last_seen, type, subtype, street, reliability, location_x, location_y FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, payload DESC, place) AS rn FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, payload) AS place FROM ({_DUCK_ALERTS}) a) p
  WHERE uuid IS NOT NULL) x
WHERE rn = 1"""

CITY_ALERTS_SQL = f"""
SELECT uuid, fetched_at, city FROM (
  SELECT *, {_duck_city('location_y', 'location_x')} AS city FROM ({_DUCK_ALERTS}) a) x
WHERE city IS NOT NULL AND fetched_at IS NOT NULL"""

ALERT_TYPE_DAILY_COUNTS_SQL = f"""
SELECT city, CAST(fetched_at AS DATE) AS fetch_date, type, count(DISTINCT uuid) AS alerts FROM (
  SELECT *, {_duck_city('location_y', 'location_x')} AS city FROM ({_DUCK_ALERTS}) a) x
WHERE city IS NOT NULL GROUP BY city, CAST(fetched_at AS DATE), type"""

_DUCK_FIRST = f"""
SELECT uuid, min(fetched_at) OVER u AS first_seen, max(fetched_at) OVER u AS last_seen,
  type, {_duck_city('location_y', 'location_x')} AS city, street, location_x, location_y,
  row_number() OVER (PARTITION BY uuid ORDER BY fetched_at, file_name, payload, type NULLS FIRST) AS rn
FROM ({_DUCK_ALERTS}) a
WINDOW u AS (PARTITION BY uuid)"""

ALERT_LIFETIMES_SQL = f"""
SELECT f.uuid, f.first_seen, f.last_seen, s.snapshots, f.type, f.city
FROM ({_DUCK_FIRST}) f
JOIN (SELECT uuid, count(DISTINCT (file_name, payload)) AS snapshots FROM ({_DUCK_ALERTS}) a GROUP BY uuid) s
  ON f.uuid IS NOT DISTINCT FROM s.uuid
WHERE f.rn = 1"""

TOP_JAM_STREETS_SQL = f"""
SELECT city, fetch_date, CAST(rnk AS INTEGER) AS rank, street, total_delay_s, jam_entries FROM (
  SELECT *, row_number() OVER (PARTITION BY city, fetch_date ORDER BY total_delay_s DESC NULLS LAST, street) AS rnk
  FROM (SELECT city, fetch_date, street, sum(delay) AS total_delay_s, count(*) AS jam_entries FROM (
          SELECT CAST(fetched_at AS DATE) AS fetch_date, j->>'street' AS street,
                 TRY_CAST(j->>'delay' AS BIGINT) AS delay,
                 {_duck_city("TRY_CAST(j->'line'->0->>'y' AS DOUBLE)", "TRY_CAST(j->'line'->0->>'x' AS DOUBLE)")} AS city
          FROM (SELECT fetched_at, unnest({_duck_array("payload->'jams'")}) AS j
                FROM ({_duck_docs('waze_response_')}) d) x) y
        WHERE city IS NOT NULL AND street IS NOT NULL AND NOT coalesce(delay < 0, FALSE)
        GROUP BY city, fetch_date, street) z) w
WHERE rnk <= 5"""

TOMTOM_INDEX_SERIES_SQL = f"""
SELECT payload->>'cityId' AS city, fetched_at,
  TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(TRY_CAST(payload->'liveTraffic'->>'updateTime' AS BIGINT)) AS update_time,
  TRY_CAST(payload->'liveTraffic'->>'trafficIndex' AS BIGINT) AS traffic_index,
  TRY_CAST(payload->'liveTraffic'->>'jamsCount' AS BIGINT) AS jams_count,
  TRY_CAST(payload->'liveTraffic'->>'jamsDelay' AS DOUBLE) AS jams_delay,
  TRY_CAST(payload->'liveTraffic'->>'jamsLength' AS DOUBLE) AS jams_length
FROM ({_duck_docs('tomtom_live_response_')}) d"""

APPROX_TOP_ALERT_STREETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, street) AS INTEGER) AS rank, street, alerts FROM (
  SELECT street, count(*) AS alerts FROM ({_DUCK_FIRST}) f WHERE rn = 1 AND street IS NOT NULL
  GROUP BY street ORDER BY alerts DESC, street LIMIT 10) t"""


def _duck_hav(lat1, lon1, lat2, lon2):
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2.0 * 6371.0 * asin(least(sqrt({a}), 1.0)))"


ALERTS_NEAR_TRAFFIC_SENSORS_SQL = f"""
SELECT c.location_id, c.name, count(a.uuid) AS alerts
FROM (SELECT * FROM star_location WHERE sensor_type = 'ROAD TRAFFIC' AND latitude IS NOT NULL
        AND longitude IS NOT NULL AND location_id IN
        (SELECT location_id FROM star_location GROUP BY location_id HAVING count(*) = 1)) c
LEFT JOIN (SELECT * FROM ({_DUCK_FIRST}) f WHERE rn = 1 AND location_x IS NOT NULL AND location_y IS NOT NULL) a
  ON {_duck_hav('c.latitude', 'c.longitude', 'a.location_y', 'a.location_x')} <= 0.5
GROUP BY c.location_id, c.name"""


def json_document_scan(spark: SparkSession, data_dir: str, list_name: str = "alerts") -> DataFrame:
    """One row per element of a top-level list (default ``alerts``) of each valid
    traffic-alert document, in list order, the element kept as JSON text."""
    docs = waze_documents(spark, data_dir)
    items = docs.select("file_name", "fetched_at",
                        F.posexplode(F.try_variant_get("doc", f"$.{list_name}", "array<variant>")).alias("idx", "item"))
    return items.select("file_name", "fetched_at", F.col("idx").cast("int").alias("item_index"),
                        F.to_json("item").alias("item_json"))
