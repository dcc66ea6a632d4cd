"""Traffic-alert feeds: flattening and reports over parsed snapshot documents.

Each document is exploded once into alerts (and jams); comments stay inside
their alert row until the final ``posexplode_outer``, so every comment stays
with its own alert.  Per-alert reports (lifetimes, first location, streets)
group by uuid with a ``min`` over a small ordering struct, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.geo import city_of
from airgrid.sources.snapshots import list_length, vget

ALERT_FIELDS = [
    ("uuid", "string"), ("type", "string"), ("subtype", "string"), ("street", "string"),
    ("pubMillis", "bigint"), ("reportRating", "bigint"), ("reliability", "bigint"), ("confidence", "bigint"),
]
COMMENT_FIELDS = [("text", "string"), ("reportMillis", "bigint"), ("isThumbsUp", "boolean")]

ALERTS_TABLE_COLUMNS = (
    ["file_name"] + [n for n, _ in ALERT_FIELDS]
    + ["location_x", "location_y", "comment_index"] + [f"comment_{n}" for n, _ in COMMENT_FIELDS]
)


def alerts(documents: DataFrame) -> DataFrame:
    """One row per alert of each document, with typed fields and the raw comments list.

    A null or missing ``alerts`` list gives no rows.  A location that is null,
    missing or not an object gives null coordinates.
    """
    exploded = documents.select(
        "file_name", "fetched_at", "payload_rank",
        F.explode(vget("doc", "$.alerts", "array<variant>")).alias("alert"),
    )
    return exploded.select(
        "file_name", "fetched_at", "payload_rank",
        *[vget("alert", f"$.{n}", t).alias(n) for n, t in ALERT_FIELDS],
        vget("alert", "$.location.x", "double").alias("location_x"),
        vget("alert", "$.location.y", "double").alias("location_y"),
        vget("alert", "$.comments", "array<variant>").alias("comments"),
    )


def flatten_alerts(alert_rows: DataFrame) -> DataFrame:
    """One row per alert and comment in list order; an alert without comments keeps one row."""
    exploded = alert_rows.select(
        "*", F.posexplode_outer("comments").alias("comment_index", "comment")
    )
    return exploded.select(
        "file_name", *[n for n, _ in ALERT_FIELDS], "location_x", "location_y",
        F.col("comment_index").cast("int").alias("comment_index"),
        *[vget("comment", f"$.{n}", t).alias(f"comment_{n}") for n, t in COMMENT_FIELDS],
    )


def feed_counts(documents: DataFrame) -> DataFrame:
    return documents.select(
        "file_name", "fetched_at",
        list_length("doc", "$.alerts").alias("alerts"),
        list_length("doc", "$.jams").alias("jams"),
        list_length("doc", "$.users").alias("users"),
    )


def alerts_in_cities(alert_rows: DataFrame) -> DataFrame:
    """Alerts whose location lies in a city box, with the city code."""
    located = alert_rows.withColumn("city", city_of("location_y", "location_x"))
    return located.where(F.col("city").isNotNull())


def type_daily_counts(city_alerts: DataFrame) -> DataFrame:
    return city_alerts.groupBy("city", F.to_date("fetched_at").alias("fetch_date"), "type").agg(
        F.countDistinct("uuid").alias("alerts")
    )


def alert_lifetimes(alert_rows: DataFrame) -> DataFrame:
    """Per uuid: first and last listing, documents listing it, and type, city, street
    and location from the earliest document (ties: smallest file_name, then payload)."""
    first = F.struct(
        "fetched_at", "file_name", "payload_rank", "type",
        city_of("location_y", "location_x").alias("city"), "street", "location_x", "location_y",
    )
    agg = alert_rows.groupBy("uuid").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("file_name", "payload_rank").alias("snapshots"),
        F.min(first).alias("_first"),
    )
    return agg.select(
        "uuid", "first_seen", "last_seen", "snapshots",
        F.col("_first.type").alias("type"), F.col("_first.city").alias("city"),
        F.col("_first.street").alias("street"),
        F.col("_first.location_x").alias("location_x"), F.col("_first.location_y").alias("location_y"),
    )


def top_jam_streets(documents: DataFrame, top: int = 5) -> DataFrame:
    """Per city and day, the streets with the most jam delay."""
    jams = documents.select(
        "fetched_at", F.explode(vget("doc", "$.jams", "array<variant>")).alias("jam")
    ).select(
        F.to_date("fetched_at").alias("fetch_date"),
        vget("jam", "$.street", "string").alias("street"),
        vget("jam", "$.delay", "bigint").alias("delay"),
        city_of(vget("jam", "$.line[0].y", "double"), vget("jam", "$.line[0].x", "double")).alias("city"),
    )
    kept = jams.where(
        F.col("city").isNotNull() & F.col("street").isNotNull() & ~F.coalesce(F.col("delay") < 0, F.lit(False))
    )
    per_street = kept.groupBy("city", "fetch_date", "street").agg(
        F.sum("delay").alias("total_delay_s"), F.count(F.lit(1)).alias("jam_entries")
    )
    w = Window.partitionBy("city", "fetch_date").orderBy(
        F.col("total_delay_s").desc_nulls_last(), F.col("street").asc()
    )
    return (
        per_street.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("city", "fetch_date", "rank", "street", "total_delay_s", "jam_entries")
    )


def live_index_series(documents: DataFrame) -> DataFrame:
    from airgrid.sources.snapshots import epoch_to_utc

    return documents.select(
        vget("doc", "$.cityId", "string").alias("city"),
        "fetched_at",
        epoch_to_utc(vget("doc", "$.liveTraffic.updateTime", "bigint"), "MILLISECOND").alias("update_time"),
        vget("doc", "$.liveTraffic.trafficIndex", "bigint").alias("traffic_index"),
        vget("doc", "$.liveTraffic.jamsCount", "bigint").alias("jams_count"),
        vget("doc", "$.liveTraffic.jamsDelay", "double").alias("jams_delay"),
        vget("doc", "$.liveTraffic.jamsLength", "double").alias("jams_length"),
    )


def top_streets_by_alerts(lifetimes: DataFrame, top: int = 10) -> DataFrame:
    """Streets ranked by distinct alerts (one per uuid, street of its earliest document).

    Counting is an exact partial-aggregated ``groupBy``; the top-k is a
    distributed ``TakeOrderedAndProject``, so no group or list reaches the driver.
    """
    counts = lifetimes.where(F.col("street").isNotNull()).groupBy("street").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    w = Window.orderBy(F.col("alerts").desc(), F.col("street").asc())
    best = counts.orderBy(F.col("alerts").desc(), F.col("street").asc()).limit(top)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "street", "alerts")
