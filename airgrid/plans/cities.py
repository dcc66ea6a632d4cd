"""City dashboards that bring the feeds together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.geo import CITY_BOXES, city_of
from airgrid.functions.time import hour_start
from airgrid.operators.feeds import alerts, alerts_in_cities
from airgrid.operators.reports import VEHICLE_READINGS_SQL
from airgrid.plans import feeds
from airgrid.plans.geo import CITY_HOURLY_AIR_MEANS_SQL, _duck_city, city_hourly_air_means
from airgrid.plans.reports import vehicle_readings

AIR_MEASURES = {"no2_mean": "NO2", "pm10_mean": "PM10", "pm25_mean": "PM2.5"}
CITY_HOUR = ["city", "hour_start"]


def align_series(series: list[DataFrame], keys: list[str]) -> DataFrame:
    """Series with one row per key side by side; a key that one of them lacks is kept, with null for its measures."""
    return reduce(lambda left, right: left.join(right, keys, "full"), series)


def city_hourly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air, traffic, alerts and congestion of each city, hour by hour."""
    air = city_hourly_air_means(spark, data_dir).where(F.col("PARAMETRO").isin(*AIR_MEASURES.values())).groupBy(*CITY_HOUR).agg(
        *[F.max(F.when(F.col("PARAMETRO") == p, F.col("mean_value"))).alias(name) for name, p in AIR_MEASURES.items()]
    )
    vehicles = vehicle_readings(spark, data_dir).withColumn("city", city_of("LATITUDE", "LONGITUDE")).where("city is not null")
    fetched = hour_start("fetched_at").alias("hour_start")
    listed = alerts_in_cities(alerts(feeds.waze_documents(spark, data_dir))).where("uuid is not null and fetched_at is not null")
    codes = [code for code, *_ in CITY_BOXES]
    index = feeds.tomtom_index_series(spark, data_dir).where(
        F.col("city").isin(*codes) & F.col("traffic_index").isNotNull() & F.col("fetched_at").isNotNull()
    )
    return align_series([
        air,
        vehicles.groupBy(*CITY_HOUR).agg(F.sum("VALOR").alias("vehicles")),
        listed.groupBy("city", fetched).agg(F.countDistinct("uuid").alias("alerts")),
        index.groupBy("city", fetched).agg(F.avg("traffic_index").alias("traffic_index")),
    ], CITY_HOUR)


CITY_HOURLY_OVERVIEW_SQL = f"""
SELECT city, hour_start, max(no2) AS no2_mean, max(pm10) AS pm10_mean, max(pm25) AS pm25_mean,
  max(vehicles) AS vehicles, max(alerts) AS alerts, max(traffic_index) AS traffic_index
FROM (
  SELECT city, hour_start, max(mean_value) FILTER (WHERE PARAMETRO = 'NO2') AS no2,
    max(mean_value) FILTER (WHERE PARAMETRO = 'PM10') AS pm10, max(mean_value) FILTER (WHERE PARAMETRO = 'PM2.5') AS pm25,
    NULL AS vehicles, NULL AS alerts, NULL AS traffic_index
  FROM ({CITY_HOURLY_AIR_MEANS_SQL}) a WHERE PARAMETRO IN ('NO2', 'PM10', 'PM2.5') GROUP BY city, hour_start
  UNION ALL
  SELECT city, hour_start, NULL, NULL, NULL, sum(VALOR), NULL, NULL
  FROM (SELECT *, {_duck_city('LATITUDE', 'LONGITUDE')} AS city FROM ({VEHICLE_READINGS_SQL}) r) v
  WHERE city IS NOT NULL GROUP BY city, hour_start
  UNION ALL
  SELECT city, date_trunc('hour', fetched_at), NULL, NULL, NULL, NULL, count(DISTINCT uuid), NULL
  FROM ({feeds.CITY_ALERTS_SQL}) c WHERE uuid IS NOT NULL GROUP BY city, date_trunc('hour', fetched_at)
  UNION ALL
  SELECT city, date_trunc('hour', fetched_at), NULL, NULL, NULL, NULL, NULL, avg(traffic_index)
  FROM ({feeds.TOMTOM_INDEX_SERIES_SQL}) t
  WHERE traffic_index IS NOT NULL AND city IN ({", ".join(f"'{code}'" for code, *_ in CITY_BOXES)})
  GROUP BY city, date_trunc('hour', fetched_at)) x
GROUP BY city, hour_start"""
