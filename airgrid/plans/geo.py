"""Sensor geography jobs: pairs within a radius, nearest counters, city boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.geo import city_of
from airgrid.operators import warehouse as wh
from airgrid.operators.geo_join import connected_components, radius_join
from airgrid.operators.measurements import AIR_QUALITY, ROAD_TRAFFIC
from airgrid.operators.nearest import nearest_neighbour
from airgrid.operators.readings import readings
from airgrid.plans.files import read_csv, write_csv
from airgrid.plans.measurements import measurements_frame
from airgrid.session import new_run_dir
from airgrid.sources.tables import read_table


def sensor_members(measurements: DataFrame) -> DataFrame:
    """Distinct (Type, LOCAL, LATITUDE, LONGITUDE) with a position; a moved station is two members."""
    return (
        measurements.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
        .select("Type", "LOCAL", "LATITUDE", "LONGITUDE")
        .distinct()
    )


def _side(members: DataFrame, sensor_type: str, prefix: str) -> DataFrame:
    return members.where(F.col("Type") == sensor_type).select(
        F.col("LOCAL").alias(f"{prefix}_sensor"),
        F.col("LATITUDE").alias(f"{prefix}_latitude"),
        F.col("LONGITUDE").alias(f"{prefix}_longitude"),
    )


def member_pairs(measurements: DataFrame, radius_km: float, metric: str) -> DataFrame:
    members = sensor_members(measurements)
    return radius_join(
        _side(members, AIR_QUALITY, "air"), _side(members, ROAD_TRAFFIC, "traffic"), radius_km, metric,
        ("air_latitude", "air_longitude"), ("traffic_latitude", "traffic_longitude"),
    )


def sensor_pairs_haversine(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Every air and traffic member within a true great-circle radius."""
    return member_pairs(measurements_frame(spark, data_dir), radius_km, "haversine").select(
        "air_sensor", "air_latitude", "air_longitude",
        "traffic_sensor", "traffic_latitude", "traffic_longitude", "distance_km",
    )


def sensor_pairs_by_name(spark: SparkSession, data_dir: str, radius_km: float = 1.0,
                         csv_dir: str | None = None) -> DataFrame:
    """Air and traffic sensor pairs by name within the planar radius, written as CSV."""
    pairs = member_pairs(measurements_frame(spark, data_dir), radius_km, "planar").select(
        "air_sensor", "traffic_sensor", "distance_km"
    )
    out = csv_dir or new_run_dir(spark, "sensor-pairs")
    write_csv(pairs, out)
    return read_csv(spark, pairs.schema, out)


def stored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """star_location rows with a position whose location_id occurs once."""
    loc = read_table(spark, data_dir, "star_location")
    unique = wh.unique_members(loc, "location_id")
    return unique.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _stored_side(members: DataFrame, sensor_type: str, prefix: str) -> DataFrame:
    return members.where(F.col("sensor_type") == sensor_type).select(
        F.col("location_id").alias(f"{prefix}_id"),
        F.col("latitude").alias(f"{prefix}_lat"), F.col("longitude").alias(f"{prefix}_lon"),
    )


def distance_pairs(spark: SparkSession, data_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Air/traffic pairs of stored locations within the planar radius, with haversine distance."""
    members = stored_members(spark, data_dir)
    pairs = radius_join(
        _stored_side(members, AIR_QUALITY, "air"), _stored_side(members, ROAD_TRAFFIC, "traffic"),
        radius_km, "planar", ("air_lat", "air_lon"), ("traffic_lat", "traffic_lon"),
    )
    return pairs.select("air_id", "traffic_id", F.col("distance_km").alias("distance"))


def sensor_distance_table(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the Distance table (pairs within 5 km, planar) and return it."""
    warehouse = wh.Warehouse(spark, warehouse_dir or new_run_dir(spark, "distance"))
    warehouse.write(wh.DISTANCE, distance_pairs(spark, data_dir), "overwrite")
    return warehouse.table(wh.DISTANCE)


def nearest_traffic_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored air station, the nearest stored traffic counter."""
    members = stored_members(spark, data_dir)
    return nearest_neighbour(
        _stored_side(members, AIR_QUALITY, "air"), _stored_side(members, ROAD_TRAFFIC, "traffic"),
        "air_id", "traffic_id", left_pos=("air_lat", "air_lon"), right_pos=("traffic_lat", "traffic_lon"),
    ).select("air_id", "traffic_id", "distance_km")


def sensor_city_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor position with the city box containing it, or null."""
    return sensor_members(measurements_frame(spark, data_dir)).select(
        "Type", "LOCAL", "LATITUDE", "LONGITUDE", city_of("LATITUDE", "LONGITUDE").alias("city")
    )


def city_hourly_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly city-wide mean of each air parameter over the stations inside each box."""
    r = readings(measurements_frame(spark, data_dir), AIR_QUALITY)
    located = r.withColumn("city", city_of("LATITUDE", "LONGITUDE")).where(F.col("city").isNotNull())
    return located.groupBy("city", "PARAMETRO", "hour_start").agg(
        F.countDistinct("LOCAL").alias("stations"),
        F.count(F.lit(1)).alias("readings"),
        F.avg("VALOR").alias("mean_value"),
    )


def sensor_proximity_components(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Clusters of stored sensors linked by chains of sensors at most 1 km apart."""
    nodes = stored_members(spark, data_dir).select("location_id", "latitude", "longitude")
    a = nodes.select(F.col("location_id").alias("src"), F.col("latitude").alias("a_lat"),
                     F.col("longitude").alias("a_lon"))
    b = nodes.select(F.col("location_id").alias("dst"), F.col("latitude").alias("b_lat"),
                     F.col("longitude").alias("b_lon"))
    edges = radius_join(a, b, radius_km, "haversine", ("a_lat", "a_lon"), ("b_lat", "b_lon")).where(
        F.col("src") < F.col("dst")
    )
    return connected_components(nodes, edges, "location_id")


def hourly_no2(measurements: DataFrame) -> DataFrame:
    r = readings(measurements.where(F.col("PARAMETRO") == "NO2"), AIR_QUALITY)
    return r.groupBy(F.col("LOCAL").alias("air_sensor"), "hour_start").agg(F.avg("VALOR").alias("no2_mean"))


def hourly_vehicles(measurements: DataFrame) -> DataFrame:
    r = readings(measurements.where(F.col("PARAMETRO") == "Total Vehicles"), ROAD_TRAFFIC)
    return r.groupBy(F.col("LOCAL").alias("traffic_sensor"), "hour_start").agg(F.sum("VALOR").alias("vehicles"))


def paired_hourly_readings(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Hourly NO2 of each air station next to the hourly volume of counters within 1 km."""
    m = measurements_frame(spark, data_dir)
    pairs = member_pairs(m, radius_km, "haversine").select("air_sensor", "traffic_sensor").distinct()
    # A null name is a sensor like any other, so names are compared null-safely.
    no2 = hourly_no2(m).withColumnRenamed("air_sensor", "_air")
    traffic = hourly_vehicles(m).withColumnsRenamed({"traffic_sensor": "_traffic", "hour_start": "_hour"})
    return (
        no2.join(pairs, F.col("_air").eqNullSafe(F.col("air_sensor")))
        .join(traffic, F.col("traffic_sensor").eqNullSafe(F.col("_traffic")) & (F.col("hour_start") == F.col("_hour")))
        .select("air_sensor", "traffic_sensor", "hour_start", "no2_mean", "vehicles")
    )


def hourly_correlation(rows: DataFrame, min_hours: int = 24) -> DataFrame:
    """Pearson correlation of the hourly pairs of each two sensors; null where either series is constant."""
    agg = rows.groupBy("air_sensor", "traffic_sensor").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.covar_pop("no2_mean", "vehicles").alias("_xy"),
        F.stddev_pop("no2_mean").alias("_sx"),
        F.stddev_pop("vehicles").alias("_sy"),
    )
    # F.corr fails on a constant series when ANSI mode is on.
    return agg.where(F.col("n_hours") >= min_hours).select(
        "air_sensor", "traffic_sensor", "n_hours",
        F.try_divide("_xy", F.col("_sx") * F.col("_sy")).alias("pearson_r"),
    )


def no2_traffic_correlation(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Pearson correlation of hourly NO2 and traffic per nearby pair with enough hours."""
    return hourly_correlation(paired_hourly_readings(spark, data_dir), min_hours)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
# Brute-force versions: a full cross product filtered by distance, fine for
# checking the grid join on small tables.

def _duck_haversine(lat1, lon1, lat2, lon2):
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(2.0 * 6371.0 * asin(least(sqrt({a}), 1.0)))"


def _duck_planar(lat1, lon1, lat2, lon2):
    return (f"sqrt(pow(radians({lat2}) - radians({lat1}), 2) + "
            f"pow(radians({lon2}) - radians({lon1}), 2))")


def _duck_members(measurements_sql):
    return (f"SELECT DISTINCT Type, LOCAL, LATITUDE, LONGITUDE FROM ({measurements_sql}) m "
            f"WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL")


def _duck_member_pairs(measurements_sql, radius_km, metric):
    cond = (f"{_duck_haversine('a.LATITUDE', 'a.LONGITUDE', 't.LATITUDE', 't.LONGITUDE')} <= {radius_km}"
            if metric == "haversine" else
            f"{_duck_planar('a.LATITUDE', 'a.LONGITUDE', 't.LATITUDE', 't.LONGITUDE')} <= {radius_km} / 6371.0")
    mem = _duck_members(measurements_sql)
    return f"""
SELECT a.LOCAL AS air_sensor, a.LATITUDE AS air_latitude, a.LONGITUDE AS air_longitude,
       t.LOCAL AS traffic_sensor, t.LATITUDE AS traffic_latitude, t.LONGITUDE AS traffic_longitude,
       {_duck_haversine('a.LATITUDE', 'a.LONGITUDE', 't.LATITUDE', 't.LONGITUDE')} AS distance_km
FROM ({mem}) a, ({mem}) t
WHERE a.Type = 'AIR QUALITY' AND t.Type = 'ROAD TRAFFIC' AND {cond}"""


def _readings_sql():
    from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL
    return COMBINED_MEASUREMENTS_SQL


SENSOR_PAIRS_HAVERSINE_SQL = _duck_member_pairs(_readings_sql(), 1.0, "haversine")

SENSOR_PAIRS_BY_NAME_SQL = (
    f"SELECT air_sensor, traffic_sensor, distance_km FROM ({_duck_member_pairs(_readings_sql(), 1.0, 'planar')}) p"
)

_STORED_MEMBERS_SQL = """
SELECT * FROM star_location WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND location_id IN (SELECT location_id FROM star_location GROUP BY location_id HAVING count(*) = 1)"""

SENSOR_DISTANCE_TABLE_SQL = f"""
SELECT a.location_id AS air_id, t.location_id AS traffic_id,
       {_duck_haversine('a.latitude', 'a.longitude', 't.latitude', 't.longitude')} AS distance
FROM ({_STORED_MEMBERS_SQL}) a, ({_STORED_MEMBERS_SQL}) t
WHERE a.sensor_type = 'AIR QUALITY' AND t.sensor_type = 'ROAD TRAFFIC'
  AND {_duck_planar('a.latitude', 'a.longitude', 't.latitude', 't.longitude')} <= 5.0 / 6371.0"""

NEAREST_TRAFFIC_SENSOR_SQL = f"""
SELECT air_id, traffic_id, distance_km FROM (
  SELECT a.location_id AS air_id, t.location_id AS traffic_id,
         {_duck_haversine('a.latitude', 'a.longitude', 't.latitude', 't.longitude')} AS distance_km,
         row_number() OVER (PARTITION BY a.location_id ORDER BY
           {_duck_haversine('a.latitude', 'a.longitude', 't.latitude', 't.longitude')}, t.location_id) AS rn
  FROM ({_STORED_MEMBERS_SQL}) a, ({_STORED_MEMBERS_SQL}) t
  WHERE a.sensor_type = 'AIR QUALITY' AND t.sensor_type = 'ROAD TRAFFIC') x
WHERE rn = 1"""


def _duck_city(lat, lon):
    from airgrid.functions.geo import CITY_BOXES
    whens = " ".join(
        f"WHEN {lat} BETWEEN {a} AND {b} AND {lon} BETWEEN {c} AND {d} THEN '{code}'"
        for code, a, b, c, d in CITY_BOXES
    )
    return f"(CASE {whens} END)"


SENSOR_CITY_ASSIGNMENT_SQL = f"""
SELECT Type, LOCAL, LATITUDE, LONGITUDE, {_duck_city('LATITUDE', 'LONGITUDE')} AS city
FROM ({_duck_members(_readings_sql())}) m"""


def _air_readings_sql():
    from airgrid.operators.reports import AIR_READINGS_SQL
    return AIR_READINGS_SQL


CITY_HOURLY_AIR_MEANS_SQL = f"""
SELECT city, PARAMETRO, hour_start, count(DISTINCT LOCAL) AS stations, count(*) AS readings,
       avg(VALOR) AS mean_value
FROM (SELECT *, {_duck_city('LATITUDE', 'LONGITUDE')} AS city FROM ({_air_readings_sql()}) r) x
WHERE city IS NOT NULL GROUP BY city, PARAMETRO, hour_start"""


def _paired_sql():
    from airgrid.operators.readings import readings_sql
    m = _readings_sql()
    no2 = readings_sql(m, "Type = 'AIR QUALITY' AND PARAMETRO = 'NO2'")
    veh = readings_sql(m, "Type = 'ROAD TRAFFIC' AND PARAMETRO = 'Total Vehicles'")
    pairs = f"SELECT DISTINCT air_sensor, traffic_sensor FROM ({SENSOR_PAIRS_HAVERSINE_SQL}) p"
    return f"""
SELECT p.air_sensor, p.traffic_sensor, n.hour_start, n.no2_mean, v.vehicles
FROM ({pairs}) p
JOIN (SELECT LOCAL, hour_start, avg(VALOR) AS no2_mean FROM ({no2}) a GROUP BY LOCAL, hour_start) n
  ON n.LOCAL IS NOT DISTINCT FROM p.air_sensor
JOIN (SELECT LOCAL, hour_start, sum(VALOR) AS vehicles FROM ({veh}) b GROUP BY LOCAL, hour_start) v
  ON v.LOCAL IS NOT DISTINCT FROM p.traffic_sensor AND v.hour_start = n.hour_start"""


PAIRED_HOURLY_READINGS_SQL = _paired_sql()

NO2_TRAFFIC_CORRELATION_SQL = f"""
SELECT air_sensor, traffic_sensor, count(*) AS n_hours,
  CASE WHEN stddev_pop(no2_mean) > 0 AND stddev_pop(vehicles) > 0 THEN corr(no2_mean, vehicles) END AS pearson_r
FROM ({PAIRED_HOURLY_READINGS_SQL}) p GROUP BY air_sensor, traffic_sensor HAVING count(*) >= 24"""
