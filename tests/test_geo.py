"""Radius joins against brute force, nearest neighbours, components, city boxes."""

import itertools
import math
import random

from pyspark.sql import functions as F

from airgrid.functions.geo import city_of
from airgrid.operators.geo_join import connected_components, radius_join
from airgrid.plans import geo as G
from oracle import compare, duck_connection

R = 6371.0


def hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def planar(a, b):
    return math.hypot(math.radians(b[0]) - math.radians(a[0]), math.radians(b[1]) - math.radians(a[1]))


def points(n, seed, lat0=38.72, lon0=-9.14, spread=0.1):
    rnd = random.Random(seed)
    return [(i, lat0 + rnd.uniform(-spread, spread), lon0 + rnd.uniform(-spread, spread)) for i in range(n)]


def test_fixture_distances(spark):
    air = spark.createDataFrame([(0, 38.72, -9.14)], "aid long, alat double, alon double")
    traffic = [(1, 38.72, -9.14), (2, 38.728, -9.14), (3, 38.72, -9.13), (4, 38.76, -9.14),
               (5, 38.72, -9.09), (6, 41.15, -8.61)]
    t = spark.createDataFrame(traffic, "tid long, tlat double, tlon double")
    def ids(km, metric):
        return sorted(r.tid for r in radius_join(air, t, km, metric, ("alat", "alon"), ("tlat", "tlon")).collect())
    assert ids(1, "planar") == [1, 2]
    assert ids(1, "haversine") == [1, 2, 3]
    assert ids(5, "planar") == [1, 2, 3, 4]
    assert ids(5, "haversine") == [1, 2, 3, 4, 5]
    d = {r.tid: r.distance_km for r in radius_join(air, t, 5, "haversine", ("alat", "alon"), ("tlat", "tlon")).collect()}
    assert abs(d[2] - 0.889559) < 1e-6 and abs(d[5] - 4.337781) < 1e-6


def test_grid_join_equals_brute_force(spark):
    a = points(300, 1)
    b = points(300, 2)
    # odd rows: a null coordinate, a point on the date line and near a pole
    a += [(900, None, -9.14), (901, 89.999, 10.0), (902, 10.0, 179.9999)]
    b += [(900, 89.999, -170.0), (901, 10.0, -179.9999)]
    left = spark.createDataFrame(a, "aid long, alat double, alon double")
    right = spark.createDataFrame(b, "bid long, blat double, blon double")
    for km, metric, dist in [(1.0, "planar", lambda p, q: planar(p, q) <= km / R),
                             (1.0, "haversine", lambda p, q: hav(p, q) <= km),
                             (3.0, "haversine", lambda p, q: hav(p, q) <= 3.0)]:
        got = {(r.aid, r.bid) for r in radius_join(left, right, km, metric, ("alat", "alon"), ("blat", "blon")).collect()}
        want = {(p[0], q[0]) for p, q in itertools.product(a, b)
                if p[1] is not None and dist(p[1:], q[1:])}
        assert got == want, (km, metric)


def test_components_brute_force(spark):
    pts = points(120, 5, spread=0.05)
    nodes = spark.createDataFrame(pts, "location_id long, latitude double, longitude double")
    a = nodes.select(F.col("location_id").alias("src"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = nodes.select(F.col("location_id").alias("dst"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    edges = radius_join(a, b, 1.0, "haversine", ("a_lat", "a_lon"), ("b_lat", "b_lon")).where("src < dst")
    got = {r.location_id: (r.component_id, r.size) for r in connected_components(nodes, edges, "location_id").collect()}
    parent = {p[0]: p[0] for p in pts}
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for p, q in itertools.combinations(pts, 2):
        if hav(p[1:], q[1:]) <= 1.0:
            ra, rb = find(p[0]), find(q[0])
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in pts:
        comps.setdefault(find(p[0]), []).append(p[0])
    for root, members in comps.items():
        for m in members:
            assert got[m] == (min(members), len(members))


def test_city_boxes_include_bounds(spark):
    df = spark.createDataFrame([(41.1150, -8.6890), (38.8070, -9.0921), (38.80701, -9.0921), (None, 1.0)],
                               "lat double, lon double")
    assert [r.c for r in df.select(city_of("lat", "lon").alias("c")).collect()] == [
        "PRT_porto", "PRT_lisbon", None, None]


def test_geo_jobs_match_brute_force_sql(spark, odd_dir):
    con = duck_connection(odd_dir)
    for job, sql in [
        (G.sensor_pairs_haversine, G.SENSOR_PAIRS_HAVERSINE_SQL),
        (G.sensor_pairs_by_name, G.SENSOR_PAIRS_BY_NAME_SQL),
        (G.sensor_distance_table, G.SENSOR_DISTANCE_TABLE_SQL),
        (G.nearest_traffic_sensor, G.NEAREST_TRAFFIC_SENSOR_SQL),
        (G.sensor_city_assignment, G.SENSOR_CITY_ASSIGNMENT_SQL),
        (G.city_hourly_air_means, G.CITY_HOURLY_AIR_MEANS_SQL),
        (G.paired_hourly_readings, G.PAIRED_HOURLY_READINGS_SQL),
        (G.no2_traffic_correlation, G.NO2_TRAFFIC_CORRELATION_SQL),
    ]:
        missing, extra = compare(job(spark, odd_dir), con, sql)
        assert not missing and not extra, job.__name__


def test_correlation_of_a_constant_series_is_null(spark):
    rows = [("a", "flat", float(h), 7.0) for h in range(24)] + [("a", "rising", float(h), 2.0 * h) for h in range(24)]
    hours = spark.createDataFrame(rows, "air_sensor string, traffic_sensor string, no2_mean double, vehicles double")
    got = {r.traffic_sensor: r.pearson_r for r in G.hourly_correlation(hours).collect()}
    assert got["flat"] is None
    assert abs(got["rising"] - 1) < 1e-12


def test_radius_join_plan_has_no_nested_loop(spark, small_dir):
    plan = G.sensor_pairs_haversine(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_components_on_a_long_chain(spark):
    # A chain of 200 nodes given in scrambled id order: one component.
    n = 200
    order = list(range(n))
    random.Random(3).shuffle(order)
    nodes = spark.createDataFrame([(i,) for i in range(n)], "location_id long")
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)], "src long, dst long")
    got = {(r.component_id, r.size) for r in connected_components(nodes, edges, "location_id").collect()}
    assert got == {(0, n)}
