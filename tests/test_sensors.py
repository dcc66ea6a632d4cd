"""The sensor registry: spellings united, current positions, the spelling map."""

import datetime as dt

from airgrid.operators import sensors
from airgrid.plans import reports
from oracle import compare, duck_connection
from test_warehouse import measurement_rows

DAY = dt.datetime(2024, 1, 5)
HOUR = dt.timedelta(hours=1)


def test_spellings_become_one_sensor_with_its_latest_position(spark):
    # Made-up readings: composed, decomposed and padded spellings, a moved sensor, equal times, missing positions.
    air = lambda hours, name, lat, lon, file, line: (
        DAY + hours * HOUR, name, lat, lon, "NO2", "u", 1.0, "AIR QUALITY", file, line)
    measurements = measurement_rows(spark, [
        air(0, "Praça", 1.0, 1.0, "a.csv", 1),
        air(2, "Praça", 2.0, 2.0, "a.csv", 2),
        air(2, " Praça ", 3.0, 3.0, "b.csv", 2),
        air(2, "Praça", 4.0, 4.0, "b.csv", 3),
        air(3, "Praça", None, 5.0, "b.csv", 4),
        air(3, "praça", None, None, "b.csv", 5),
        (DAY, "Praça", 9.0, 9.0, "Total Vehicles", "u", 1.0, "ROAD TRAFFIC", "t.csv", 1),
        (None, "Praça", 8.0, 8.0, "NO2", "u", 1.0, "AIR QUALITY", "z.csv", 1),
        (DAY, None, 8.0, 8.0, "NO2", "u", 1.0, "AIR QUALITY", "z.csv", 2),
    ])
    got = sorted(map(tuple, sensors.sensor_registry(sensors.named_spellings(measurements.union(measurements))).collect()))
    assert got == [
        ("AIR QUALITY", "Praça", 3, DAY, DAY + 3 * HOUR, 3.0, 3.0),
        ("AIR QUALITY", "praça", 1, DAY + 3 * HOUR, DAY + 3 * HOUR, None, None),
        ("ROAD TRAFFIC", "Praça", 1, DAY, DAY, 9.0, 9.0),
    ]


def test_registry_matches_expected_sql_and_writes_the_map(spark, odd_dir, scratch_dir):
    registry = reports.sensor_registry(spark, odd_dir, scratch_dir + "/spellings")
    missing, extra = compare(registry, duck_connection(odd_dir), sensors.SENSOR_REGISTRY_SQL)
    assert not missing and not extra
    spellings = spark.read.parquet(scratch_dir + "/spellings")
    assert spellings.select("Type", "LOCAL").distinct().count() == spellings.count()
    assert spellings.select("Type", "name").distinct().count() == registry.count()
