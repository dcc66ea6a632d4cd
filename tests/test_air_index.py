"""The hourly air quality index, exposure ranks and the city overview."""

import datetime as dt

import pytest

from airgrid.operators import air_index
from airgrid.operators.warehouse import BATCH_SPLIT_BYTES
from airgrid.plans import cities, reports
from oracle import compare, duck_connection

START = dt.datetime(2024, 1, 31, 22)
SCHEMA = "LOCAL string, PARAMETRO string, hour_start timestamp_ntz, VALOR double"


def hour(n):
    return START + dt.timedelta(hours=n)


def test_index_names_the_worst_pollutant(spark):
    # Made-up readings: values on a bound, a tie, a station without a name, a day of particles.
    rows = [
        ("on bound", "NO2", hour(0), 40.0), ("on bound", "O3", hour(0), 0.1 + 49.9),
        ("above", "NO2", hour(0), 40.0001), ("above", "O3", hour(0), 20.0),
        ("tie", "PM2.5", hour(0), 11.0), ("tie", "O3", hour(0), 51.0), ("tie", "CO", hour(0), 9000.0),
        (None, "O3", hour(0), 381.0), ("minutes", "NO2", hour(0), 10.0), ("minutes", "NO2", hour(0), 90.0),
        ("day", "PM10", hour(0), 300.0), ("day", "PM10", hour(23), 0.0), ("day", "PM10", hour(24), 10.0),
    ]
    got = {tuple(r) for r in air_index.hourly_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("on bound", hour(0), 1, "NO2", 2), ("above", hour(0), 2, "NO2", 2), ("tie", hour(0), 2, "O3", 2),
        (None, hour(0), 6, "O3", 1), ("minutes", hour(0), 2, "NO2", 1),
        ("day", hour(0), 6, "PM10", 1), ("day", hour(23), 5, "PM10", 1), ("day", hour(24), 1, "PM10", 1),
    }


def test_equal_exposures_share_a_rank(spark):
    # Made-up readings: 25 is the level itself; the last two hours lie in February.
    above = {"a": [26, 30, 25], "b": [40, 27], "c": [25, 25.1], None: [1], "d": [1, 1, 99]}
    rows = [(name, "NO2", hour(i), float(v)) for name, values in above.items() for i, v in enumerate(values)]
    got = {tuple(r) for r in air_index.exposure_ranking(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("NO2", 2024, 1, "a", 2, 2, 1), ("NO2", 2024, 1, "b", 2, 2, 1), ("NO2", 2024, 1, "c", 2, 1, 3),
        ("NO2", 2024, 1, None, 1, 0, 4), ("NO2", 2024, 1, "d", 2, 0, 4),
        ("NO2", 2024, 2, "a", 1, 0, 2), ("NO2", 2024, 2, "d", 1, 1, 1),
    }


def test_readings_are_ranked_in_one_pass_by_small_tasks(spark, small_dir, monkeypatch):
    splits = []

    def record(df, label):
        splits.append(int(spark.conf.get("spark.sql.files.maxPartitionBytes")))
        return materialise(df, label)

    materialise = air_index.materialise
    monkeypatch.setattr(air_index, "materialise", record)
    plan = reports.sensor_exposure_ranking(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert splits == [BATCH_SPLIT_BYTES]
    assert "air_readings" not in plan and "DTM_UTC" not in plan


def test_an_hour_missing_from_one_series_keeps_the_others(spark):
    series = [spark.createDataFrame(rows, f"k int, {name} int") for name, rows in
              (("a", [(1, 10), (2, 20)]), ("b", [(2, 0)]), ("c", [(3, 30), (1, 31)]))]
    assert {tuple(r) for r in cities.align_series(series, ["k"]).collect()} == {
        (1, 10, None, 31), (2, 20, 0, None), (3, None, None, 30)}


@pytest.mark.parametrize("job,sql", [
    (reports.hourly_air_quality_index, air_index.HOURLY_AIR_QUALITY_INDEX_SQL),
    (reports.sensor_exposure_ranking, air_index.SENSOR_EXPOSURE_RANKING_SQL),
    (cities.city_hourly_overview, cities.CITY_HOURLY_OVERVIEW_SQL),
])
def test_jobs_match_expected_sql(spark, odd_dir, job, sql):
    missing, extra = compare(job(spark, odd_dir), duck_connection(odd_dir), sql)
    assert not missing and not extra
