"""Cleaning of the sensor feeds: hand-built rows with padding, tokens, offsets."""

import datetime as dt
import re

from pyspark.sql import functions as F

from airgrid.operators import measurements as m
from airgrid.sources.tables import AIR_RAW_SCHEMA, TRAFFIC_RAW_SCHEMA, read_table
from oracle import compare, duck_connection

FT = dt.datetime(2024, 1, 9, 0, 0)


def air_rows(spark, rows):
    full = [r + (FT,) for r in rows]
    return spark.createDataFrame(full, AIR_RAW_SCHEMA)


def traffic_rows(spark, rows):
    full = [r + (FT,) for r in rows]
    return spark.createDataFrame(full, TRAFFIC_RAW_SCHEMA)


def test_air_cleaning_rules(spark):
    # Made-up feed rows for the test: padding, tokens, offsets and invalid text.
    raw = air_rows(spark, [
        ("2024-01-05 23:00:00", "Praça A", 38.72, -9.14, "NO2", "  µg/m3 ", "41.5", "a.csv", 1),
        ("2024-01-06T00:30:00+01:00", "Praça A", 38.72, -9.14, "NO2", " µg/m3\t", "NA", "a.csv", 2),
        ("2024-01-06T00:00:00Z", "Praça A", 38.72, -9.14, "PM10", None, "-3", "a.csv", 3),
        (None, "Praça A", 38.72, -9.14, "PM10", "ug/m3", "", "a.csv", 4),
        ("n/d", "Praça A", 38.72, -9.14, "PM10", "ug/m3", "1", "a.csv", 5),
        ("2024-02-30 25:00:00", "Praça A", 38.72, -9.14, "PM10", "ug/m3", "1", "a.csv", 6),
        ("2024-01-06 01:00:00", "Praça A", 38.72, -9.14, "PM10", "ug/m3", "12,5", "a.csv", 7),
        ("2024-01-06 01:00:00", "Praça A", 38.72, -9.14, "PM10", "ug/m3", "<LD", "a.csv", 8),
    ])
    out = {r.line_number: r for r in m.clean_air(raw).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].UNIDADE == "µg/m3" and out[1].VALOR == 41.5 and out[1].is_weekend is False
    # +01:00 means the wall time is one hour ahead of UTC
    assert out[2].DTM_UTC == dt.datetime(2024, 1, 5, 23, 30) and out[2].VALOR is None
    assert out[2].UNIDADE == "µg/m3" and out[2].is_weekend is False and out[2].DAY == 5
    assert out[3].DTM_UTC == dt.datetime(2024, 1, 6) and out[3].is_weekend is True and out[3].VALOR == -3.0
    assert out[4].DTM_UTC is None and out[4].is_weekend is False and out[4].YEAR is None
    q = {r.line_number: r.reason for r in m.quarantine(raw, traffic_rows(spark, [])).collect()}
    assert q == {5: "bad_time", 6: "bad_time", 7: "bad_value", 8: "bad_value"}


def test_traffic_unpivot_and_nan(spark):
    raw = traffic_rows(spark, [
        ("2024-01-06 00:00:00", "Rua N", 38.728, -9.14, " vehicles", 60.0, 40.0, 5.0, 3.0, 15.0, 7.0, 40.0, 30.0, "t.csv", 1),
        ("2024-01-06 00:00:00", "Rua E", 38.72, -9.13, "vehicles", 10.0, 20.0, 1.0, None, 2.0, 5.0, 7.0, float("nan"), "t.csv", 2),
        ("sem data", "Rua E", 38.72, -9.13, "vehicles", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "t.csv", 3),
    ])
    got = {(r.LOCAL, r.PARAMETRO): r.VALOR for r in m.clean_traffic(raw).collect()}
    assert got == {
        ("Rua N", "Total Vehicles"): 100.0, ("Rua N", "Total Large Vehicles"): 8.0,
        ("Rua N", "Total Medium Vehicles"): 22.0, ("Rua N", "Total Small Vehicles"): 70.0,
        ("Rua E", "Total Vehicles"): 30.0, ("Rua E", "Total Large Vehicles"): None,
        ("Rua E", "Total Medium Vehicles"): 7.0, ("Rua E", "Total Small Vehicles"): None,
    }
    units = {r.UNIDADE for r in m.clean_traffic(raw).collect()}
    assert units == {"vehicles"}


def test_cleaning_plan_has_no_shuffle_and_no_python(spark, small_dir):
    from airgrid.plans.measurements import measurements_frame

    plan = measurements_frame(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_cleaning_compiles_to_machine_code(spark, small_dir, capsys):
    # The JVM only interprets methods above 8,000 bytes.  Most jobs filter on the time once more.
    air = m.clean_air(read_table(spark, small_dir, "air_readings")).where("DTM_UTC is not null")
    air.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_combined_matches_expected_sql(spark, small_dir, odd_dir):
    from airgrid.plans.measurements import measurements_frame

    for d in (small_dir, odd_dir):
        con = duck_connection(d)
        missing, extra = compare(measurements_frame(spark, d), con, m.COMBINED_MEASUREMENTS_SQL)
        assert not missing and not extra


def test_combined_job_writes_partitioned_table(spark, small_dir, scratch_dir):
    from airgrid.plans.measurements import combined_measurements, measurements_frame

    out = combined_measurements(spark, small_dir, out_dir=scratch_dir)
    assert out.count() == measurements_frame(spark, small_dir).count()
    assert sorted(out.columns) == sorted(m.MEASUREMENT_COLUMNS)
    import os
    assert any(name.startswith("YEAR=") for name in os.listdir(f"{scratch_dir}/measurements"))
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert rejected.where(F.col("reason").isNull()).count() == 0
