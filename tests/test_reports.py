"""Report jobs compared with their expected-result SQL on the small and odd tables."""

import datetime
import re

import pytest

from airgrid import session
from airgrid.operators import reports as R
from airgrid.operators.warehouse import BATCH_SPLIT_BYTES
from airgrid.plans import reports as P


def test_deduplication_combines_map_side_before_the_shuffle(spark, small_dir):
    # A key repeated on many rows is reduced in each task before any exchange.
    plan = P.hourly_air_means(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert "partial_max" in plan[first_exchange:]


def test_rows_of_one_sensor_are_neighbours_in_the_shuffle(spark, small_dir):
    # Rows are sorted by the grouping keys before the exchange; with time first, no neighbours are alike.
    plan = P.hourly_air_means(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"\w+(?=#)", re.search(r"SortAggregate\(key=\[([^\]]+)\], functions=\[partial_max", plan)[1])
    assert keys[0] == "LOCAL" and keys.index("DTM_UTC") > keys.index("PARAMETRO")


def test_gaps_are_found_in_tasks_that_grow_in_number_not_in_size(spark, small_dir, monkeypatch):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions", "spark.sql.files.openCostInBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    inside = []
    monkeypatch.setattr(P, "materialise", lambda df, label: inside.append([spark.conf.get(n) for n in names]) or df)
    before = [spark.conf.get(n) for n in names]
    P.sensor_gap_intervals(spark, small_dir)
    assert int(inside[0][0]) == BATCH_SPLIT_BYTES
    assert [spark.conf.get(n) for n in names] == before
    # However small the split, a shuffle goes to as many tasks as read the tables.
    feeds = P.measurements_frame(spark, small_dir)
    with session.small_tasks(feeds, 4096):
        assert int(spark.conf.get(names[1])) == feeds.rdd.getNumPartitions() > int(before[1])


def test_exceedances_beyond_the_exact_decimals(spark):
    day = datetime.date(2024, 1, 5)
    rows = [("just above", 15.0000000001), ("on level", 15.0), ("huge", 1e30), ("below", 14.9999999999),
            ("mean on level", 14.9), ("mean on level", 15.1)]
    readings = spark.createDataFrame(
        [(local, "PM2.5", day, value) for local, value in rows],
        "LOCAL string, PARAMETRO string, reading_date date, VALOR double",
    )
    assert {r.LOCAL for r in R.daily_exceedances(readings).collect()} == {"just above", "huge"}
    days = {r.LOCAL: r.exceed_days for r in R.guideline_exceedance_days(readings).collect()}
    assert days == {"just above": 1, "huge": 1, "on level": 0, "below": 0, "mean on level": 0}
