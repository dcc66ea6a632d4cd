"""Star schema: ids, incremental loads, reruns, checks, cascade delete."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid import session
from airgrid.operators import corrections as fixes
from airgrid.operators import warehouse as wh
from airgrid.operators.measurements import COMBINED_MEASUREMENTS_SQL, MEASUREMENT_SCHEMA
from airgrid.plans import warehouse as jobs
from airgrid.plans.measurements import measurements_frame
from oracle import compare, duck_connection

T6 = dt.datetime(2024, 1, 6)


def measurement_rows(spark, rows):
    full = []
    for ts, local, lat, lon, par, unit, val, typ, src, line in rows:
        cal = (ts.year, ts.month, ts.day, ts.hour, ts.weekday() >= 5) if ts else (None, None, None, None, False)
        full.append((ts, local, lat, lon, par, unit, val, typ) + cal + (src, line))
    return spark.createDataFrame(full, MEASUREMENT_SCHEMA)


def sample(spark):
    # Made-up measurements for the test: a late file, a repeated key and a null unit.
    return measurement_rows(spark, [
        (T6, "Praça A", 38.72, -9.14, "NO2", "µg/m3", 30.0, "AIR QUALITY", "air/a.csv", 2),
        (T6, "Praça A", 38.72, -9.14, "NO2", "µg/m3", 31.0, "AIR QUALITY", "air/late/b.csv", 1),
        (T6, "Praça A", 38.72, -9.14, "NO2", "µg/m3", 32.0, "AIR QUALITY", "air/late/b.csv", 2),
        (T6, "Praça A", 38.72, -9.14, "PM2.5", None, 7.0, "AIR QUALITY", "air/late/b.csv", 3),
        (None, "Praça A", 38.72, -9.14, "PM10", "µg/m3", None, "AIR QUALITY", "air/a.csv", 3),
        (T6, "Rua N", 38.728, -9.14, "Total Vehicles", "vehicles", 100.0, "ROAD TRAFFIC", "t.csv", 1),
    ])


def test_full_build_keeps_first_per_key_and_null_units(spark, scratch_dir):
    star = wh.build_star(sample(spark))
    wh.write_star(wh.Warehouse(spark, scratch_dir), star)
    w = wh.Warehouse(spark, scratch_dir)
    assert w.table(wh.LOCATION).count() == 2
    assert w.table(wh.DATETIME).count() == 2          # the null time is a member too
    assert w.table(wh.PARAMETER).count() == 4
    facts = w.table(wh.FACTS)
    assert facts.count() == 4
    # greatest source_file wins, then the lowest line: late/b.csv line 1
    no2 = w.table(wh.PARAMETER).where("parameter_name = 'NO2'").first().parameter_id
    assert facts.where(F.col("parameter_id") == no2).first().value == 31.0


def test_incremental_load_reuses_ids_and_reruns_add_nothing(spark, scratch_dir):
    w = wh.Warehouse(spark, scratch_dir)
    first = measurement_rows(spark, [
        (T6, "Praça A", 38.72, -9.14, "NO2", "µg/m3", 30.0, "AIR QUALITY", "air/a.csv", 2),
        (T6, "Praça A", 38.72, -9.14, "PM2.5", None, 7.0, "AIR QUALITY", "air/a.csv", 3),
    ])
    wh.write_star(w, wh.build_star(first))
    before = {tuple(r) for r in w.table(wh.PARAMETER).collect()}
    result = wh.load_incremental(w, sample(spark))
    # only the unseen keys are added; the stored NO2 value 30.0 is never corrected
    assert result.facts_added == 2
    stored = {tuple(r) for r in w.table(wh.PARAMETER).collect()}
    assert before <= stored
    assert w.table(wh.FACTS).count() == 4
    again = wh.load_incremental(w, sample(spark))
    assert again.facts_added == 0
    assert w.table(wh.FACTS).count() == 4
    assert w.table(wh.PARAMETER).count() == 4
    ids = [r.parameter_id for r in w.table(wh.PARAMETER).collect()]
    assert sorted(ids) == [1, 2, 3, 4]


def test_star_jobs_match_expected_sql(spark, odd_dir):
    con = duck_connection(odd_dir)
    for job, sql in [
        (jobs.star_full_build, wh.star_full_build_sql(COMBINED_MEASUREMENTS_SQL)),
        (jobs.stored_fact_conflicts, wh.stored_fact_conflicts_sql(COMBINED_MEASUREMENTS_SQL)),
        (jobs.fact_wide_view, wh.FACT_WIDE_VIEW_SQL),
        (jobs.monthly_parameter_stats, wh.MONTHLY_PARAMETER_STATS_SQL),
        (jobs.star_key_check, wh.STAR_KEY_CHECK_SQL),
        (jobs.star_orphan_check, wh.STAR_ORPHAN_CHECK_SQL),
    ]:
        missing, extra = compare(job(spark, odd_dir), con, sql)
        assert not missing and not extra, job.__name__


def test_incremental_and_cascade_on_a_copy(spark, odd_dir, scratch_dir):
    con = duck_connection(odd_dir)
    w = wh.Warehouse(spark, scratch_dir).restore_from(jobs.stored_tables(spark, odd_dir))
    missing, extra = compare(jobs.star_incremental_load(spark, odd_dir, scratch_dir), con,
                             wh.star_incremental_load_sql(COMBINED_MEASUREMENTS_SQL))
    assert not missing and not extra
    assert jobs.star_incremental_load(spark, odd_dir, scratch_dir).count() == 0
    w2 = wh.Warehouse(spark, scratch_dir + "-b").restore_from(jobs.stored_tables(spark, odd_dir))
    missing, extra = compare(jobs.star_cascade_delete(spark, w2.root), con, wh.STAR_CASCADE_DELETE_SQL)
    assert not missing and not extra
    assert w2.table(wh.LOCATION).where("sensor_type = 'ROAD TRAFFIC'").count() == 0
    assert w.table(wh.FACTS).count() > 0


def test_key_check_finds_planted_problems(spark):
    long_name = "x" * 69
    loc = spark.createDataFrame(
        [(1, "a", 1.0, 1.0, "AIR QUALITY"), (1, "b", 1.0, 1.0, "AIR QUALITY"),
         (2, long_name, 1.0, 1.0, "AIR QUALITY")], wh.LOCATION_SCHEMA)
    facts = spark.createDataFrame([(1, 1, 1, 1.0, "u"), (1, 1, 1, 2.0, "u"), (None, 1, 1, 1.0, "u")],
                                  wh.FACT_SCHEMA)
    got = {tuple(r) for r in wh.key_problems({wh.LOCATION: loc, wh.FACTS: facts}).collect()}
    assert got == {
        ("Location", "1", "repeated_key", None, 2),
        ("Location", "2", "long_text", "name", 1),
        ("Fact_Measurements", "1,1,1", "repeated_key", None, 2),
        ("Fact_Measurements", ",1,1", "null_key", None, 1),
    }


def test_cascade_delete_removes_facts_and_distance_pairs(spark, scratch_dir):
    # Made-up star rows for the test: two air stations, one counter, one orphan fact.
    w = wh.Warehouse(spark, scratch_dir).restore_from({
        wh.LOCATION: spark.createDataFrame(
            [(1, "A", 38.7, -9.1, "AIR QUALITY"), (2, "B", 38.71, -9.1, "AIR QUALITY"),
             (3, "R", 38.7, -9.11, "ROAD TRAFFIC")], wh.LOCATION_SCHEMA),
        wh.FACTS: spark.createDataFrame(
            [(1, 1, 1, 1.0, "u"), (1, 3, 4, 9.0, "v"), (1, 99, 1, 2.0, "u")], wh.FACT_SCHEMA),
        wh.DISTANCE: spark.createDataFrame([(1, 3, 0.87), (2, 3, 1.4)], wh.DISTANCE_SCHEMA),
    })
    doomed = spark.createDataFrame([(3,)], "location_id long")
    facts = {tuple(r) for r in wh.cascade_delete(w, doomed).collect()}
    assert facts == {(1, 1, 1, 1.0, "u"), (1, 99, 1, 2.0, "u")}
    assert [r.location_id for r in w.table(wh.LOCATION).orderBy("location_id").collect()] == [1, 2]
    assert w.table(wh.DISTANCE).count() == 0


class Stopped(Exception):
    """Stands for a job that is killed."""


def small_star(spark, root):
    # Made-up star rows for the test: a repeated fact, an orphan, a null value and a repeated member id.
    return wh.Warehouse(spark, root).restore_from({
        wh.LOCATION: spark.createDataFrame(
            [(5, "A", 38.7, -9.1, "AIR QUALITY"), (4, "A", 38.7, -9.1, "AIR QUALITY"), (6, "B", None, None, "AIR QUALITY")],
            wh.LOCATION_SCHEMA),
        wh.DATETIME: spark.createDataFrame([(1, T6, 0, 6, 1, 2024, True)], wh.DATETIME_SCHEMA),
        wh.PARAMETER: spark.createDataFrame([(1, "NO2", "AIR QUALITY", None), (2, "O3", "AIR QUALITY", "u")], wh.PARAMETER_SCHEMA),
        wh.FACTS: spark.createDataFrame(
            [(1, 4, 1, 10.0, "x"), (1, 4, 1, 12.0, "y"), (1, 6, 2, None, None), (1, 4, 2, 7.0, None), (9, 9, 9, 1.0, None)],
            wh.FACT_SCHEMA),
    })


def made_up_fixes(spark):
    return measurement_rows(spark, [
        (T6, "A", 38.7, -9.1, "NO2", None, 11.0, "AIR QUALITY", "air/a-fix.csv", 1),
        (T6, "A", 38.7, -9.1, "NO2", None, 12.0, "AIR QUALITY", "air/b-fix.csv", 1),
        (T6, "A", 38.7, -9.1, "NO2", None, 13.0, "AIR QUALITY", "air/b-fix.csv", 2),
        (T6, "A", 38.7, -9.1, "O3", "u", None, "AIR QUALITY", "air/b-fix.csv", 3),
        (T6, "B", None, None, "O3", "u", 5.0, "AIR QUALITY", "air/b-fix.csv", 4),
        (T6, "new", 1.0, 1.0, "O3", "u", 5.0, "AIR QUALITY", "air/b-fix.csv", 5),
        (T6, "A", 38.7, -9.1, "O3", "u", 99.0, "AIR QUALITY", "air/c.csv", 1),
    ])


CHANGES = [(1, 4, 1, 10.0, 12.0, "air/b-fix.csv", 1), (1, 4, 2, 7.0, None, "air/b-fix.csv", 3),
           (1, 6, 2, None, 5.0, "air/b-fix.csv", 4)]
CORRECTED = [(1, 4, 1, 12.0, "x"), (1, 4, 1, 12.0, "y"), (1, 4, 2, None, None), (1, 6, 2, 5.0, None), (9, 9, 9, 1.0, None)]


@pytest.mark.parametrize("stop_at", [None, "write 1", "write 2", "move 1", "move 2", "move 3"])
def test_corrections_survive_a_stop_at_any_step(spark, scratch_dir, monkeypatch, stop_at):
    small_star(spark, scratch_dir)
    load = lambda: fixes.apply_corrections(w := wh.Warehouse(spark, scratch_dir), fixes.late_corrections(w, made_up_fixes(spark)))
    if stop_at:
        done = {"write": 0, "move": 0}

        def counted(step, action):
            def run(*args, **kwargs):
                done[step] += 1
                if f"{step} {done[step]}" == stop_at:
                    raise Stopped
                return action(*args, **kwargs)
            return run

        with monkeypatch.context() as patch:
            patch.setattr(wh.Warehouse, "write", counted("write", wh.Warehouse.write))
            patch.setattr(session, "move", counted("move", session.move))
            with pytest.raises(Stopped):
                load()
    else:
        assert load() == 3
    load()
    w = wh.Warehouse(spark, scratch_dir)
    assert sorted(map(tuple, w.table(wh.FACTS).collect()), key=str) == sorted(CORRECTED, key=str)
    record = w.table(wh.CORRECTIONS).select(*wh.SCHEMAS[wh.CORRECTIONS].fieldNames())
    assert sorted(map(tuple, record.collect()), key=str) == sorted(CHANGES, key=str)
    assert load() == 0 and w.table(wh.CORRECTIONS).count() == 3


def test_corrections_match_expected_sql(spark, odd_dir):
    missing, extra = compare(jobs.late_fact_corrections(spark, odd_dir), duck_connection(odd_dir), jobs.LATE_FACT_CORRECTIONS_SQL)
    assert not missing and not extra


def test_distance_pairs_name_each_missing_end(spark):
    # Made-up pairs for the test.
    locations = spark.createDataFrame([(1,), (1,), (2,)], "location_id long")
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 1.5), (3, 4, 2.5), (None, 2, 3.5)], wh.DISTANCE_SCHEMA)
    assert sorted(map(tuple, wh.orphan_distances(locations, pairs).collect()), key=str) == sorted([
        (1, 3, 1.5, "traffic_id"), (3, 4, 2.5, "air_id"), (3, 4, 2.5, "traffic_id"), (None, 2, 3.5, "air_id")], key=str)


def few_measurements(spark):
    # Made-up measurements of one station, the second hour sent twice.
    return measurement_rows(spark, [
        (T6 + dt.timedelta(hours=hour), "a", 41.0, -8.0, "NO2", "ug", 5.0 + n, "AIR QUALITY", f"f{n}.csv", n)
        for n, hour in enumerate((0, 1, 1, 2))
    ])


def test_batch_is_kept_as_files_not_as_a_checkpoint(spark):
    facts = wh.build_star(few_measurements(spark))[wh.FACTS]
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
    assert sorted(r.value for r in facts.collect()) == [5.0, 7.0, 8.0]


def test_times_are_joined_last(spark):
    # That join may need a shuffle, which then carries ids instead of texts.
    star = wh.build_star(sample(spark).where("DTM_UTC is not null"))
    plan = star[wh.FACTS]._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert len(joins) == 3 and "DTM_UTC" in joins[0]


def test_batch_is_read_in_splits_that_a_task_can_sort(spark, small_dir, monkeypatch):
    sizes = []

    def record(df, label):
        sizes.append(session.bytes_setting(spark, "spark.sql.files.maxPartitionBytes"))
        return df

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(wh, "materialise", record)
    wh.build_star(measurements_frame(spark, small_dir))
    assert sizes[0] == wh.BATCH_SPLIT_BYTES
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
