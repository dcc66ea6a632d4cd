"""Versioned tables: recalibrations, failed writes, schema checks."""

import pytest
from pyspark.sql import functions as F

from airgrid.operators.history import VersionedTable, VersionError
from airgrid.plans import history as H
from airgrid.plans import records as R
from oracle import compare, duck_connection

# Made-up calibration factors of sensors, for the tests.
SCHEMA = "sensor string, channel int, factor double, checked date"


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def calibration(spark, *rows):
    return spark.createDataFrame([(s, c, f, None) for s, c, f in rows], SCHEMA)


def test_versions_follow_recalibrations(spark, scratch_dir):
    t = VersionedTable(spark, scratch_dir)
    first = [("quay", 0, 1.0), ("quay", 1, 0.5), ("tunnel", 0, 2.0), (None, 3, -1.0)]
    assert t.overwrite(calibration(spark, *first)) == 0
    # Two channels drift: one update touches both, and a null factor stays null.
    assert t.append(calibration(spark, ("bridge", 0, None))) == 1
    assert t.update_where("sensor = 'quay' OR factor IS NULL", {"factor": "factor * 4"}) == 2
    assert contents(t.read_latest().select("sensor", "channel", "factor")) == sorted(
        [("quay", 0, 4.0), ("quay", 1, 2.0), ("tunnel", 0, 2.0), (None, 3, -1.0), ("bridge", 0, None)], key=str
    )
    assert contents(t.read_as_of(0).select("sensor", "channel", "factor")) == sorted(first, key=str)
    assert t.restore(1) == 3 and t.read_latest().count() == 5
    with pytest.raises(VersionError):
        t.read_as_of(4)
    totals = [(r.operation, r.rows_total) for r in t.history().orderBy("version").collect()]
    assert totals == [("overwrite", 4), ("append", 5), ("update", 5), ("restore", 5)]


def test_append_compares_names_and_types_but_not_nullability(spark, scratch_dir):
    t = VersionedTable(spark, scratch_dir)
    t.overwrite(spark.createDataFrame([(7, "a")], "id long, label string"))
    t.append(spark.range(2).selectExpr("id", "'b' AS label"))
    assert contents(t.read_latest()) == [(0, "b"), (1, "b"), (7, "a")]
    with pytest.raises(VersionError):
        t.append(spark.range(2).selectExpr("cast(id AS int) AS id", "'b' AS label"))
    assert t.latest_version() == 1


@pytest.mark.parametrize("operation, kept", [("overwrite", []), ("append", [(1, "x")])])
def test_rows_of_a_failed_write_never_show(spark, scratch_dir, operation, kept):
    t = VersionedTable(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "x")], "id long, label string")
    t.overwrite(rows)
    # The next write dies after its rows and before its log entry; the retry has none.
    t._write_rows(spark.createDataFrame([(9, "lost")], rows.schema), F.lit(1))
    getattr(t, operation)(rows.limit(0))
    assert contents(t.read_latest()) == kept
    t.append(spark.createDataFrame([(2, "y")], rows.schema))
    assert contents(t.read_latest()) == [*kept, (2, "y")]
    assert contents(t.read_as_of(0)) == [(1, "x")]


def test_replayed_history_matches_expected_sql(spark, odd_dir):
    con = duck_connection(odd_dir)
    for job, sql in [
        (H.table_overwrite, H.TABLE_OVERWRITE_SQL), (H.table_append, H.TABLE_APPEND_SQL),
        (H.table_read_latest, H.TABLE_READ_LATEST_SQL), (H.table_update_where, H.TABLE_UPDATE_WHERE_SQL),
        (H.table_read_as_of, H.TABLE_READ_AS_OF_SQL), (H.table_version_log, H.TABLE_VERSION_LOG_SQL),
        (H.table_restore_version, H.TABLE_RESTORE_VERSION_SQL),
    ]:
        missing, extra = compare(job(spark, odd_dir), con, sql)
        assert not missing and not extra, job.__name__


def test_normalise_records_uses_full_unicode_lowering(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/stream_records.parquet")
    want = sorted(
        (r.record_offset, r.batch_no, r.id, None if r.label is None else r.label.lower(),
         None if r.value is None else r.value * 2)
        for r in src.collect()
    )
    got = sorted(tuple(r) for r in R.normalise_records(spark, odd_dir).collect())
    assert got == want
    sample = spark.createDataFrame([(1, 0, 1, "İstanbul", 1), (2, 0, 1, " Straße ", None)],
                                   "record_offset long, batch_no int, id long, label string, value long")
    assert [r.label for r in R.normalise(sample).orderBy("record_offset").collect()] == ["i̇stanbul", " straße "]


def test_replay_matches_brute_force_for_any_mode_sequence(spark, scratch_dir):
    # Made-up change log for the test: starts with appends, overwrites midway, repeats a row.
    modes = ["append", "append", "overwrite", "append", "overwrite", "append"]
    rows = []
    for k, mode in enumerate(modes):
        for j in range(k + 1):
            rows.append((k, mode, j, f"r{k}", k * 10 + j))
    rows.append((3, "append", 0, "r3", 30))
    batches = spark.createDataFrame(rows, "batch_no int, write_mode string, id long, label string, value long")
    t = VersionedTable(spark, scratch_dir)
    t.replay(batches, "batch_no", "write_mode", ["id", "label", "value"])
    for v in range(len(modes)):
        base = max([k for k in range(v + 1) if modes[k] == "overwrite"], default=0)
        want = sorted((i, lab, val) for b, _, i, lab, val in rows if base <= b <= v)
        assert contents(t.read_as_of(v)) == want, v
    log = [(r.version, r.operation, r.rows_written, r.rows_total) for r in t.history().orderBy("version").collect()]
    assert log == [(0, "append", 1, 1), (1, "append", 2, 3), (2, "overwrite", 3, 3), (3, "append", 5, 8),
                   (4, "overwrite", 5, 5), (5, "append", 6, 11)]
