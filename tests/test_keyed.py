"""Keyed merges: latest row per key wins, a replayed batch changes nothing."""

from airgrid.operators.keyed import KeyedTable
from oracle import bag

SCHEMA = "id long, label string, value long, record_offset long, batch_no int"


def test_merge_keeps_latest_and_replays_change_nothing(spark, scratch_dir):
    t = KeyedTable(spark, scratch_dir, ["id"], buckets=4)
    # Made-up updates for the test: id 1 updated twice, a null id, a null value.
    first = spark.createDataFrame([(1, "a", 1, 0, 0), (2, "b", 2, 1, 0), (None, "n", 3, 2, 0)], SCHEMA)
    second = spark.createDataFrame([(1, "a2", None, 5, 1), (1, "a1", 7, 4, 1), (3, "c", 3, 6, 1)], SCHEMA)
    t.merge(first, ["batch_no", "record_offset"])
    t.merge(second, ["batch_no", "record_offset"])
    want = bag([(1, "a2", None, 5, 1), (2, "b", 2, 1, 0), (None, "n", 3, 2, 0), (3, "c", 3, 6, 1)])
    schema = first.schema
    assert bag(t.read(schema).collect()) == want
    t.merge(second, ["batch_no", "record_offset"])
    assert bag(t.read(schema).collect()) == want
