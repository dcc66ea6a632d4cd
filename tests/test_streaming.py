"""Streaming jobs on hand-built batches: restart, replays, repeats, late records."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from airgrid.streaming import records as rs
from oracle import bag

T0 = dt.datetime(2024, 1, 1, 0, 0)

SCHEMA = pa.schema([
    ("record_offset", pa.int64()), ("batch_no", pa.int32()), ("write_mode", pa.string()),
    ("id", pa.int64()), ("label", pa.string()), ("value", pa.int64()), ("event_time", pa.timestamp("us")),
])


def batches():
    """Three made-up batches: a repeat within a batch, a replay in the next one, late records, nulls."""
    b0 = [(0, 0, "overwrite", 1, "A", 10, T0 + dt.timedelta(minutes=1)),
          (1, 0, "overwrite", 2, None, None, T0 + dt.timedelta(minutes=12)),
          (1, 0, "overwrite", 2, None, None, T0 + dt.timedelta(minutes=12))]
    b1 = [(1, 1, "append", 2, None, None, T0 + dt.timedelta(minutes=12)),      # replayed offset
          (2, 1, "append", 1, "a", 5, T0 + dt.timedelta(minutes=40)),
          (3, 1, "append", 3, "İx", -4, T0 + dt.timedelta(minutes=2)),          # at W = 00:02: kept
          (6, 1, "append", 4, "x", 100, T0 + dt.timedelta(seconds=90))]        # behind W: dropped
    b2 = [(4, 2, "append", 1, None, 7, T0 + dt.timedelta(minutes=31)),         # W = 00:30, kept
          (5, 2, "append", 2, "A", 1, T0 + dt.timedelta(minutes=29)),          # too late
          (7, 2, "append", 9, "old", 3, T0 - dt.timedelta(days=3))]           # new offset, old event time
    return [b0, b1, b2]


def stage(folder, rows, k):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
    path = os.path.join(folder, f"batch-{k:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def run_twice(scratch, job):
    src = os.path.join(scratch, "src")
    bs = batches()
    stage(src, bs[0], 0)
    job(src)
    stage(src, bs[1], 1)
    stage(src, bs[2], 2)
    job(src)
    job(src)   # a rerun with nothing new changes nothing


def all_rows():
    return [r for b in batches() for r in b]


def test_lake_keeps_every_row_once_across_restart(spark, scratch_dir):
    run_twice(scratch_dir, lambda src: rs.stream_to_lake(spark, src, f"{scratch_dir}/lake", f"{scratch_dir}/ck"))
    got = bag(rs.read_lake(spark, f"{scratch_dir}/lake").collect())
    want = bag((o, b, i, lab, v, t) for o, b, _, i, lab, v, t in all_rows())
    assert got == want


def test_serving_sends_each_lake_row_once(spark, scratch_dir):
    def run(src):
        rs.stream_to_lake(spark, src, f"{scratch_dir}/lake", f"{scratch_dir}/ck1")
        rs.stream_to_serving(spark, f"{scratch_dir}/lake", f"{scratch_dir}/serving", f"{scratch_dir}/ck2")

    run_twice(scratch_dir, run)
    got = bag(rs.read_serving(spark, f"{scratch_dir}/serving").collect())
    want = bag((i, lab, v, o, b) for o, b, _, i, lab, v, t in all_rows())
    assert got == want


def test_dedup_keeps_earliest_arrival(spark, scratch_dir):
    run_twice(scratch_dir, lambda src: rs.dedup_offsets(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    got = bag(rs.read_lake(spark, f"{scratch_dir}/out").collect())
    first = {}
    for o, b, _, i, lab, v, t in all_rows():
        if o not in first or b < first[o][1]:
            first[o] = (o, b, i, lab, v, t)
    assert got == bag(first.values())


def test_upsert_keeps_latest_record_per_id(spark, scratch_dir):
    run_twice(scratch_dir, lambda src: rs.upsert_by_id(spark, src, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = bag(rs.read_upserts(spark, f"{scratch_dir}/t").collect())
    best = {}
    for o, b, _, i, lab, v, t in all_rows():
        if i not in best or (b, o) > (best[i][4], best[i][3]):
            best[i] = (i, lab, v, o, b, t)
    assert got == bag(best.values())


def test_label_running_counts(spark, scratch_dir):
    run_twice(scratch_dir, lambda src: rs.label_running_counts(spark, src, f"{scratch_dir}/t", f"{scratch_dir}/ck"))
    got = {r.label: (r.records, r.value_sum) for r in rs.read_label_counts(spark, f"{scratch_dir}/t").collect()}
    want = {}
    for o, b, _, i, lab, v, t in all_rows():
        n, s = want.get(lab, (0, None))
        want[lab] = (n + 1, s if v is None else (v if s is None else s + v))
    assert got == want


def test_window_counts_drop_records_behind_the_watermark(spark, scratch_dir):
    run_twice(scratch_dir, lambda src: rs.window_counts(
        spark, src, f"{scratch_dir}/out", f"{scratch_dir}/state", f"{scratch_dir}/ck"))
    got = sorted(tuple(r) for r in rs.read_window_counts(spark, f"{scratch_dir}/out", f"{scratch_dir}/state").collect())
    w = lambda m: T0 + dt.timedelta(minutes=m)
    assert got == [
        (w(0), w(10), 2, 6),         # offset 6 (00:01:30) dropped in batch 1
        (w(10), w(20), 3, None),     # the repeat within batch 0 and the replay in batch 1 all count
        (w(30), w(40), 1, 7),        # offset 5 (00:29) dropped in batch 2
        (w(40), w(50), 1, 5),
    ]


def stage_in_reverse_names(src):
    """All batches at once, with names in the opposite order of arrival."""
    for k, rows in enumerate(batches()):
        stage(src, rows, 2 - k)
        os.utime(os.path.join(src, f"batch-{2 - k:04d}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
    return src


def micro_batches(checkpoint):
    return len([name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()])


def test_dedup_orders_many_small_files_within_one_micro_batch(spark, scratch_dir):
    src = stage_in_reverse_names(f"{scratch_dir}/src")
    rs.dedup_offsets(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    arrived = {r.record_offset: r.batch_no for r in rs.read_lake(spark, f"{scratch_dir}/out").collect()}
    assert arrived == {0: 0, 1: 0, 2: 1, 3: 1, 6: 1, 4: 2, 5: 2, 7: 2}
    assert micro_batches(f"{scratch_dir}/ck") == 1


def test_label_counts_take_many_small_files_in_one_micro_batch(spark, scratch_dir):
    src = stage_in_reverse_names(f"{scratch_dir}/src")
    rs.label_running_counts(spark, src, f"{scratch_dir}/t", f"{scratch_dir}/ck")
    got = {r.label: r.records for r in rs.read_label_counts(spark, f"{scratch_dir}/t").collect()}
    assert got == {"A": 2, None: 4, "a": 1, "İx": 1, "x": 1, "old": 1}
    assert micro_batches(f"{scratch_dir}/ck") == 1


def test_window_counts_keep_a_watermark_per_file_within_one_micro_batch(spark, scratch_dir):
    src = stage_in_reverse_names(f"{scratch_dir}/src")
    rs.window_counts(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/state", f"{scratch_dir}/ck")
    counts = rs.read_window_counts(spark, f"{scratch_dir}/out", f"{scratch_dir}/state").collect()
    assert sorted((r.window_start.minute, r.records) for r in counts) == [(0, 2), (10, 3), (30, 1), (40, 1)]
    assert micro_batches(f"{scratch_dir}/ck") == 1
