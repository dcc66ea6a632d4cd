"""Feed snapshots: flattening keeps comments with their alert; dirty documents."""

import pytest

from airgrid.plans import feeds as FD
from oracle import compare, duck_connection

# Snapshot documents invented for the test, with a truncated one, a null
# alerts list, a string location and an alert without comments.
DOC_A = """{
  "alerts": [
    {"uuid": "a", "type": "JAM", "location": {"x": -9.14, "y": 38.72}, "comments": []},
    {"uuid": "b", "type": "HAZARD", "location": {"x": -8.61, "y": 41.15},
     "comments": [{"text": "slow", "reportMillis": 1, "isThumbsUp": true}, {"text": "clear"}]},
    {"uuid": "c", "location": null},
    {"uuid": "d", "location": "38.7,-9.1", "street": "Rua X"}
  ],
  "jams": [{"uuid": 1, "street": "Rua X", "delay": 60, "line": [{"x": -9.14, "y": 38.72}]}],
  "users": []
}"""
DOC_B = '{"alerts": null, "jams": []}'
BROKEN = '{"alerts": [{"uuid": "z"'


@pytest.fixture()
def snapshot_dir(spark, scratch_dir):
    rows = [
        ("waze_response_1705622707.json", DOC_A),
        ("waze_response_1705622707.json", DOC_A),   # listed twice
        ("waze_response_1705622707.json", DOC_B),   # same second, other document
        ("waze_response_1705623300.json", BROKEN),
        ("tomtom_live_response_1705622708.json",
         '{"cityId": "PRT_lisbon", "liveTraffic": {"trafficIndex": 7, "updateTime": 1705622700000}}'),
    ]
    spark.createDataFrame(rows, "file_name string, payload string").write.parquet(
        f"{scratch_dir}/feed_snapshots.parquet")
    return scratch_dir


def test_archive_scan_and_counts(spark, snapshot_dir):
    scan = {(r.file_name, r.payload[:12]): r for r in FD.snapshot_archive_scan(spark, snapshot_dir).collect()}
    assert len(scan) == 4
    assert scan[("waze_response_1705623300.json", BROKEN[:12])].is_valid is False
    live = [r for r in scan.values() if r.provider == "tomtom"][0]
    assert live.kind == "live" and str(live.fetched_at) == "2024-01-19 00:05:08"
    counts = {(r.alerts, r.jams, r.users) for r in FD.snapshot_feed_counts(spark, snapshot_dir).collect()}
    assert counts == {(4, 1, 0), (None, 0, None)}


def test_alerts_table_keeps_comments_with_their_alert(spark, snapshot_dir, scratch_dir):
    rows = FD.alerts_table(spark, snapshot_dir, out_dir=scratch_dir + "/out").collect()
    by = {}
    for r in rows:
        by.setdefault(r.uuid, []).append((r.comment_index, r.comment_text))
    assert sorted(by["b"]) == [(0, "slow"), (1, "clear")]
    assert by["a"] == [(None, None)] and by["c"] == [(None, None)]
    d = [r for r in rows if r.uuid == "d"][0]
    assert d.location_x is None and d.location_y is None
    quarantined = spark.read.parquet(scratch_dir + "/out/quarantine").collect()
    assert [r.file_name for r in quarantined] == ["waze_response_1705623300.json"]


def test_cities_and_landing_twice(spark, snapshot_dir, scratch_dir):
    cities = {r.uuid: r.city for r in FD.alerts_by_city(spark, snapshot_dir).collect()}
    assert cities == {"a": "PRT_lisbon", "b": "PRT_porto"}
    store = scratch_dir + "/landing"
    first = FD.snapshot_landing(spark, snapshot_dir, store).count()
    again = FD.snapshot_landing(spark, snapshot_dir, store).count()
    assert first == again == 4


def test_feed_jobs_match_expected_sql(spark, odd_dir):
    con = duck_connection(odd_dir)
    for job, sql in [
        (FD.snapshot_archive_scan, FD.SNAPSHOT_ARCHIVE_SCAN_SQL),
        (FD.snapshot_feed_counts, FD.SNAPSHOT_FEED_COUNTS_SQL),
        (FD.alerts_table, FD.ALERTS_TABLE_SQL),
        (FD.alerts_by_city, FD.ALERTS_BY_CITY_SQL),
        (FD.alert_type_daily_counts, FD.ALERT_TYPE_DAILY_COUNTS_SQL),
        (FD.alert_lifetimes, FD.ALERT_LIFETIMES_SQL),
        (FD.top_jam_streets, FD.TOP_JAM_STREETS_SQL),
        (FD.tomtom_index_series, FD.TOMTOM_INDEX_SERIES_SQL),
        (FD.approx_top_alert_streets, FD.APPROX_TOP_ALERT_STREETS_SQL),
        (FD.alerts_near_traffic_sensors, FD.ALERTS_NEAR_TRAFFIC_SENSORS_SQL),
    ]:
        missing, extra = compare(job(spark, odd_dir), con, sql)
        assert not missing and not extra, job.__name__


def test_snapshot_files_scan_like_the_table(spark, scratch_dir):
    import os

    from airgrid.sources.snapshots import read_snapshot_files, snapshot_documents

    folder = os.path.join(scratch_dir, "landed", "2024")
    os.makedirs(folder)
    for name, text in [("waze_response_1705622707.json", DOC_A), ("tomtom_historic_response_1705622709.json", "{}"),
                       ("waze_response_1705623300.json", BROKEN)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    docs = {r.file_name: r for r in snapshot_documents(read_snapshot_files(spark, scratch_dir + "/landed")).collect()}
    assert docs["waze_response_1705622707.json"].payload == DOC_A
    assert docs["tomtom_historic_response_1705622709.json"].kind == "historic"
    assert docs["waze_response_1705623300.json"].is_valid is False


def test_json_document_scan_lists_every_alert(spark, snapshot_dir):
    rows = FD.json_document_scan(spark, snapshot_dir).collect()
    assert sorted(r.item_index for r in rows) == [0, 1, 2, 3]
    assert all(r.file_name == "waze_response_1705622707.json" for r in rows)


def test_only_whole_texts_are_json(spark):
    from airgrid.sources.snapshots import is_json

    # Made-up payloads.
    cases = {'{"a":1}': True, " [1, 2]\n": True, "null": True, '{"a":1} x': False, "1, 2": False, "1],[2": False,
             "": False, '{"a":': False}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "payload string")
    assert {r.payload: r.ok for r in df.select("payload", is_json("payload").alias("ok")).collect()} == {**cases, None: False}


def test_validity_holds_for_repeated_keys_and_trailing_text(spark):
    from airgrid.sources.snapshots import snapshot_documents

    # Made-up payloads; the session's own setting must not matter.
    cases = {'{"a":1,"a":2}': True, '{"a":1},0] x': False, '{"a":1},"x"]': False, "[]": True, "{}\n\t ": True}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = spark.createDataFrame([("waze_response_1.json", k) for k in cases], "file_name string, payload string")
    assert {r.payload: r.is_valid for r in snapshot_documents(df).select("payload", "is_valid").collect()} == cases
