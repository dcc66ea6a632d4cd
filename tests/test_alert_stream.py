"""The streamed alert table: whatever order snapshots land in, the newest state stays."""

import datetime as dt
import json
import os
import random

import pytest

from airgrid.sources.tables import FEED_SNAPSHOT_SCHEMA
from airgrid.streaming import alerts as A

EPOCH = dt.datetime(1970, 1, 1)


def alert(uuid, street, **more):
    return {"uuid": uuid, "type": "JAM", "street": street, "location": {"x": -9.1, "y": 38.7}, **more}


# Made-up snapshots: (fetch second, document).
SNAPSHOTS = [
    (100, {"alerts": [alert("a", "old"), alert("b", "only")]}),
    (200, {"alerts": [alert("a", "new", reliability=7), alert("a", "second entry"), {"street": "no id"}]}),
    (200, {"alerts": [alert("a", "aaa"), alert("c", "tie low")], "x": 1}),
    (200, {"alerts": [{"uuid": "c", "location": "nowhere"}], "zz": 2}),
    (300, {"alerts": None}),
    (50, {"alerts": [alert("a", "oldest"), alert("d", "late")]}),
]


def expected():
    best = {}
    for second, document in SNAPSHOTS:
        seen = set()
        for entry in document["alerts"] or []:
            uuid = entry.get("uuid")
            if uuid and uuid not in seen:
                seen.add(uuid)
                best[uuid] = max(best.get(uuid, ((),)), ((second, json.dumps(document)), entry), key=lambda x: x[0])
    rows = []
    for uuid, ((second, _), entry) in best.items():
        place = entry["location"] if isinstance(entry["location"], dict) else {}
        rows.append((uuid, EPOCH + dt.timedelta(seconds=second), entry.get("type"), None, entry.get("street"),
                     entry.get("reliability"), place.get("x"), place.get("y")))
    return sorted(rows)


@pytest.mark.parametrize("seed,compact_every", [(1, 2), (2, 3), (3, 100)])
def test_newest_state_wins_in_any_order_across_restarts(spark, scratch_dir, seed, compact_every):
    landed = [(f"waze_response_{second}.json", json.dumps(document)) for second, document in SNAPSHOTS]
    landed += [landed[0], ("waze_response_400.json", '{"alerts": ['), ("tomtom_live_response_9.json", "{}")]
    random.Random(seed).shuffle(landed)
    source = f"{scratch_dir}/landing"
    for at in (0, 5):
        for i, row in enumerate(landed[at : at + 5 if not at else None], start=at):
            spark.createDataFrame([row], FEED_SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/one-{i}")
            part = next(f for f in os.listdir(f"{scratch_dir}/one-{i}") if f.endswith(".parquet"))
            os.makedirs(source, exist_ok=True)
            os.link(f"{scratch_dir}/one-{i}/{part}", f"{source}/{i}.parquet")
        A.ingest_alerts(spark, source, f"{scratch_dir}/table", f"{scratch_dir}/ckpt", 1, compact_every)
    assert sorted(map(tuple, A.read_alerts(spark, f"{scratch_dir}/table").collect())) == expected()
    assert [r.file_name for r in spark.read.parquet(f"{scratch_dir}/table/quarantine").collect()] == ["waze_response_400.json"]
    assert os.path.isdir(f"{scratch_dir}/table/current") == (compact_every < 9)
