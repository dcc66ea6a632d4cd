"""Similarity fingerprints against plain hashing and comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airgrid.llm import word_blocks
from airgrid.llm.fingerprint_join import fingerprints, link_fingerprints, linked_points

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [words] if 0 < len(words) < 3 else [words[i : i + 3] for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture()
def rows():
    """Made-up texts: near and exact copies, blanks, nulls, repeated and missing ids, one long text."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(900)]
    out = [(i, " ".join(base[:850] + [f"x{i}"] + base[851 + i % 2 :])) for i in range(40)]
    out += [(100 + i, " ".join(f"W{draw.randrange(50)}" for _ in range(draw.randrange(6)))) for i in range(40)]
    out += [(200, None), (201, ""), (202, " \n "), (None, "One Two"), (None, "one\ttwo"), (203, "ONE  two"), (203, "à\xa0É b c d")]
    return out + [(204, "long " + "text of many words " * 3000), (7, out[7][1])]


def components(points):
    groups = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if bin(a ^ points[j]).count("1") <= 2 and groups[i] != groups[j]:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    return groups


@pytest.mark.parametrize("block", [1 << 20, 700])
def test_documents_link_as_all_pairs_do(spark, rows, monkeypatch, block):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", block)
    want = [plain_fingerprint(text) for _, text in rows]
    assert fingerprints([t and t.encode() for _, t in rows]).tolist() == want
    groups = components(want)
    smallest = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    expected = sorted(((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, want, groups)), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("a clashing name"))
    assert sorted(map(tuple, link_fingerprints(docs.repartition(3)).collect()), key=str) == expected
    assert link_fingerprints(docs.limit(0)).count() == 0


def test_every_close_pair_meets_exactly_once(spark):
    draw = random.Random(4)
    points = set()
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(40):
            points.add(centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (draw.random() < 0.5) << draw.randrange(64))
    points |= {0, (1 << 64) - 1, 1, 3, 1 << 63}
    signed = sorted(int(np.uint64(p).astype(np.int64)) for p in points)
    want = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if bin((a ^ b) & (1 << 64) - 1).count("1") <= 2]
    got = linked_points(spark.createDataFrame([(p,) for p in signed], "point long"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_cells_are_not_broadcast(spark):
    plan = linked_points(spark.range(100).select(F.col("id").alias("point")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
