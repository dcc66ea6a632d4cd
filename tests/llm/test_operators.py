"""The training-data operators on small made-up texts with odd rows among them."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airgrid.llm import compression_quality, licenses, packing, quality_rules, shingle_join, source_mix
from airgrid.llm import surrogates, token_files, toxicity, vector_search
from airgrid.llm.token_cache import tokenizer_file

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def sentence(draw, n, pool=400):
    return " ".join(f"w{draw.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, exact copies, repeats, nulls, blanks and one long text.

    ``size`` clashes with a name that an operator returns.
    """
    draw = random.Random(5)
    base = sentence(draw, 300).split(" ")
    out = [(i, " ".join(w if draw.random() > 0.01 else "changed" for w in base), "a", "x") for i in range(12)]
    out += [(20 + i, sentence(draw, draw.randrange(1, 120)), draw.choice("abcd"), "x") for i in range(60)]
    out += [(90, "same words here", "b", "x"), (91, "SAME\twords  here", None, "x"), (92, "ÀB c", "b", None)]
    out += [(93, None, "b", "x"), (94, "", "c", "x"), (95, " \n ", None, "x"), (None, "no id at all", "a", "x")]
    out += [(96, sentence(draw, 30000), "d", "x"), (97, "over and over " * 40, "d", "x"), (90, "same words here", "b", "x")]
    out += [(98, "a  b\n c \xa0 d\n\na  b", "a", "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def key(row):
    return tuple((x is None, x) if not isinstance(x, float) else (False, round(x, 9)) for x in row)


def test_shingle_join_matches_all_pairs(docs, rows, nothing):
    sets = []
    for _, text, *_ in rows:
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    want = sorted(((r[0], len(sets[i]), first(i)) for i, r in enumerate(rows)), key=key)
    assert sorted(map(tuple, shingle_join.link_documents(docs).collect()), key=key) == want
    assert shingle_join.link_documents(nothing).count() == 0


def test_quality_counts_match_plain_counting(spark, docs, rows, nothing):
    want = []
    for doc_id, text, *_ in rows:
        w, text = words(text), text or ""
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        seen = {x: windows.count(x) for x in set(windows)} if len(w) < 2000 else {}
        covered = {i + k for i, x in enumerate(windows) if seen.get(x, 1) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        want.append((doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)))
    labels = spark.createDataFrame([(20 + i, 1, 0) for i in range(30)] + [(21, None, None)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(docs, labels)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = [tuple(r) for r in judged.select(*names).collect()]
    # The long random text may repeat a window by chance; its other counts must agree.
    trim = lambda x: sorted((r if r[0] != 96 else r[:-1] for r in x), key=key)
    assert trim(got) == trim(want)
    assert not judged.where("kept and (base_failed or n_words < 50)").count()
    assert quality_rules.judge(nothing, labels.limit(0)).count() == 0


@pytest.mark.parametrize("debris", [lambda w: "###" + w, lambda w: w[:3] + "$$$" + w[3:], lambda w: w + "%%%"])
def test_symbols_anywhere_in_words_are_rejected(spark, debris):
    # Made-up words, and deliberately corrupted copies of such texts.
    draw = random.Random(7)
    text = lambda: ["".join(draw.choice(["ka", "lo", "mi", "ten", "ra"]) for _ in range(4)) for _ in range(200)]
    rows = [(i, " ".join(text())) for i in range(60)] + [(100 + i, " ".join(map(debris, text()))) for i in range(10)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(60))


def test_clean_text_in_an_unlabelled_script_is_kept(spark):
    # Made-up words in four scripts; only Latin and Greek ones are labelled as good.
    draw = random.Random(8)
    syllables = {0: ["ka", "lo", "mi", "ten"], 1: ["κα", "λο", "μι", "τεν"], 2: ["ка", "ло", "ми", "тен"], 3: ["水", "山の", "火", "カ"]}
    text = lambda kind: " ".join("".join(draw.choice(syllables[kind]) for _ in range(4)) for _ in range(120))
    rows = [(100 * kind + i, text(kind)) for kind in syllables for i in range(30)]
    bad = [(900 + i, " ".join("#$%" + w for w in text(i % 2).split())) for i in range(6)]
    labels = spark.createDataFrame([(100 * k + i, 1, 0) for k in (0, 1) for i in range(20)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge(spark.createDataFrame(rows + bad, "doc_id long, text string"), labels)
    assert {r.doc_id for r in judged.where("kept").collect()} == {r[0] for r in rows}


def test_every_ngram_is_counted_once(spark):
    texts = ["a", "ab cd", "x" * 31, "y" * 32, "z" * 33, "long" * 50 + " ü€😀 " + "words " * 40]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("piece", F.explode(quality_rules._pieces(F.split("text", " +"))))
    got = df.groupBy("text").agg(F.collect_list("piece").alias("pieces")).collect()
    for row in got:
        spaced = " " + " ".join(re.split(" +", row.text)) + " "
        grams = [p[i : i + 3] for p in row.pieces for i in range(len(p) - 2)]
        assert sorted(grams) == sorted(spaced[i : i + 3] for i in range(len(spaced) - 2))
    assert len(got) == len(texts)


def test_packing_is_gapless_and_exact(docs, rows, nothing):
    path = tokenizer_file(packing.TOKENIZER)
    plain, size = Tokenizer.from_file(path), 256
    got = packing.pack_documents(docs, path, size=size).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [*packing.cut_points(len(ids), size), len(ids)]
        want += [(doc_id, p, a, b - a, zlib.crc32(ids[a:b].tobytes())) for p, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    at = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0) and zlib.crc32(r.ids) == r.ids_crc32
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= size and len(at) <= 1.05 * sum(at.values()) / size + 2
    assert packing.pack_documents(nothing, path).count() == 0


def test_a_plan_uses_every_piece_once():
    histogram = np.bincount(np.random.default_rng(1).integers(1, 129, 20000), minlength=129)
    plan = packing.plan_sequences(histogram)
    used = np.zeros_like(histogram)
    for lengths, times in plan:
        assert sum(lengths) <= 128
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()
    assert sum(t for _, t in plan) <= 1.01 * (histogram * np.arange(129)).sum() / 128 + 1


def test_token_files_round_trip(docs, rows, nothing):
    path = tokenizer_file(token_files.TOKENIZER)
    plain = Tokenizer.from_file(path)
    got = token_files.read_token_files(*token_files.write_token_files(docs, path)).collect()
    want = [(d, np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()) for d, t, *_ in rows]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(want, key=key)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ordered = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ordered == sorted(ordered, key=lambda d: (d is not None, d))
    assert token_files.read_token_files(*token_files.write_token_files(nothing, path)).count() == 0


def test_variable_length_codes_hold_any_rank():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 7], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks[:n]), n) == ranks[:n]).all()


def test_mix_reaches_targets_and_repeats(docs, rows, nothing):
    got = source_mix.mix_sources(docs).collect()
    assert docs.columns[-1] == "size"
    assert sorted(map(key, got)) == sorted(map(key, source_mix.mix_sources(docs.repartition(5)).collect()))
    sizes = {s: sum(len(words(t)) for _, t, x, _ in rows if x == s) for s in ("a", "b", "c", "d", None)}
    total, open_ = sum(sizes.values()), dict(zip(sizes, (1, 2, 3, 1, 2)))
    target = {}
    while over := [s for s, w in open_.items() if (total - sum(target.values())) * w > 3 * sizes[s] * sum(open_.values())]:
        left, weights = total - sum(target.values()), sum(open_.values())
        for s in over:
            if left * open_[s] > 3 * sizes[s] * weights:
                target[s] = 3 * sizes[s]
        open_ = {s: w for s, w in open_.items() if s not in target}
    left, weights = total - sum(target.values()), sum(open_.values())
    target |= {s: left * w / weights for s, w in open_.items()}
    for source, size in sizes.items():
        mine = [r for r in got if r.source == source]
        assert all(r.source_size == size and r.target == pytest.approx(target[source]) for r in mine)
        assert all(r.taken == r.copies * r.size <= 3 * r.size for r in mine)
        largest = max(r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target[source]) <= largest
    assert source_mix.mix_sources(nothing).count() == 0


def test_exact_search_matches_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = [(i, random_.normal(i % 5, 1, 8).tolist()) for i in range(900)] + [(900, [1.0] * 8), (901, [1.0] * 8)]
    odd = [(910, None), (911, [0.0] * 8), (912, [float("nan")] * 8), (913, [None] * 8), (914, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest(table, table.where("id % 50 = 0"), 5, 1.0).collect()}
    ids, points = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    for q in ids[ids % 50 == 0]:
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(ids[i], pytest.approx(far[i])) for i in order]
    assert vector_search.nearest(table.limit(0), table).count() == 0


def test_search_below_full_reach_finds_nearly_all():
    random_ = np.random.default_rng(4)
    centres = random_.normal(0, 1, (60, 64))
    for vectors in (
        centres[random_.integers(60, size=4000)] + random_.normal(0, 0.35, (4000, 64)),
        random_.normal(0, 1, (4000, 64)) * random_.lognormal(0, 1, (4000, 1)),
        random_.normal(0, 1, (4000, 4)),
    ):
        ids = np.arange(len(vectors))
        asked = ids[::40]
        far = ((vectors[asked][:, None] - vectors) ** 2).sum(axis=2)
        far[np.arange(len(asked)), asked] = np.inf
        want = np.argsort(far, axis=1)[:, :10]
        found = vector_search.Search(ids, vectors, asked, vectors[asked], 10, vector_search.REACH).best
        assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(want, found)]) >= 0.95


def test_search_neither_broadcasts_nor_makes_a_task_for_each_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 10)
    monkeypatch.setattr(vector_search, "USUAL_SHARDS", 4)
    monkeypatch.setattr(vector_search, "SHARD_BYTES", 50 * 16)
    table = spark.range(200).select("id", F.array(F.col("id") * 1.0, F.lit(1.0)).alias("vector"))
    found = vector_search.nearest(table, table, 2, 1.0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Four shards meet four blocks of queries.
    assert "Broadcast" not in plan and plan.count("REPARTITION_BY_NUM") == plan.count(", 16), REPARTITION_BY_NUM") == 2
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    assert len(got) == 400 and all(got[i, 1] == i - 1 and got[i, 2] == i + 1 for i in range(1, 199))


def test_repeated_vector_ids_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(0, [0.0, 1.0]), (1, [1.0, 1.0]), (2, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest(table, table.where("id = 0"), 3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]


def test_surrogates_keep_format_identity_and_distinctness(spark, docs, nothing):
    # Made-up contact data and credentials for the test.
    text = "Write to Frau Anna Berg, anna.b@mail.example.org or +1 (212) 555-0147, from 10.1.2.3. password=ab12cd34ef"
    new, spans = surrogates.replace_in_text(text)
    assert [k for k, _, _ in spans] == ["name", "email", "phone", "ip", "secret"]
    assert not any(x in new for x in ("Anna", "anna.b@", "555-0147", "10.1.2.3", "ab12cd34ef"))
    assert surrogates.replace_in_text("again anna.b@mail.example.org")[0].split()[-1] in new
    name = new[spans[0][1] :].split()[0]
    assert name in surrogates.NAMES["f", "latin"]
    cards = {surrogates.surrogate("card", f"4000 0000 0000 {i:04d}") for i in range(2000)}
    assert len(cards) == 2000
    same = surrogates.replace_entities(docs)
    assert same.drop("entities").exceptAll(docs).count() == 0 and surrogates.replace_entities(nothing).count() == 0


def test_names_keep_gender_and_later_mentions_change():
    # Made-up people and phone numbers for the test.
    text = "Frau Xenia Berg came. Later Berg left, and Xenia Berg called 212-555-0187 or 030 1234567. Bergen stays."
    new, spans = surrogates.replace_in_text(text)
    assert [k for k, _, _ in spans] == ["name", "name", "name", "phone", "phone"]
    full, last, again, *phones = [new[a : a + n] for _, a, n in spans]
    assert full == again and full.split()[1] == last and "Bergen stays" in new
    assert not any(x in new for x in ("Xenia", "Berg ", "555-0187", "1234567"))
    given = lambda title, name: surrogates.surrogate("name", f"{name} Berg", title=title).split()[0]
    assert given("Frau", "Xenia").endswith("a") and given("Herr", "Xaver").endswith("us")
    names = [a + b + c for a in "BCDFG" for b in "aeiou" for c in "lmnrst"]
    assert len({given("Frau", n) for n in names}) == len(names)


def test_license_notices_are_told_apart(spark, nothing):
    texts = [(1, "x\nLicensed under CC BY-NC 4.0."), (2, "Licensed under CC BY-SA 4.0."), (3, "a licence to drive a car"), (4, None)]
    texts += [(5, "y " * 900 + "This work is licensed under the GNU General Public License, version 3. " + "z " * 900)]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == [(1, "CC-BY-NC-4.0", 1), (2, "CC-BY-SA-4.0", 0), (5, "GPL-3.0", 0)]
    assert licenses.find_licenses(nothing).count() == 0


def test_license_bodies_headers_and_tags_are_found(spark):
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    mit = dict(licenses.TEMPLATES[3:4])["MIT"].replace(", ", ",\n")
    bsd = [text for name, text in licenses.TEMPLATES if name.startswith("BSD") and "Redistribution" in text]
    texts = [
        (1, "intro\n" + gnu + "\n\ncode"), (2, "Copyright someone\n\n" + mit), (3, "// SPDX-License-Identifier: MIT OR Apache-2.0\nx"),
        (4, "Licensed under the Apache License, Version 2.0. All rights reserved."),
        (5, bsd[0].replace(". ", ".\n\n")), (6, bsd[1].replace(". ", ".\n\n")),
        (7, "All rights reserved.\n" + "some other words\n" * 2000 + "All rights reserved."),
    ]
    found = licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == [
        (1, "GPL-3.0", 1), (2, "MIT", 2), (3, "MIT OR Apache-2.0", 0), (4, "Apache-2.0", 0), (4, "all-rights-reserved", 0),
        (5, "BSD-2-Clause", 0), (6, "BSD-3-Clause", 0), (7, "all-rights-reserved", 0), (7, "all-rights-reserved", 2001),
    ]


@pytest.mark.parametrize("job, label, least", [
    (compression_quality.quality_scores, "quality", 0.9), (toxicity.toxicity_scores, "toxic", 0.85),
])
def test_classifiers_on_held_out_labels(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder).where("held_out").join(labels, "doc_id").where(f"{label} is not null")
    recall = {r[label]: r["r"] for r in scored.groupBy(label).agg({"*": "count"}).join(
        scored.where(f"predicted = {label}").groupBy(label).count(), label).selectExpr(label, "count / `count(1)` as r").collect()}
    assert min(recall.values()) >= least, recall


def test_classifiers_take_odd_rows(spark, docs, rows, nothing):
    assert compression_quality.train([], []) is None and toxicity.train(["fine"], []) is None
    network = toxicity.train(["all fine here today"] * 5, ["you nasty thing today"] * 5)
    for scored in (toxicity.score_toxicity(docs, network), compression_quality.score_quality(docs, None)):
        assert scored.where("score between 0 and 1").count() == len(rows)
    assert toxicity.score_toxicity(nothing, network).count() == 0


def test_suffix_filter_keeps_every_similar_pair(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n in (1, 5, 9, 40, 300, 5000):
        base = rng.integers(0, 1 << 64, n, dtype=np.uint64)
        for share in (0.0, 0.05, 0.11, 0.12, 0.3, 1.0):
            other = base.copy()
            changed = int(n * share)
            other[:changed] = rng.integers(0, 1 << 64, changed, dtype=np.uint64)
            a, b = np.unique(base), np.unique(other)
            rows.append((len(a), shingle_join.parities(a).tolist(), len(b), shingle_join.parities(b).tolist(),
                         shingle_join.similar(a, b)))
    df = spark.createDataFrame(rows, "n long, odd array<long>, m long, other array<long>, same boolean")
    a, b = {"n": df.n, "odd": df.odd}, {"n": df.m, "odd": df.other}
    got = df.select("same", shingle_join._may_overlap(a, b).alias("may")).collect()
    assert all(r.may for r in got if r.same)
    assert sum(not r.may for r in got) >= 8
