"""Periodic runs against a search over all periods."""

import hashlib
import random
import re

import numpy as np
import pytest

from airgrid.llm.repeat_runs import find_runs, runs_of, summarise_runs
from airgrid.llm.shared_prefix import SharedPrefix

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_runs(words, min_words=24, min_repeats=3):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_common_prefixes_match_comparison():
    draw = random.Random(1)
    for letters in (1, 2, 9):
        words = [draw.randrange(letters) for _ in range(400)]
        words[200:300] = words[50:150]
        pairs = [draw.sample(range(400), 2) for _ in range(300)]
        want = [next((k for k in range(400 - max(i, j)) if words[i + k] != words[j + k]), 400 - max(i, j)) for i, j in pairs]
        assert SharedPrefix(np.array(words)).lengths(*np.array(pairs).T).tolist() == want


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (1, 2), (10, 4)])
def test_runs_match_all_periods(min_words, min_repeats):
    draw = random.Random(2)
    for _ in range(60):
        texts = []
        for _ in range(4):
            words = [draw.randrange(draw.choice([1, 2, 60])) for _ in range(draw.randrange(120))]
            if len(words) > 3:
                start, period = draw.randrange(len(words) // 2), draw.randrange(1, len(words) // 3 + 1)
                words[start:] = [words[start + i % period] for i in range(len(words) - start)]
            texts.append(words)
        bounds = np.cumsum([0] + [len(t) for t in texts])
        got = runs_of(np.array(sum(texts, []), dtype=np.int64), bounds, min_words, min_repeats).tolist()
        want = [(s + at, s + at + n, p) for at, t in zip(bounds.tolist(), texts) for s, n, p in plain_runs(t, min_words, min_repeats)]
        assert [tuple(x) for x in got] == want


def test_documents_with_odd_rows(spark):
    # Made-up texts, some of them repeating themselves.
    texts = [None, "", " \t ", "one", "so " * 23, "so " * 24, "a  b\nc " * 30 + "end", "x " + "p q r s t u v w " * 3 + "y y y",
             "à\xa0b ü " * 12 + "z " * 40, "A a " * 12 + "a A " * 12, "long text " * 20000 + "of " * 50]
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = find_runs(docs.repartition(2))
    got = {(r.doc_id, r.collapsed): r for r in found.collect()}
    summaries = {r.doc_id: r for r in summarise_runs(found).collect()}
    assert found.count() == len(rows)
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 5000 else [(0, 40000, 2), (40000, 50, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in got[doc_id, collapsed].runs] == runs
        summary = summaries[doc_id]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0]), default=(None, None, None))
        assert (summary.n_runs, summary.start, summary.length, summary.period) == (len(runs), *best)
        assert summary.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert summary.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert summary.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert summarise_runs(find_runs(docs.limit(0))).count() == 0
