"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from airgrid.llm import collocations, word_blocks
from airgrid.llm.collocations import find_collocations

CLAUSE = re.compile("[.,;:!?\x0A-\x0D]")
WORD = re.compile("[^\x20\x09]+")


def plain_collocations(rows, min_times, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for clause in CLAUSE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = WORD.findall(clause)
            words[lang] += len(found)
            for n in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, times in counts.items():
        phrases = {p: a for p, a in times.items() if len(p) > 1 and a >= min_times}
        ranked = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in phrases.items()):
                continue
            score, k = min((10**6 * a * a // (times[p[:k]] * times[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, odd separators, repeated rows and missing fields."""
    draw = random.Random(6)
    fixed = ["new york city", "New  York\tstate", "é\xa0ü x y", "in order to", "ticket-office"]
    word = lambda: draw.choice(fixed) if draw.random() < 0.3 else f"w{min(draw.randrange(30), draw.randrange(30))}"
    text = lambda n: "".join(word() + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " \r\n", "\x0b"]) for _ in range(n))
    out = [(i, text(draw.randrange(40)), draw.choice(["en", "de", None])) for i in range(120)]
    out += [(500, None, "en"), (501, "", None), (502, " ., ", "fr"), (None, text(30), "en"), (1, *out[1][1:]), (1, *out[1][1:])]
    return out + [(503, text(3000), "de")]


@pytest.mark.parametrize("size", [40, 300, 1 << 20])
@pytest.mark.parametrize("width", [1, 2, 3])
def test_blocks_hold_every_phrase_once(rows, monkeypatch, size, width):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", size)
    found = Counter()
    for block in word_blocks.word_blocks([text and text.encode() for _, text, _ in rows], collocations._TABLE, width - 1):
        for i in block.phrases(width):
            found[int(block.rows[i]), block.data[block.starts[i] : block.ends[i + width - 1]].decode()] += 1
    want = Counter()
    for row, (_, text, _) in enumerate(rows):
        for clause in CLAUSE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = WORD.findall(clause)
            want.update((row, " ".join(words[i : i + width])) for i in range(len(words) - width + 1))
    assert found == want


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_match_plain_counting(spark, rows, bits):
    """With 9 bits nearly all phrases collide, which must not show."""
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, phrase string")
    got = find_collocations(docs.repartition(3), min_times=4, top=40, bits=bits)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 4, 40)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
