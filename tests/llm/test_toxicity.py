"""The toxicity network reads whole words, whatever stands around or between them."""

import random

import numpy as np
import pytest

from airgrid.llm import toxicity


def text(draw, insult=None, n=60):
    """Invented words, with an insult somewhere among them if one is given."""
    words = ["".join(draw.choice(["ka", "lo", "mi", "ten", "ra", "sud"]) for _ in range(draw.randrange(1, 5))) for _ in range(n)]
    if insult:
        words[draw.randrange(n)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    draw = random.Random(1)
    return toxicity.train([text(draw) for _ in range(300)], [text(draw, draw.choice(["blockhead", "vermin"])) for _ in range(150)])


@pytest.mark.parametrize("form", [
    str, str.upper, lambda t: "".join(t.split()),
    lambda t: " ".join(f'"{w}"' for w in t.split()), lambda t: " ".join(f"(«{w}»)…" for w in t.split()),
])
def test_insults_are_found_in_any_form(network, form):
    draw = random.Random(2)
    clean = toxicity.score_texts(network, [form(text(draw)) for _ in range(60)])
    toxic = toxicity.score_texts(network, [form(text(draw, w)) for w in ["blockhead", "vermin"] * 30])
    assert (clean < toxicity.MIN_SCORE).mean() >= 0.95 and (toxic >= toxicity.MIN_SCORE).mean() >= 0.9


def test_every_character_reaches_an_input():
    word = "abcdefghijklmnopqrstuvwxyz0123456789水山火木土金日月"
    rows = lambda t: toxicity.step_inputs(t.encode())[1]
    for i in range(len(word)):
        changed = word[:i] + "ß" + word[i + 1 :]
        assert not np.array_equal(rows(word)[:, 0][:1], rows(changed)[:, 0][:1])
        assert set(rows(word)[:, 1:].ravel()) != set(rows(changed)[:, 1:].ravel())


def test_texts_without_words_score_nothing(network):
    assert toxicity.score_texts(network, [None, "", " \n", "...!?", "«»"]).tolist() == [0] * 5
    assert toxicity.step_inputs(b"")[1].shape == (0, toxicity.KINDS)
    assert toxicity.score_texts(network, [None, "x" * 300_000, "fine"]).shape == (3,)


def test_long_texts_are_read_to_their_end(network):
    draw = random.Random(3)
    clean = text(draw, n=80_000)
    assert len(clean) > 2 * toxicity.PIECE_CHARS
    scores = toxicity.score_texts(network, ["fine", clean + " vermin", "x" * 600_000 + " vermin", None])
    assert scores[1] >= toxicity.MIN_SCORE and scores[2] >= toxicity.MIN_SCORE and scores[3] == 0
