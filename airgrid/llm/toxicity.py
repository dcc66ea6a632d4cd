"""Toxicity scores from a small bidirectional recurrent network.

Words enter without the punctuation around them: as a whole, by their beginnings,
and as the short character sequences from each of their characters on, so
inflected and joined forms of a word look alike.  Long words, and text written without spaces,
take several steps, so every character is read.  A gated recurrent unit reads a
window of steps in either direction, attention weighs its states, and a logistic
output judges the window.  Each window shares half its steps with the next one,
and together they cover the whole text; a document scores as its worst window.

The labels are for documents, but one word may make a long document toxic.  So
the windows of toxic documents that the network learns from are those around
the words that speak most for the label.  Network and training are numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.labelled import held_out, labelled_sample
from airgrid.llm.tables import read_table

# The network is fitted on at most this many documents of each class, each of
# them whole, with at most this many characters together.
SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARS = 16_000_000
MIN_SCORE = 0.7
WINDOW = 32
STRIDE = 16
UNITS = 8
INPUTS = 1 << 14
# A step reads this many bytes of a word.  The first step also reads the word's
# beginnings of these lengths.
STEP_BYTES = 8
BEGINNINGS = (4, 5)
KINDS = 1 + len(BEGINNINGS) + STEP_BYTES
STEPS = 240
BATCH = 256
# Characters read together.  Longer texts are read in pieces cut at spaces, so
# memory doesn't grow with them.
PIECE_CHARS = 1 << 18
# Windows scored together: few enough for their gates to stay in cache.
SCORED_TOGETHER = 512

# ASCII letters and digits, and all bytes of other characters.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _word_bytes(raw: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to words, and not to spaces or punctuation."""
    inside = np.append(_IN_WORD[raw], [False, False])
    after = np.append(raw[1:], 0)
    # Latin-1 signs such as guillemets; then dashes, quotes and CJK punctuation.
    signs = np.flatnonzero(raw == 0xC2)
    inside[signs], inside[signs + 1] = False, False
    marks = np.flatnonzero(((raw == 0xE2) | (raw == 0xE3)) & (after == 0x80))
    for k in range(3):
        inside[marks + k] = False
    return inside[: len(raw)]


def _bucket(value: np.ndarray, kind: int) -> np.ndarray:
    """Rows 1 and up of the input table; row 0 stands for no input."""
    mixed = (value + np.uint64(kind + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (1 + (mixed >> np.uint64(33)) % np.uint64(INPUTS - 1)).astype(np.int32)


def step_inputs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets of the steps, and the rows of the input table that each one adds up.

    The first row stands for the whole word and the next ones for its beginnings.
    The others stand for four bytes from each ASCII character on, or six from any
    other, where the word is long enough.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = _word_bytes(raw)
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, size = edges[0::2], edges[1::2] - edges[0::2]
    if not len(starts):
        return starts, np.zeros((0, KINDS), np.int32)
    # From here on, the words' bytes stand back to back.
    ends = np.cumsum(size)
    place = np.arange(ends[-1]) - np.repeat(ends - size, size)
    letters = np.append(raw[inside], np.zeros(STEP_BYTES, np.uint8)).astype(np.uint64)
    powers = np.cumprod(np.full(size.max(), 1099511628211, np.uint64))
    words = _bucket(np.add.reduceat((letters[: ends[-1]] + np.uint64(1)) * powers[place], ends - size), 0)

    value = np.zeros(ends[-1], np.uint64)
    for k in range(4):
        value = value << np.uint64(8) | letters[k : k + ends[-1]]
    first = letters[: ends[-1]]
    wide = first >= 0x80
    value = np.where(wide, value << np.uint64(16) | letters[4 : 4 + ends[-1]] << np.uint64(8) | letters[5 : 5 + ends[-1]], value)
    whole = (np.repeat(size, size) - place >= np.where(wide, 6, 4)) & ((first < 0x80) | (first >= 0xC0))
    sequences = np.append(np.where(whole, _bucket(value, 1), 0), np.zeros(STEP_BYTES, np.int64))

    beginnings, value = [], np.zeros(len(size), np.uint64)
    for k in range(max(BEGINNINGS)):
        value = value << np.uint64(8) | np.where(size > k, letters[ends - size + k], np.uint64(0))
        if k + 1 in BEGINNINGS:
            beginnings.append(_bucket(value, k + 2))

    steps = -(-size // STEP_BYTES)
    owner = np.repeat(np.arange(len(size)), steps)
    ahead = (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)) * STEP_BYTES
    at = ((ends - size)[owner] + ahead)[:, None] + np.arange(STEP_BYTES)
    rows = np.empty((len(owner), KINDS), np.int32)
    rows[:, 0] = words[owner]
    for k, beginning in enumerate(beginnings, 1):
        rows[:, k] = np.where(ahead == 0, beginning[owner], 0)
    rows[:, -STEP_BYTES:] = np.where(at < ends[owner][:, None], sequences[at], 0)
    return starts[owner] + ahead, rows


def windows_of(n: int) -> np.ndarray:
    """Starts of the overlapping windows over n steps; the last one ends the text."""
    if n <= WINDOW:
        return np.zeros(min(n, 1), dtype=np.int64)
    return np.append(np.arange(0, n - WINDOW, STRIDE), n - WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Table of inputs, two recurrent units, attention and output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            # Zeros, so that what was never seen in training says nothing.
            "table": np.zeros((INPUTS, 6 * UNITS), np.float32),
            "bias": np.zeros(6 * UNITS, np.float32),
            "forward": draw(UNITS, 3 * UNITS, scale=0.3),
            "backward": draw(UNITS, 3 * UNITS, scale=0.3),
            "attend": draw(2 * UNITS, scale=0.3),
            "out": draw(2 * UNITS, scale=0.3),
            "shift": np.zeros(1, np.float32),
        }

    def gates(self, rows: np.ndarray) -> np.ndarray:
        """What each step adds to the gates of both directions."""
        total = self.weights["bias"] + self.weights["table"][rows[:, 0]]
        for k in range(1, KINDS):
            total += self.weights["table"][rows[:, k]]
        return total

    def _read(self, gates: np.ndarray, there: np.ndarray, recur: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each step, for gates of shape (steps, windows, 3 units)."""
        state = np.zeros((gates.shape[1], UNITS), np.float32)
        states = np.empty((*gates.shape[:2], UNITS), np.float32)
        full = there.all()
        for t in range(len(gates)):
            inner = state @ recur
            open_ = _sigmoid(gates[t, :, : 2 * UNITS] + inner[:, : 2 * UNITS])
            stay, reset = open_[:, :UNITS], open_[:, UNITS:]
            new = np.tanh(gates[t, :, 2 * UNITS :] + reset * inner[:, 2 * UNITS :])
            if keep is not None:
                keep.append((state, stay, reset, new, inner[:, 2 * UNITS :]))
            after = new + stay * (state - new)
            state = after if full else np.where(there[t], after, state)
            states[t] = state
        return states

    def run(self, gates: np.ndarray, index: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows given as (steps, windows) indices into ``gates``."""
        w, half, there = self.weights, 3 * UNITS, there[:, :, None]
        traces = ([], []) if keep is not None else (None, None)
        ahead = self._read(gates[index, :half], there, w["forward"], traces[0])
        back = self._read(gates[index[::-1], half:], there[::-1], w["backward"], traces[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = np.where(there[:, :, 0], states @ w["attend"], -1e9)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep.update(traces=traces, states=states, share=share, pooled=pooled, there=there)
        return pooled @ w["out"] + w["shift"]

    def _unread(self, slopes: np.ndarray, trace: list, there: np.ndarray, recur: np.ndarray):
        """Slopes of the gates and of the recurrent weights."""
        at_gates = np.zeros((*slopes.shape[:2], 3 * UNITS), np.float32)
        at_recur, carried = np.zeros_like(recur), np.zeros(slopes.shape[1:], np.float32)
        for t in range(len(slopes) - 1, -1, -1):
            state, stay, reset, new, inner = trace[t]
            total = slopes[t] + carried
            live = np.where(there[t], total, 0)
            at_new = live * (1 - stay) * (1 - new * new)
            at_stay = live * (state - new) * stay * (1 - stay)
            at_reset = at_new * inner * reset * (1 - reset)
            through = np.concatenate([at_stay, at_reset, at_new * reset], axis=1)
            at_gates[t] = np.concatenate([at_stay, at_reset, at_new], axis=1)
            at_recur += state.T @ through
            carried = np.where(there[t], live * stay, total) + through @ recur.T
        return at_gates, at_recur

    def slopes(self, rows: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over windows with rows (steps, windows, kinds)."""
        w, keep = self.weights, {}
        steps, count = there.shape
        gates = self.gates(rows.reshape(-1, KINDS))
        index = np.arange(steps * count).reshape(steps, count)
        error = ((_sigmoid(self.run(gates, index, there, keep)) - labels) / count).astype(np.float32)
        states, share, pooled = keep["states"], keep["share"], keep["pooled"]
        at_pooled = error[:, None] * w["out"]
        at_share = np.einsum("bh,tbh->tb", at_pooled, states)
        at_score = share * (at_share - (share * at_share).sum(axis=0))
        at_states = share[:, :, None] * at_pooled + at_score[:, :, None] * w["attend"]
        ahead, forward = self._unread(at_states[:, :, :UNITS], keep["traces"][0], keep["there"], w["forward"])
        back, backward = self._unread(at_states[::-1, :, UNITS:], keep["traces"][1], keep["there"][::-1], w["backward"])
        at_gates = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * UNITS)
        table = np.zeros_like(w["table"])
        used = rows.reshape(-1, KINDS).T.ravel()
        order = np.argsort(used, kind="stable")
        found, at = np.unique(used[order], return_index=True)
        table[found] = np.add.reduceat(at_gates[order % len(at_gates)], at, axis=0)
        table[0] = 0
        return {
            "table": table, "bias": at_gates.sum(axis=0), "forward": forward, "backward": backward,
            "attend": np.einsum("tb,tbh->h", at_score, states), "out": error @ pooled, "shift": error.sum(keepdims=True),
        }


def _evidence(toxic: list[np.ndarray], clean: list[np.ndarray]) -> np.ndarray:
    """How much each input speaks for a toxic document, as log odds of holding it."""
    counts = [np.ones(INPUTS) for _ in range(2)]
    for count, docs in zip(counts, (toxic, clean)):
        for rows in docs:
            count[np.unique(rows)] += 1
    odds = np.log(counts[0] / (len(toxic) + 2)) - np.log(counts[1] / (len(clean) + 2))
    odds[0] = 0
    return odds


def _calibrate(network: Network, clean: list[str], toxic: list[str]) -> None:
    """Shifts the output so that MIN_SCORE parts the documents, nearer to the clean ones.

    Training sees single windows; a document has many, and its worst one counts.
    """
    logit = lambda p: np.log(p / (1 - p))
    low, high = (
        logit(np.clip(np.concatenate([score_texts(network, docs[i : i + 256]) for i in range(0, len(docs), 256)]), 1e-6, 1 - 1e-6))
        for docs in (clean, toxic)
    )
    low, high = np.quantile(low, 0.995), np.quantile(high, 0.02)
    if high > low:
        network.weights["shift"] += np.float32(logit(MIN_SCORE) - low - 0.3 * (high - low))


def train(clean: list[str], toxic: list[str], seed: int = 0) -> Network | None:
    """A network fitted to example documents, or None if a class has none."""
    # Every text is also read without spaces, as some scripts and writers leave them out.
    read = lambda texts: [
        r for t in texts for form in (t, "".join(t.split())) if len(r := step_inputs(_encoded(form))[1])
    ]
    texts = clean, toxic
    clean, toxic = read(clean), read(toxic)
    if not clean or not toxic:
        return None
    evidence, random = _evidence(toxic, clean), np.random.default_rng(seed)
    picked: list[tuple[np.ndarray, int]] = []
    for rows in toxic:
        strength = evidence[rows].sum(axis=1)
        for at in np.argsort(-strength)[:3]:
            if strength[at] >= 0.75 * strength.max():
                start = max(0, min(at - int(random.integers(WINDOW)), len(rows) - WINDOW))
                picked.append((rows[start : start + WINDOW], 1))
    for rows in clean:
        strongest = int(evidence[rows].sum(axis=1).argmax())
        starts = [strongest - WINDOW // 2, *random.integers(0, max(1, len(rows) - WINDOW), 3)]
        for start in starts:
            start = max(0, min(start, len(rows) - WINDOW))
            picked.append((rows[start : start + WINDOW], 0))

    rows = np.zeros((WINDOW, len(picked), KINDS), np.int32)
    there = np.zeros((WINDOW, len(picked)), bool)
    for i, (window, _) in enumerate(picked):
        rows[: len(window), i], there[: len(window), i] = window, True
    labels = np.array([y for _, y in picked], np.float32)

    network = Network(seed)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    order = np.concatenate([random.permutation(len(picked)) for _ in range(1 + STEPS * BATCH // len(picked))])
    for step in range(1, STEPS + 1):
        batch = order[(step - 1) * BATCH : step * BATCH]
        inputs = rows[:, batch]
        # Half the windows do without whole words, so that character sequences learn to decide alone.
        inputs[:, random.random(len(batch)) < 0.5, 0] = 0
        for name, slope in network.slopes(inputs, there[:, batch], labels[batch]).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope * slope - second[name])
            rate = 0.01 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            network.weights[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-8)
    _calibrate(network, *texts)
    return network


def _encoded(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def _pieces(text: str):
    at = 0
    while len(text) - at > PIECE_CHARS:
        end = at + PIECE_CHARS
        cut = text.rfind(" ", at + PIECE_CHARS // 2, end) + 1 or end
        yield text[at:cut]
        at = cut
    yield text[at:]


def score_texts(network: Network, texts: list[str | None]) -> np.ndarray:
    """Each text's score: that of its worst window, 0 without words."""
    scores = np.zeros(len(texts))
    owners, waiting, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text or ""):
            if waiting and size + len(piece) > PIECE_CHARS:
                np.maximum.at(scores, owners, _score_together(network, waiting))
                owners, waiting, size = [], [], 0
            owners.append(i)
            waiting.append(piece)
            size += len(piece)
    if waiting:
        np.maximum.at(scores, owners, _score_together(network, waiting))
    return scores


def _score_together(network: Network, texts: list[str]) -> np.ndarray:
    scores = np.zeros(len(texts))
    encoded = [_encoded(t) for t in texts]
    starts, rows = step_inputs(b"\n".join(encoded))
    bounds = np.searchsorted(starts, np.cumsum([0, *[len(x) + 1 for x in encoded]]))
    begins, owners, ends = [], [], []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        found = windows_of(b - a)
        begins.append(a + found)
        owners.append(np.full(len(found), i))
        ends.append(np.full(len(found), b))
    begins, owners, ends = map(np.concatenate, (begins, owners, ends))
    for at in range(0, len(begins), SCORED_TOGETHER):
        some = slice(at, at + SCORED_TOGETHER)
        index = begins[some] + np.arange(WINDOW)[:, None]
        there = index < ends[some]
        low, high = int(begins[at]), int(min(index.max() + 1, len(rows)))
        gates = network.gates(rows[low:high])
        logits = network.run(gates, np.where(there, index - low, 0), there)
        np.maximum.at(scores, owners[some], _sigmoid(logits.astype(np.float64)))
    return scores


def _score(model):
    def run(batches):
        network = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                docs = batch.slice(at, 256)
                texts = docs.column("_text").to_pylist()
                scores = score_texts(network, texts) if network else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays([docs.column("_id"), pa.array(scores)], names=["_id", "score"])

    return run


def score_toxicity(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``, how likely its whole text is toxic.

    Null texts and texts without words score 0.  Without a network, because
    there were no labels, every score is 0.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(_score(shared), f"_id {kind}, score double").withColumnRenamed("_id", id_col)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = train(*labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", SAMPLE_DOCUMENTS, SAMPLE_CHARS))
    return score_toxicity(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )
