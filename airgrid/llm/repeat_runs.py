"""Finds stretches of text that repeat themselves, and collapses them.

A run is a stretch of words in which every word equals the one a fixed period
before it, for at least three periods and 24 words, and which can't be extended.
For each period, places a fixed step apart are compared with the word one period
later.  The step is just short enough that every run holds such a pair, so a text
of n words has about n log n of them, nearly all of which differ at once.  For
the others, the words in common forwards and backwards give the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.llm.shared_prefix import SharedPrefix

MIN_WORDS = 24
MIN_REPEATS = 3
# Texts handled together, and pairs of places compared at once.
SLICE_ROWS = 256
PAIR_ROWS = 1 << 20
# Words that must agree from both places before the whole run is measured.
AGREEING = 4
RUNS = "array<struct<start:long,length:long,period:long>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words one after another, and where those of each text start."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, lengths = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(flat, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), before[np.concatenate([[0], np.cumsum(lengths)])]


def _pairs(ids: np.ndarray, bounds: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places, with their periods, where a run may lie: at least one for each run."""
    lengths = np.diff(bounds)
    periods = np.where(lengths >= min_words, lengths // min_repeats, 0)
    row = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    least = np.maximum(min_words, min_repeats * period)
    window = np.clip(least - period, 1, AGREEING)
    step = least - period - window + 1
    places = (lengths[row] - period - window) // step + 1
    done = np.concatenate([[0], np.cumsum(places)])
    found = []
    at = 0
    while at < len(row):
        end = max(at + 1, int(np.searchsorted(done, done[at] + PAIR_ROWS, side="right")) - 1)
        each = np.repeat(np.arange(at, end), places[at:end])
        start = bounds[row[each]] + (np.arange(done[at], done[end]) - done[each]) * step[each]
        for k in range(AGREEING):
            same = (ids[np.minimum(start + k, len(ids) - 1)] == ids[np.minimum(start + period[each] + k, len(ids) - 1)]) | (window[each] <= k)
            start, each = start[same], each[same]
        found.append((start, period[each]))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def runs_of(ids: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Every run as a row (start, end, period), by start and period.

    ``ids`` holds several sequences, each from one of ``bounds`` to the next; no
    run reaches from one into another.
    """
    place, period = _pairs(ids, bounds, min_words, min_repeats)
    if not len(place):
        return np.zeros((0, 3), dtype=np.int64)
    # Only sequences with a pair are indexed, each followed by a word of its own.
    row = np.searchsorted(bounds, place, side="right") - 1
    rows = np.unique(row)
    lengths = np.diff(bounds)[rows]
    new_start = np.cumsum(lengths + 1) - lengths - 1
    size = int(lengths.sum()) + len(rows)
    text = np.empty(size, dtype=np.int64)
    ends = new_start + lengths
    inside = np.ones(size, dtype=bool)
    inside[ends] = False
    text[inside] = ids[np.repeat(bounds[rows] - (new_start - np.arange(len(rows))), lengths) + np.arange(int(lengths.sum()))]
    text[ends] = int(ids.max()) + 1 + np.arange(len(rows))
    move = (new_start - bounds[rows])[np.searchsorted(rows, row)]
    shared = SharedPrefix(np.concatenate([text, text[::-1]]))
    i = place + move
    after = shared.lengths(i, i + period)
    back = 2 * size - i
    before = shared.lengths(back, back - period)
    start, end = place - before, place + period + after
    enough = end - start >= np.maximum(min_words, min_repeats * period)
    found = np.stack([start, end, period], axis=1)[enough]
    # The same stretch also repeats after multiples of its smallest period.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(min_words: int, min_repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                words, bounds = _words(part.column("_text"))
                ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                runs = runs_of(ids, bounds, min_words, min_repeats)
                start, end, period = runs.T
                change = np.zeros(len(ids) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                keep = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[bounds]
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(keep))), " ")
                row = np.searchsorted(bounds, start, side="right") - 1
                structs = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - bounds[row], end - start, period)], names=["start", "length", "period"]
                )
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
                yield pa.record_batch([part.column("_id"), lists, texts], names=["_id", "runs", "collapsed"])

    return run


def find_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and the text without repetitions.

    ``runs`` lists every run by start and period, in words counted from 0.
    ``collapsed`` keeps of each run only the first period; its words are joined by
    single spaces.  Words are parted by ASCII white space and compared exactly.
    A null or empty text has no runs and collapses to an empty text.  Repeated and
    null ids are kept as they are; other columns are ignored.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = texts.mapInArrow(_collapse(min_words, min_repeats), f"_id {id_type}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("_id", id_col)


def summarise_runs(found: DataFrame) -> DataFrame:
    """For each row of ``find_runs``: the run with most repetitions, and digests.

    Of runs with equally many repetitions the first counts.  ``runs_sha256`` is
    taken over one line ``start,length,period`` for each run.
    """
    longest = F.aggregate(
        "runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = found.withColumn("_best", longest)
    return best.select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("_best.length * 1000 div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
