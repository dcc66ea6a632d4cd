"""Packing documents into fixed-length training sequences by length patterns.

A histogram of piece lengths decides everything.  Patterns of up to three
lengths that fill a sequence exactly are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the
histogram.  The repeats are rounded down to what is there, and the few pieces
left are packed by best fit, longest first, again on the histogram.

The histogram, the patterns and so the plan have a size set by the sequence
length, however many documents there are.  Tasks number the pieces of each
length and look up their place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table
from airgrid.llm.token_cache import encoder, tokenizer_file

SEQUENCE_LENGTH = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
# Steps of the least-squares fit; pieces it leaves over are packed anyway.
FIT_STEPS = 300
SLICE_ROWS = 256


def cut_points(n: int, size: int) -> list[int]:
    """Starts of a document's pieces: only the first can be shorter than ``size``."""
    return [0, *range(n % size or size, n, size)]


def patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths, padded with 0, that fill a sequence and occur.

    ``histogram[n]`` counts the pieces of length n; its last entry is for full
    sequences, which need no pattern.
    """
    size = len(histogram) - 1
    there = histogram > 0
    there[0] = True
    a, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(size // 2 + 1), indexing="ij")
    a, b = a.ravel(), b.ravel()
    c = size - a - b
    keep = (a <= b) & (b <= c) & (b > 0)
    rows = np.stack([a[keep], b[keep], c[keep]], axis=1)
    return rows[there[rows].all(axis=1)]


def fit_repeats(rows: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeats of each pattern by non-negative least squares.

    Accelerated projected gradients: a pattern touches three lengths, so a step
    takes a lookup and a weighted count, and no matrix is ever built.
    """
    wanted = histogram.astype(np.float64)
    wanted[0] = 0
    touching = np.bincount(rows.ravel(), minlength=len(wanted))
    touching[0] = 0
    step = 1.0 / (3.0 * max(1, touching.max()))
    x = ahead = np.zeros(len(rows))
    pace = 1.0
    for _ in range(steps):
        left = np.bincount(rows.ravel(), np.repeat(ahead, 3), len(wanted)) - wanted
        left[0] = 0
        new = np.maximum(0.0, ahead - step * left[rows].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of groups of equal sequences that use up the histogram."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = 0
    rows = patterns(left)
    repeats = np.rint(fit_repeats(rows, left)).astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = tuple(int(n) for n in rows[i] if n)
        times = min(int(repeats[i]), *[int(left[n]) // lengths.count(n) for n in lengths])
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, moving all equal sequences at once."""
    size = len(left) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        space = size - sum(lengths)
        if not room[space]:
            insort(rooms, space)
        room[space].append((lengths, times))

    for n in range(size, 0, -1):
        count = int(left[n])
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                fit = min(size // n, count)
                put((n,) * fit, count // fit)
                count %= fit
                continue
            space = rooms[at]
            lengths, times = room[space].pop()
            if not room[space]:
                rooms.pop(at)
            fit = min(space // n, count)
            used = min(times, count // fit)
            if times > used:
                put(lengths, times - used)
            put(lengths + (n,) * fit, used)
            count -= used * fit
    return [group for groups in room.values() for group in groups]


def slot_table(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go, as columns (length, rank, sequence, offset).

    Pieces of one length are numbered from 0.  Those from a row's rank up to the
    next row's go to the row's sequence and the ones after it, at its offset.
    """
    ranks: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, ranks[n], sequence, offset))
            ranks[n] += times
            offset += n
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def _cut(path: str, size: int, end_id: int, with_ids: bool):
    end = end_id.to_bytes(4, "little")

    def run(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        encode = encoder(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                docs = batch.slice(at, SLICE_ROWS)
                source, rows = [], []
                for i, ids in enumerate(encode(docs.column("_text").to_pylist())):
                    ids += end
                    starts = cut_points(len(ids) // 4, size)
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                        held = ids[4 * a : 4 * b]
                        source.append(i)
                        rows.append((piece, a, b - a, zlib.crc32(held), part, int(seen[b - a]), held if with_ids else None))
                        seen[b - a] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.record_batch([docs.column("_id").take(pa.array(source)), *columns], names=["_id", *_PIECE])

    return run


_PIECE = ["piece", "start", "length", "ids_crc32", "part", "rank", "ids"]
_PIECE_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]


def _place(slots):
    def run(batches):
        table = slots.value
        span = 1 << 50
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, length * span + rank, side="right") - 1
            columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
            columns["sequence_id"] = pa.array(table[row, 2] + rank - table[row, 1])
            columns["offset"] = pa.array(table[row, 3])
            yield pa.RecordBatch.from_pydict(columns)

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: its id, piece, start, length, ids_crc32, ids, sequence_id and offset.

    A document is its text's token ids and then ``end_id``; a null or empty text
    is ``end_id`` alone.  Documents longer than ``size`` are cut into full
    pieces after a first one that holds the remainder.  The pieces of a sequence
    lie at ``offset`` without gaps.  ``ids`` holds little-endian unsigned 32-bit
    ids, or null without ``with_ids``.  Repeated rows are packed as often as
    they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = f"_id {texts.schema['_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, part int, rank long, ids binary"
    pieces = materialise(texts.mapInArrow(_cut(tokenizer_path, size, end_id, with_ids), schema), "pieces")

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = spark.sparkContext.broadcast(slot_table(plan_sequences(histogram)))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    ranked = pieces.join(bases, ["part", "length"]).select(
        "_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("rank") + F.col("_base")).alias("rank")
    )
    out = schema.replace("part int, rank long, ids binary", "ids binary, sequence_id long, offset long")
    return ranked.mapInArrow(_place(slots), out).withColumnRenamed("_id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    packed = pack_documents(docs, tokenizer_file(TOKENIZER), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
