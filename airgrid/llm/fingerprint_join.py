"""Near copies by 64-bit similarity fingerprints.

Each bit of a document's fingerprint is the majority of that bit over the hashes
of its three-word shingles.  Documents link when their fingerprints differ in at
most two bits.  The join needs no comparison of all pairs:

1. Equal fingerprints are one point and are compared once.
2. A point is embedded as the number of ones in each of its 32 two-bit segments.
   The Manhattan distance between two embeddings never exceeds the number of
   differing bits, so linked points lie within distance 2 of each other.
3. The embedding's values form a grid.  Each point enters its own cell and those
   one step away.  Two points within distance 2 then share a cell, and a rule on
   their steps picks one of the cells they share, so each pair meets once.
4. The pairs that meet are checked on the fingerprints themselves.

Random fingerprints share a cell with probability of about 2 in 10^11.  However
large a group of near copies is, a fingerprint has at most 2,080 others within
two bits, so the links grow with the number of different fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table
from airgrid.llm.word_blocks import byte_table, word_blocks
from airgrid.operators.geo_join import connected_components

WIDTH = 3
SEED = 42
MAX_DIFFERENCE = 2
_TABLE = byte_table(breaks=b"", spaces=b"\t\n\v\f\r")
_LOW_BITS = 0x5555555555555555
# A step flips the lower or both bits of one segment's count; 64 is no step.
_NO_STEP = 64


def fingerprints(texts: list[bytes | None], width: int = WIDTH) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text; 0 without words."""
    ones, total = np.zeros((len(texts), 64), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)

    def add(rows: np.ndarray, hashes: list[int]) -> None:
        if hashes:
            bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            ones[rows[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
            np.add(total, np.bincount(rows, minlength=len(texts)), out=total)

    digest = xxhash.xxh64_intdigest
    for block in word_blocks(texts, _TABLE, width - 1):
        at = block.phrases(width)
        data, starts, ends = block.data, block.starts[at].tolist(), block.ends[at + width - 1].tolist()
        add(block.rows[at], [digest(data[a:b], SEED) for a, b in zip(starts, ends)])
        # Texts of fewer words are one shingle.
        firsts = np.flatnonzero(np.diff(block.rows, prepend=-1))
        lasts = np.append(firsts[1:], len(block.rows)) - 1
        short = (lasts - firsts + 1 < width) & (total[block.rows[firsts]] == 0)
        spans = zip(block.starts[firsts[short]].tolist(), block.ends[lasts[short]].tolist())
        add(block.rows[firsts[short]], [digest(data[a:b], SEED) for a, b in spans])
    return np.packbits(2 * ones > total[:, None], axis=1).view(">u8").astype(np.uint64).ravel()


def _fingerprint_batches(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("_text").cast(pa.binary()).to_pylist()
            values = fingerprints(texts, width).view(np.int64)
            yield pa.record_batch([batch.column("_id"), pa.array(values)], names=["_id", "point"])

    return run


def _segment_counts(point: Column) -> Column:
    """The ones in each two-bit segment, in the place of that segment."""
    low = point.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(point, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _cells(points: DataFrame) -> DataFrame:
    """Each point in its own cell and in all cells one step away."""
    one = F.lit(1).cast("long")
    stepped = points.select("point", F.explode(F.sequence(F.lit(0), F.lit(_NO_STEP))).alias("step"))
    segment = F.floor(F.col("step") / 2).cast("int") * 2
    change = F.when(F.col("step") == _NO_STEP, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftleft", F.when(F.col("step") % 2 == 0, one).otherwise(one * 3), segment)
    )
    cell = _segment_counts(F.col("point")).bitwiseXOR(change)
    # A segment of two bits never holds three ones.
    valid = cell.bitwiseAND(F.shiftrightunsigned(cell, 1)).bitwiseAND(F.lit(_LOW_BITS)) == 0
    return stepped.select("point", "step", cell.alias("cell"), valid.alias("valid")).where("valid").drop("valid")


def linked_points(points: DataFrame) -> DataFrame:
    """All pairs ``src < dst`` of distinct 64-bit values in ``point`` that differ in at most two bits."""
    cells = _cells(points)
    a, b = cells.alias("a"), cells.alias("b")
    once = F.expr(
        f"(a.step = {_NO_STEP} and b.step = {_NO_STEP}) or (a.step = {_NO_STEP} and b.step < {_NO_STEP})"
        f" or (b.step < {_NO_STEP} and (a.step div 2 < b.step div 2 or (a.step div 2 = b.step div 2 and a.step != b.step)))"
    )
    near = F.bit_count(F.col("a.point").bitwiseXOR(F.col("b.point"))) <= MAX_DIFFERENCE
    # Spark sizes the cells by the points they come from, some fifty times too small, and would send them all to every task.
    met = a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.point") < F.col("b.point")) & near & once)
    return met.select(F.col("a.point").alias("src"), F.col("b.point").alias("dst"))


def link_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is the
    smallest id in the component of linked documents.  Texts of fewer words than
    ``width`` are one shingle.  Null texts and texts without words have the
    fingerprint zero, which links like any other.  Rows that repeat an id are
    separate documents; a component of rows with null ids only has a null id.
    Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    marked = materialise(texts.mapInArrow(_fingerprint_batches(width), f"_id {id_type}, point long"), "fingerprints")
    points = materialise(marked.groupBy("point").agg(F.min("_id").alias("first")), "fingerprint-points")
    links = materialise(linked_points(points.select("point")), "fingerprint-links")
    ends = links.select(F.col("src").alias("point")).union(links.select("dst"))
    groups = connected_components(ends, links, "point").select("point", F.col("component_id").alias("group"))
    grouped = points.join(groups, "point", "left").withColumn("group", F.coalesce("group", "point"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "group").select("point", "component_id")
    return marked.join(named, "point").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return link_fingerprints(read_table(spark, data_dir, "documents"))
