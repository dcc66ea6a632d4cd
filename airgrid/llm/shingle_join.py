"""Exact n-gram Jaccard self-join of documents.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join finds every component of linked documents
without comparing all pairs:

1. Documents with equal shingle sets are one *class* and are compared once.
2. Each class posts only its prefix: the ``n - ceil(0.8 n) + 1`` first
   shingles in a global rare-first order.  Linked classes share at least one
   posted shingle.  Frequent shingles come last in the order, so passages that
   many documents quote are hardly ever posted.
3. Classes that share a posted shingle are first compared along a chain
   through each posting list, in one of a few orders.  That connects groups of
   near copies with a few comparisons for each.
4. Posting lists that still span several components yield every pair *across*
   components that wasn't compared before.  Nothing is capped, so no link
   between components is lost.

Both steps only take pairs that pass the length and the positional filter: if a
shingle is the first one that two sets share, only what follows it in either
can be shared too.

The suffix filter bounds the overlap of what is left without reading it.  Each
set keeps, for ranges of hash values, whether it holds an odd number of shingles
there.  Every range in which two sets disagree holds at least one shingle that
only one of them has.  Pairs that fall below the threshold by that alone are
dropped before any whole set is moved, those across components inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.shingles import WIDTH, _mix, shingle_sets
from airgrid.llm.tables import materialise, read_table
from airgrid.operators.geo_join import connected_components

# The similarity threshold as a fraction, so all comparisons stay in integers.
NUMERATOR, DENOMINATOR = 4, 5
# How many of the most frequent shingles get a rank of their own.  The order
# decides how fast the join is, never what it returns.
RANKED_SHINGLES = 1 << 18
# Shingles counted together when looking for frequent ones.
COUNT_BLOCK = 1 << 21
SLICE_ROWS = 512
# Orders in which chains run through posting lists.  Lists with the same members
# mostly repeat each other's pairs, so more orders mean more comparisons.
ORDERS = 8
# Ranges of hash values in a set's parities, and the 64-bit words they take.
PARITY_BITS = 10
PARITY_WORDS = (1 << PARITY_BITS) // 64
# Bits of the map that tells which texts may be needed.
MAP_BITS = 1 << 22
_PIVOTS = np.arange(1, 32, dtype=np.uint64) << np.uint64(59)


def prefix_length(n: int) -> int:
    """How many of a set's first shingles meet those of every similar set."""
    return n - -(-NUMERATOR * n // DENOMINATOR) + 1


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    least = -(-NUMERATOR * (len(a) + len(b)) // (NUMERATOR + DENOMINATOR))
    if min(len(a), len(b)) < least:
        return False
    parts = [np.diff(np.searchsorted(x, _PIVOTS), prepend=0, append=len(x)) for x in (a, b)]
    if np.minimum(*parts).sum() < least:
        return False
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= least


def set_id(grams: np.ndarray) -> int:
    """A 64-bit name for a shingle set, equal for equal sets only."""
    total = _mix(grams + np.uint64(len(grams))).sum(dtype=np.uint64)
    return int(np.int64(_mix(np.array([total], dtype=np.uint64)).view(np.int64)[0]))


def parities(grams: np.ndarray) -> np.ndarray:
    """One bit for each range of hash values: whether the set has an odd number there."""
    counts = np.bincount((grams >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _count_repeats(width: int):
    def run(batches):
        held, size, seen = [], 0, set()

        def flush():
            values = np.sort(np.concatenate(held))
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            counts = np.diff(np.append(starts, len(values)))
            keep = counts > 1
            return pa.record_batch(
                [pa.array(values[starts[keep]].view(np.int64)), pa.array(counts[keep].astype(np.int64))],
                names=["token", "docs"],
            )

        for batch in _slices(batches):
            for grams in shingle_sets(batch.column("_text").to_pylist(), width):
                if len(grams) and (name := set_id(grams)) not in seen:
                    seen.add(name)
                    held.append(grams)
                    size += len(grams)
            if size >= COUNT_BLOCK:
                yield flush()
                held, size, seen = [], 0, set()
        if held:
            yield flush()

    return run


def frequent_shingles(texts: DataFrame, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and ranks of the most frequent shingles over all texts.

    Tasks count distinct texts per shingle and pass on those seen twice or
    more, so a shingle in more texts than there are blocks is always found.
    At most ``RANKED_SHINGLES`` of them reach the driver.
    """
    counts = texts.mapInArrow(_count_repeats(width), "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
    top = counts.orderBy(F.desc("docs"), "token").limit(RANKED_SHINGLES).toArrow()
    tokens = top["token"].to_numpy().view(np.uint64)
    ranks = np.arange(len(tokens), 0, -1, dtype=np.int64)
    order = np.argsort(tokens)
    return tokens[order], ranks[order]


def _mark(width: int, frequent):
    def run(batches):
        tokens, ranks = frequent.value
        posted = set()
        for batch in _slices(batches):
            sizes, names, offsets, prefixes, odd = [], [], [0], [], []
            for grams in shingle_sets(batch.column("_text").to_pylist(), width):
                n, prefix, bits = len(grams), grams[:0], None
                name = set_id(grams) if n else None
                if n and name not in posted:
                    posted.add(name)
                    rank = np.zeros(n, dtype=np.int64)
                    if len(tokens):
                        at = np.minimum(np.searchsorted(tokens, grams), len(tokens) - 1)
                        rank = np.where(tokens[at] == grams, ranks[at], 0)
                    prefix = grams[np.argsort(rank, kind="stable")[: prefix_length(n)]]
                    bits = parities(grams)
                sizes.append(n)
                names.append(name)
                prefixes.append(prefix)
                odd.append(bits)
                offsets.append(offsets[-1] + len(prefix))
            values = np.concatenate(prefixes).view(np.int64)
            yield pa.record_batch(
                [batch.column("_id"), batch.column("_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                 pa.array(odd, pa.list_(pa.int64()))],
                names=["_id", "_key", "n", "set_id", "prefix", "odd"],
            )

    return run


def _sets(width: int):
    def run(batches):
        for batch in _slices(batches):
            grams = list(shingle_sets(batch.column("_text").to_pylist(), width))
            yield pa.record_batch(
                [batch.column("set_id"), pa.array([x.tobytes() for x in grams], pa.binary())], names=["set_id", "grams"]
            )

    return run


def _compare(batches):
    for batch in batches:
        left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
        keep = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(left, right)]
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def _maybe_among(key: Column, keys: DataFrame) -> Column:
    """False only for keys that aren't in the one column of ``keys``.

    A join would send every text to another machine.  This looks the key up in
    a bit map of fixed size first; if ``keys`` are so many that the map fills
    up, it lets more through, and the join after it decides.
    """
    place = lambda k: F.pmod(k, F.lit(MAP_BITS))
    words = keys.select(place(F.col(keys.columns[0])).alias("p")).groupBy(F.floor(F.col("p") / 64).cast("int").alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits")
    )
    every = keys.sparkSession.range(MAP_BITS // 64).select(F.col("id").cast("int").alias("w"))
    filled = every.join(words, "w", "left").select("w", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    bits = filled.agg(F.array_sort(F.collect_list(F.struct("w", "bits"))).alias("all")).select(F.col("all.bits").alias("bits"))
    word = F.get(materialise(bits, "shingle-map").scalar(), F.floor(place(key) / 64).cast("int"))
    return F.getbit(word, (place(key) % 64).cast("int")) == 1


def _verify(pairs: DataFrame, texts: DataFrame, marked: DataFrame, width: int, label: str) -> DataFrame:
    """The pairs whose sets are similar.  Only texts in a pair are hashed again."""
    ids = pairs.select(F.col("src").alias("set_id")).union(pairs.select("dst")).distinct()
    one_row = materialise(
        marked.select("set_id", F.struct("_key", "_id").alias("row")).join(ids, "set_id")
        .groupBy("set_id").agg(F.min("row").alias("row"))
        .select("set_id", F.col("row._key").alias("_k"), F.col("row._id").alias("_i")),
        f"{label}-rows",
    )
    needed = texts.where(_maybe_among(F.col("_key"), one_row.select("_k"))).join(
        one_row, (F.col("_key") == F.col("_k")) & F.col("_id").eqNullSafe(F.col("_i"))
    )
    sets = materialise(needed.select("set_id", "_text").mapInArrow(_sets(width), "set_id long, grams binary"), f"{label}-sets")
    left = sets.select(F.col("set_id").alias("src"), F.col("grams").alias("left"))
    right = sets.select(F.col("set_id").alias("dst"), F.col("grams").alias("right"))
    joined = pairs.join(left, "src").join(right, "dst").select("src", "dst", "left", "right")
    return materialise(joined.mapInArrow(_compare, "src long, dst long"), label)


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.col("src").alias("set_id")).union(links.select("dst"))
    return connected_components(ends, links, "set_id").select("set_id", F.col("component_id").alias("component"))


def _may_link(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """The length and the positional filter for two postings of one shingle."""
    least = (a["n"] + b["n"]) * NUMERATOR
    after = F.least(a["n"] - a["place"], b["n"] - b["place"])
    return (F.least(a["n"], b["n"]) * DENOMINATOR >= F.greatest(a["n"], b["n"]) * NUMERATOR) & (
        after * (NUMERATOR + DENOMINATOR) >= least
    )


def _may_overlap(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """The suffix filter: false if the parities alone show too many differences."""
    differ = sum((F.bit_count(F.get(a["odd"], F.lit(i)).bitwiseXOR(F.get(b["odd"], F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    both = a["n"] + b["n"]
    return (both - differ) * (NUMERATOR + DENOMINATOR) >= both * (2 * NUMERATOR)


def _plausible(pairs: DataFrame, odd: DataFrame) -> DataFrame:
    """The pairs that pass the suffix filter."""
    a, b = ({c: F.col(f"{side}.{c}") for c in odd.columns} for side in ("a", "b"))
    known = pairs.join(odd.alias("a"), F.col("src") == a["set_id"]).join(odd.alias("b"), F.col("dst") == b["set_id"])
    return materialise(known.where(_may_overlap(a, b)).select("src", "dst"), "shingle-plausible")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the component of linked documents.
    Null texts and texts without words have no shingles and link with nothing:
    their component is their own id.  A text shorter than ``width`` words is
    one shingle.  Rows that repeat an id are separate documents; rows with a
    null id take part, and a component of such rows only has a null id.  Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("_key"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts.select("_text"), width))
    id_type = texts.schema["_id"].dataType.simpleString()
    marked = materialise(
        texts.mapInArrow(_mark(width, frequent), f"_id {id_type}, _key long, n long, set_id long, prefix array<long>, odd array<long>"),
        "shingle-prefixes",
    )

    token = Window.partitionBy("token")
    postings = marked.select("set_id", "n", F.posexplode("prefix").alias("place", "token"))
    shared = materialise(
        postings.withColumns({"_lo": F.min("set_id").over(token), "_hi": F.max("set_id").over(token)})
        .where("_lo < _hi").select("token", "set_id", "n", "place").distinct(),
        "shingle-postings",
    )

    mixed = token.orderBy(F.xxhash64("set_id", F.pmod("token", F.lit(ORDERS))), "set_id")
    columns = ("set_id", "n", "place")
    chain = shared.select(*columns, *[F.lead(c).over(mixed).alias(f"next_{c}") for c in columns])
    here, following = ({c: F.col(f"{side}{c}") for c in columns} for side in ("", "next_"))
    chain = chain.where(F.col("next_set_id").isNotNull() & _may_link(here, following)).select(
        F.least("set_id", "next_set_id").alias("src"), F.greatest("set_id", "next_set_id").alias("dst")
    )
    chain = materialise(chain.distinct(), "shingle-chains")
    odd = materialise(
        marked.where("odd is not null").select("set_id", "n", "odd").dropDuplicates(["set_id"]), "shingle-parities"
    )
    links = _verify(_plausible(chain, odd), texts, marked, width, "shingle-links")

    spread = (
        shared.join(_components(links), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        .withColumns({"_lo": F.min("component").over(token), "_hi": F.max("component").over(token)})
        .where("_lo < _hi").drop("_lo", "_hi")
    )
    spread = materialise(spread.join(odd.drop("n"), "set_id"), "shingle-spread")
    a, b = ({c: F.col(f"{side}.{c}") for c in spread.columns} for side in ("a", "b"))
    across = spread.alias("a").join(
        spread.alias("b"),
        (a["token"] == b["token"]) & (a["component"] != b["component"]) & (a["set_id"] < b["set_id"])
        & _may_link(a, b) & _may_overlap(a, b),
    ).select(a["set_id"].alias("src"), b["set_id"].alias("dst"))
    rest = materialise(across.distinct().join(chain, ["src", "dst"], "left_anti"), "shingle-rest")
    links = links.unionByName(_verify(rest, texts, marked, width, "shingle-rest-links"))

    member = marked.select("_id", "n", "set_id").join(_components(links), "set_id", "left").select(
        "_id", "n", F.coalesce("component", "set_id").alias("component")
    )
    smallest = member.where("component is not null").groupBy("component").agg(F.min("_id").alias("_first"))
    return member.join(smallest, "component", "left").select(
        F.col("_id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("_id")).otherwise(F.col("_first")).alias("component_id"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and near-copy component."""
    return link_documents(read_table(spark, data_dir, "documents"))
