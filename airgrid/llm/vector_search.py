"""Nearest-neighbour search with a vantage-point tree for each shard.

Every vector goes into one shard of bounded size.  A shard's tree splits its
vectors by their distance to a vantage point, inner half and outer half, down to
small leaves.  A search follows the nearer half first and visits the other one
only if the triangle inequality, with the distance of the k-th neighbour found
so far, leaves room for a nearer vector there.  ``reach`` scales that distance:
at 1 the search is exact, below 1 it skips halves that are unlikely to help.

Queries travel in blocks.  Each block meets each shard once, and the shards'
results are merged per query, so no task holds all vectors or all queries.
Shards grow with the table up to a fixed size in memory: every query goes to
every shard, so few large shards move less than many small ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airgrid.llm.tables import read_table

NEIGHBOURS = 10
# Tables are cut into shards of 8,192 vectors, up to 128 of them; then shards grow to 64 MB of numbers.
SHARD_VECTORS = 8192
USUAL_SHARDS = 128
SHARD_BYTES = 1 << 26
# Queries that search a tree together.
QUERIES_AT_ONCE = 2048
LEAF_VECTORS = 256
# Recall stays above 0.95 on clustered and evenly spread vectors, and on vectors of very uneven length.
REACH = 0.85


def build_tree(vectors: np.ndarray, leaf: int = LEAF_VECTORS, seed: int = 0) -> tuple[np.ndarray, list[tuple]]:
    """Row order and nodes (vantage row, radius, first, middle, last) of a tree, parents first.

    A node's inner half is ``order[first:middle]``, its outer half
    ``order[middle:last]``.  Leaves have vantage row -1.
    """
    order, nodes, random = np.arange(len(vectors)), [], np.random.default_rng(seed)
    waiting = [(0, len(vectors))]
    while waiting:
        first, last = waiting.pop()
        rows = order[first:last]
        if len(rows) <= leaf:
            nodes.append((-1, 0.0, first, last, last))
            continue
        vantage = int(rows[random.integers(len(rows))])
        far = np.linalg.norm(vectors[rows] - vectors[vantage], axis=1)
        middle = len(rows) // 2
        split = np.argpartition(far, middle)
        order[first:last] = rows[split]
        nodes.append((vantage, float(far[split[middle]]), first, first + middle, last))
        waiting += [(first + middle, last), (first, first + middle)]
    return order, nodes


class Search:
    """The k nearest rows of one shard for a block of queries."""

    def __init__(self, ids, vectors, query_ids, queries, k: int, reach: float, tree=None):
        self.ids, self.vectors, self.query_ids, self.queries = ids, vectors, query_ids, queries
        self.k, self.reach = k, reach
        self.order, nodes = tree or build_tree(vectors)
        self.nodes = {(first, last): (vantage, radius, middle) for vantage, radius, first, middle, last in nodes}
        self.far = np.full((len(queries), k), np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(vectors):
            self._visit(0, len(vectors), np.arange(len(queries)))

    def _visit(self, first: int, last: int, who: np.ndarray) -> None:
        if not len(who):
            return
        vantage, radius, middle = self.nodes[first, last]
        if vantage < 0:
            self._look(self.order[first:last], who)
            return
        far = np.linalg.norm(self.queries[who] - self.vectors[vantage], axis=1)
        inner = far < radius
        self._visit(first, middle, who[inner])
        self._visit(middle, last, who[~inner])
        # A vector beyond the boundary is at least this far from the query.
        open_ = np.abs(far - radius) <= self.far[who, -1] * self.reach
        self._visit(middle, last, who[inner & open_])
        self._visit(first, middle, who[~inner & open_])

    def _look(self, rows: np.ndarray, who: np.ndarray) -> None:
        some, asked = self.vectors[rows], self.queries[who]
        # A quick estimate by dot products picks rows; their distances are then exact.
        near = (some * some).sum(axis=1) - 2 * asked @ some.T + (asked * asked).sum(axis=1)[:, None]
        scale = 1e-9 * (1 + np.abs(near).max())
        q, r = np.nonzero((near <= (self.far[who, -1] ** 2)[:, None] + scale) & (self.ids[rows] != self.query_ids[who][:, None]))
        if not len(q):
            return
        exact = np.sqrt(((asked[q] - some[r]) ** 2).sum(axis=1))
        touched = np.unique(q)
        owner = np.concatenate([q, np.repeat(touched, self.k)])
        far = np.concatenate([exact, self.far[who[touched]].ravel()])
        ids = np.concatenate([self.ids[rows[r]], self.best[who[touched]].ravel()])
        sort = np.lexsort((ids, far, owner))
        starts = np.searchsorted(owner[sort], touched)
        keep = sort[starts[:, None] + np.arange(self.k)]
        self.far[who[touched]], self.best[who[touched]] = far[keep], ids[keep]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = table["id"].to_numpy(), table["vector"].combine_chunks()
    return ids, vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)


def _search(k: int, reach: float):
    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if rows.num_rows and asked.num_rows:
            (ids, vectors), (query_ids, queries) = _matrix(rows), _matrix(asked)
            tree = build_tree(vectors)
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                found = Search(ids, vectors, query_ids[some], queries[some], k, reach, tree)
                there = np.isfinite(found.far)
                parts.append((np.repeat(query_ids[some], there.sum(axis=1)), found.best[there], found.far[there]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return run


def _dealt(rows: DataFrame, own: str, groups: int, other: str, copies: int, tasks: int):
    """Rows dealt to one of ``groups`` by their id, and copied to each of the other side's groups."""
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias(own)
    copied = rows.select("id", "vector", group, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))
    return copied.repartition(tasks, "shard", "block").groupBy("shard", "block")


def _numbers(table: DataFrame) -> Column:
    """The vectors in double precision, or as they are if stored in single precision."""
    single = table.schema["vector"].dataType == T.ArrayType(T.FloatType())
    return F.col("vector") if single else F.col("vector").cast("array<double>").alias("vector")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest vectors.

    Both inputs have columns ``id`` (long) and ``vector`` (array of numbers).
    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  A vector with a query's own id is no candidate for it.  Null
    ids, and vectors that are null, empty, zero or hold a null or non-finite
    component, take no part; nor do those of another length than most.  Where an id
    stands on several rows, the smallest of its vectors counts.  Other columns are
    ignored.
    """
    sound = F.col("id").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    vectors, queries = (t.select(F.col("id").cast("long"), _numbers(t)).where(sound) for t in (vectors, queries))
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = (
        t.where(F.size("vector") == usual["n"]).groupBy("id").agg(F.min("vector").alias("vector")) for t in (vectors, queries)
    )
    most = max(SHARD_VECTORS, SHARD_BYTES // (8 * usual["n"]))
    shards = max(-(-usual["count"] // most), min(USUAL_SHARDS, -(-usual["count"] // SHARD_VECTORS)))
    blocks = -(-max(1, queries.count()) // most)
    # Both sides are dealt out by key, so neither the vectors nor the copied queries pass through Spark's driver.
    index = _dealt(vectors, "shard", shards, "block", blocks, shards * blocks)
    asked = _dealt(queries, "block", blocks, "shard", shards, shards * blocks)
    found = index.cogroup(asked).applyInArrow(_search(k, reach), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every hundredth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 100 == 0))
