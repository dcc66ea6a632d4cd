"""Mixing sources to target weights by Pareto order sampling.

Sources get weights 1, 2, 3, repeating, in code-point order of their names, and
share the collection's words by them; no source gets more than three times its
own words.  Each document then has an expected number of copies.  Its whole
copies are certain.  For the fraction left, documents are ranked by the odds of
a random number divided by the odds of that fraction, and the first ones are
taken until the source's target is reached.

Random numbers come from a hash of the row, so reruns agree and any task can
recompute them.  Where the ranking is cut is found from word totals in ranges of
the rank, then from the documents in one such range.  No source is gathered or
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table, settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = 3
MAX_COPIES = 3
# Ranges of the rank in which a source's words are first added up.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WHITE_SPACE), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``_source``, source_size and target of each source, from rows of ``_source`` and ``size``.

    A source stops at its cap; what is left is shared by weight among the
    others.  In order of cap over weight, the capped sources come first, so one
    pass over running totals finds the common share per unit of weight.
    """
    sources = sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("_source")))
    sources = sources.withColumn("_weight", (place - 1) % WEIGHTS + 1)
    cap = F.col("source_size") * MAX_COPIES
    order = Window.orderBy((cap / F.col("_weight")).asc(), F.asc_nulls_last("_source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    sources = sources.withColumn("_share", left / F.sum("_weight").over(after))
    # Once a source stays under its cap, every later one does, at the same share.
    first_free = F.first(F.when(F.col("_share") * F.col("_weight") <= cap, F.col("_share")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    target = F.when(first_free.isNotNull(), first_free * F.col("_weight")).otherwise(cap.cast("double"))
    return sources.withColumn("target", target.cast("double")).select("_source", "source_size", "target")


def _with_rank(rows: DataFrame) -> DataFrame:
    """Adds ``_whole``, the certain copies, ``_rank`` in (0, 1) and ``_range``."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(copies + F.lit(1e-12))
    rest = F.greatest(copies - whole, F.lit(0.0))
    odds = F.col("_u") / (1 - F.col("_u")) * (1 - rest) / rest
    # q / (1 + q) keeps the order of the odds and has a known range.
    rank = F.when(rest > 0, odds / (1 + odds))
    return rows.withColumns({"_whole": whole, "_rank": rank}).withColumn(
        "_range", F.least(F.floor(F.col("_rank") * RANGES), F.lit(RANGES - 1))
    )


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target, copies and taken.

    ``size`` is the document's words, ``copies`` how often the mix holds it and
    ``taken`` their product.  Null and empty texts have size 0 and no copy.
    Rows without a source form one source, the last.  Rows equal in all columns
    are taken or left together.  Columns of ``docs`` with the names of new ones
    are replaced.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.drop(*added)
    names = docs.columns
    unit = (F.xxhash64(F.lit(seed), *[F.col(c) for c in names]).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = docs.withColumns({"size": word_count(F.col(text_col)), "_source": F.col(source_col), "_u": unit})
    narrow = materialise(sized.select("_source", "size", "_u"), "source-sizes")
    targets = materialise(source_targets(narrow), "source-targets")

    same = lambda left, right: left["_source"].eqNullSafe(right["_source"])
    ranked = _with_rank(narrow.join(targets, same(narrow, targets)).drop(targets["_source"]))
    by_source = Window.partitionBy("_source")
    ranges = ranked.groupBy("_source", "_range").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("_whole")).alias("certain"), F.first("target").alias("target")
    )
    ranges = ranges.withColumn("_need", F.col("target") - F.sum("certain").over(by_source))
    upto = F.sum("words").over(by_source.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranges = ranges.where("_range is not null").withColumn("_upto", upto)
    # The range in which the running total passes what is still needed.
    cut = ranges.where("_upto >= _need").groupBy("_source").agg(
        F.min(F.struct("_range", (F.col("_need") - F.col("_upto") + F.col("words")).alias("_room"))).alias("_cut")
    ).select(F.col("_source").alias("_s"), "_cut._range", "_cut._room")
    inside = ranked.join(cut, ranked["_source"].eqNullSafe(cut["_s"]) & (ranked["_range"] == cut["_range"])).select(
        "_source", "_rank", "size", "_room"
    )
    # A document that crosses the target is taken if that ends nearer to it.
    so_far = F.sum("size").over(by_source.orderBy("_rank"))
    last = inside.withColumn("_sum", so_far).where(F.col("_sum") - F.col("size") / 2 <= F.col("_room"))
    last = last.groupBy("_source").agg(F.max("_rank").alias("_last"))
    limits = cut.join(last, cut["_s"].eqNullSafe(last["_source"]), "left").select(
        "_s", (F.col("_range") / RANGES).alias("_from"), "_last"
    )
    plan = materialise(
        targets.join(limits, targets["_source"].eqNullSafe(limits["_s"]), "left").select(
            F.col("_source").alias("_s"), "source_size", "target", "_from", "_last"
        ),
        "source-cuts",
    )

    chosen = _with_rank(sized.join(plan, sized["_source"].eqNullSafe(plan["_s"])))
    # Without a cut, the whole source is needed.
    drawn = F.col("_rank").isNotNull() & (
        F.col("_from").isNull() | (F.col("_rank") < F.col("_from")) | (F.col("_rank") <= F.coalesce("_last", F.lit(-1.0)))
    )
    copies = F.when(F.col("size") > 0, F.col("_whole") + drawn.cast("long")).otherwise(F.lit(0)).cast("long")
    chosen = chosen.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return settled(chosen.select(*names, *added), added)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
