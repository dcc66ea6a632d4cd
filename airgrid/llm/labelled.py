"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int
) -> tuple[list[str], list[str]]:
    """Whole texts labelled 0 and whole texts labelled 1, at most ``per_class`` of each.

    They are picked by a hash of the id among documents that aren't held out
    and whose labels agree, until their class has ``max_chars`` characters.
    Texts longer than a hundredth of that are passed over.  So the driver gets a
    bounded amount of text however large the collection is.  Of several rows
    with one id, the smallest text counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.min(label).alias("_y"), F.max(label).alias("_z")
    ).where("_y = _z")
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("_y") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    # At most two times per_class ids: a size known beforehand.
    ids = F.broadcast(picked[0].union(picked[1]).select(F.col("doc_id").alias("_known"), "_y"))
    text = F.coalesce("text", F.lit(""))
    texts = docs.where(F.length(text) <= max_chars // 100).join(ids, docs["doc_id"] == F.col("_known"))
    texts = texts.groupBy("_known", "_y").agg(F.min(text).alias("text")).withColumn("_o", F.xxhash64("_known"))
    so_far = F.sum(F.length("text")).over(Window.partitionBy("_y").orderBy("_o", "_known"))
    rows = texts.withColumn("_chars", so_far).where(F.col("_chars") <= max_chars).collect()
    rows.sort(key=lambda r: (r["_o"], r["_known"]))
    return [r["text"] for r in rows if r["_y"] == 0], [r["text"] for r in rows if r["_y"] == 1]
