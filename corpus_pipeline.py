"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it kept, written as Parquet and read back,
so a failed run resumes from files and no stage recomputes an earlier one.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import packing, quality_rules, shingle_join, source_mix, surrogates
from airgrid.llm.tables import materialise, read_table, repeat_rows
from airgrid.llm.token_cache import tokenizer_file


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by their place in the stored table, not by doc_id, so
    of rows that repeat an id or have none, only copies go.  Documents without
    words are copies of nothing and all stay.
    """
    # The files don't change, so each read numbers their rows alike.
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = shingle_join.link_documents(numbered, id_col="_row")
    return numbered.join(groups.where("_row = component_id").select("_row"), "_row", "left_semi").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return surrogates.replace_entities(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the source mix takes it."""
    return repeat_rows(source_mix.mix_sources(docs), "copies").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece, with its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
