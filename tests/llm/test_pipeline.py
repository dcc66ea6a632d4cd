"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline
from airgrid.llm.tables import materialise

SCHEMA = "doc_id long, text string, source string, component_id string"


def test_one_row_of_each_group_of_copies_stays(spark):
    same, other = "one two three four five six seven", "a wholly different text of eight words"
    rows = [(1, same, "a", "x"), (1, same, "a", "x"), (None, same, "b", "x"), (2, same, "a", None)]
    # Rows that share an id, or have none, but are no copies.
    rows += [(1, other, "a", "x"), (None, "short text", "a", "x"), (3, None, "a", "x"), (3, "", None, "x")]
    docs = materialise(spark.createDataFrame(rows, SCHEMA).repartition(3), "made-up-documents")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text for r in kept.collect()), key=str) == sorted([same, other, "short text", None, ""], key=str)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.where("false"), "").count() == 0
