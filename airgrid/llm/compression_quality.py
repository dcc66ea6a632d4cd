"""Quality scores from how well good and bad example text compress a document.

One zstandard dictionary is built from text labelled good and one from text
labelled bad.  A document is compressed with either, in blocks small enough for
the dictionary to matter throughout.  The difference between the two sizes over
the larger one tells which examples it resembles.  Logistic regression on that
difference and on the compressed share, fitted to labelled text that is in
neither dictionary, turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.labelled import held_out, labelled_sample
from airgrid.llm.tables import read_table

# The model is fitted on at most this many documents of each class, each of them
# whole, with at most this many characters together.
SAMPLE_DOCUMENTS = 2000
SAMPLE_CHARS = 16_000_000
DICTIONARY_BYTES = 65536
LEVEL = 3
BLOCK_BYTES = 2048
MIN_SCORE = 0.5


@dataclass
class Model:
    good: bytes
    bad: bytes
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _blocks(data: bytes) -> list[bytes]:
    return [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def features(texts: list[str | None], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Inputs of the calibration, one row per text; the second column is the size difference."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        blocks = _blocks(data)
        as_good, as_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
        share = min(as_good, as_bad) / len(data) if data else 1.0
        difference = (as_bad - as_good) / max(as_good, as_bad, 1)
        rows.append((1.0, difference, share, share * share, difference * share, 1.0 / (1.0 + len(blocks))))
    return np.array(rows).reshape(-1, 6)


def _fit(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps, both classes weighing the same."""
    weights = np.zeros(inputs.shape[1])
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (balance * (p - labels)) + penalty * weights
        curve = (inputs * (balance * p * (1 - p))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(bad: list[str], good: list[str]) -> Model | None:
    """A model from example texts, or None if a class has too little text for a dictionary."""
    dictionaries = []
    for texts in (good, bad):
        samples = [b for text in texts[::2] for b in _blocks(text.encode("utf-8", "surrogatepass"))]
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
        if len(samples) < 8 or size < 1024:
            return None
        dictionaries.append(zstandard.train_dictionary(size, samples).as_bytes())
    compressors = [_compressor(d) for d in dictionaries]
    rest = [*bad[1::2], *good[1::2]]
    labels = np.repeat([0, 1], [len(bad[1::2]), len(good[1::2])])
    return Model(*dictionaries, _fit(features(rest, *compressors), labels))


def _score(model):
    def run(batches):
        held = model.value
        compressors = held and (_compressor(held.good), _compressor(held.bad))
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if held:
                inputs = features(batch.column("_text").to_pylist(), *compressors)
                scores = 1 / (1 + np.exp(-np.clip(inputs @ held.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(scores)], names=["_id", "score"])

    return run


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score``, the probability that its whole text is good.

    Null texts count as empty and get the score of an empty text.  Without a
    model, because there were too few labels, every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = texts.schema["_id"].dataType.simpleString()
    return texts.mapInArrow(_score(shared), f"_id {kind}, score double").withColumnRenamed("_id", id_col)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(*labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", SAMPLE_DOCUMENTS, SAMPLE_CHARS))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )
