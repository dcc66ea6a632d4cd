"""Token files with frequency-ranked ids in byte-aligned variable-length codes.

An id is stored as its rank by frequency over the whole collection, in as few
bytes as the rank needs, so frequent ids take one byte.  The lengths are kept
apart in control bytes, two bits for each of four ids.  A decoder looks each
control byte up in a table that says which bytes of four 32-bit integers are
present, and fills them all at once.

A file row holds one document's control and data bytes.  Files are in ascending
order of document id, and so are the rows in them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table
from airgrid.llm.token_cache import encoder, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SLICE_ROWS = 256

# For each control byte, which bytes of its four integers are present.
_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
PRESENT = np.arange(4) <= _CODES[:, :, None]


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.pad(codes, (0, -len(codes) % 4)).reshape(-1, 4).astype(np.uint8)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[PRESENT[control].reshape(-1, 4)[: len(ranks)]].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack_ranks`` stored."""
    present = PRESENT[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[present] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _tokenise(path: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode = encoder(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                docs = batch.slice(at, SLICE_ROWS)
                # Two bytes an id where they suffice: these rows are shuffled.
                ids = [np.frombuffer(x + end, "<u4") for x in encode(docs.column("_text").to_pylist())]
                small = [x.astype("<u2") if x.max() < 1 << 16 else x for x in ids]
                yield pa.record_batch(
                    [docs.column("_id"), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in small], pa.binary())],
                    names=["_id", "n_tokens", "ids"],
                )

    return run


def _read_ids(n: int, raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def _count(size: int):
    def run(batches):
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                docs = batch.slice(at, SLICE_ROWS)
                ids = map(_read_ids, docs.column("n_tokens").to_pylist(), docs.column("ids").to_pylist())
                counts += np.bincount(np.concatenate(list(ids)), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["id", "n"])

    return run


def _encode(ranks):
    def run(batches):
        part, before, table = TaskContext.get().partitionId(), 0, ranks.value
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            coded = [pack_ranks(table[_read_ids(n, raw)]) for n, raw in zip(sizes, batch.column("ids").to_pylist())]
            places = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.record_batch(
                [batch.column("_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(places), pa.array(sizes),
                 pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                names=["_id", "part", "place", "n_tokens", "control", "data"],
            )

    return run


def _decode(ids):
    def run(batches):
        table = ids.value
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")]
            texts = [table[unpack_ranks(*row)].tobytes() for row in zip(*columns)]
            yield pa.record_batch(
                [batch.column("_id"), batch.column("start"), batch.column("n_tokens"), pa.array(texts, pa.binary())],
                names=["_id", "start", "n_tokens", "ids"],
            )

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> tuple[DataFrame, np.ndarray]:
    """The written files as a table, and the ids in rank order that decode them.

    A null or empty text is ``end_id`` alone.  Null document ids come first;
    rows that repeat an id follow each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    tokens = materialise(texts.mapInArrow(_tokenise(tokenizer_path, end_id), f"_id {kind}, n_tokens long, ids binary"), "tokens")

    size = max(encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1)
    counts = np.zeros(size, dtype=np.int64)
    for row in tokens.mapInArrow(_count(size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    by_rank = np.argsort(-counts, kind="stable").astype("<u4")
    ranks = np.empty(size, dtype=np.uint32)
    ranks[by_rank] = np.arange(size, dtype=np.uint32)

    ordered = tokens.repartitionByRange("_id").sortWithinPartitions("_id", "n_tokens", "ids")
    schema = f"_id {kind}, part int, place long, n_tokens long, control binary, data binary"
    return materialise(ordered.mapInArrow(_encode(spark.sparkContext.broadcast(ranks)), schema), "token-files"), by_rank


def read_token_files(files: DataFrame, by_rank: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, start, n_tokens and ids, decoded from the files."""
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    placed = files.join(F.broadcast(bases), "part").withColumn("start", F.col("place") + F.col("_base"))
    kind = files.schema["_id"].dataType.simpleString()
    table = files.sparkSession.sparkContext.broadcast(by_rank)
    decoded = placed.mapInArrow(_decode(table), f"_id {kind}, start long, n_tokens long, ids binary")
    return decoded.withColumnRenamed("_id", id_col)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum as read back from the token files."""
    files, by_rank = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
    return read_token_files(files, by_rank).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
