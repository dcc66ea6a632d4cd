"""Phrases whose words occur together far more often than apart.

Every phrase of up to three words is known by two fingerprints, read off running
polynomial sums over the bytes of a block of texts.  A phrase's words can't be
rarer than the phrase, so it is only counted if both phrases that are one word
shorter are frequent:

1. For one, two and three words in turn, tasks count the fingerprints of their
   texts.  The shuffle adds up the counts and keeps, for each fingerprint, the two
   occurrences that lie furthest apart by their second fingerprint.
2. If those differ, different phrases have collided.  They are counted again by
   their text.
3. The text of the other frequent phrases is read from the documents they point to.

A bit map of fixed size tells which shorter phrases are frequent.  Where it fills
up, more phrases are counted and dropped later; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table
from airgrid.llm.word_blocks import Block, byte_table, word_blocks

MAX_WORDS = 3
MIN_TIMES = 10
TOP = 2000
# Language of texts that name none.
NO_LANGUAGE = "und"
# A candidate is dropped if a longer one holds it in this share of its occurrences.
HELD_PERCENT = 50
SCALE = 1_000_000
_TABLE = byte_table(breaks=b".,;:!?\n\v\f\r", spaces=b"\t")
MAP_BITS = 27
# Phrases counted together before they leave a task.
COUNT_ROWS = 1 << 20
# Parts in which a language's phrases are ranked before the final ranking.
RANK_PARTS = 64
# Bits that name a document in an occurrence; the others hold the second fingerprint.
DOC_BITS = 48
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Two fingerprints of any run of bytes in a block."""

    _powers: list[tuple[np.ndarray, np.ndarray]] = [(np.ones(1, dtype=np.uint64),) * 2] * 2

    def __init__(self, data: bytes):
        raw = np.frombuffer(data, dtype=np.uint8)
        self.sums = []
        for salt, (up, _) in enumerate(self._tables(len(raw) + 1), start=1):
            value = _mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(salt << 32))
            running = np.zeros(len(raw) + 1, dtype=np.uint64)
            np.cumsum(value[raw] * up[: len(raw)], out=running[1:])
            self.sums.append(running)
        self.size = len(raw) + 1

    @classmethod
    def _tables(cls, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Powers of each base and of its inverse, at least ``size`` of them."""
        if len(cls._powers[0][0]) < size:
            cls._powers = []
            for base in _BASES:
                both = np.full((2, size + size // 8), base, dtype=np.uint64)
                both[1] = pow(base, -1, 1 << 64)
                both[:, 0] = 1
                cls._powers.append(tuple(np.multiply.accumulate(both, axis=1)))
        return cls._powers

    def of(self, starts: np.ndarray, ends: np.ndarray, which: int) -> np.ndarray:
        running, down = self.sums[which], self._tables(self.size)[which][1]
        return _mix((running[ends] - running[starts]) * down[starts])


def _keys(block: Block, prints: Fingerprints, at: np.ndarray, width: int, languages: np.ndarray, bits: int) -> np.ndarray:
    """The key of each phrase of ``width`` words: its first fingerprint within its language."""
    hashes = prints.of(block.starts[at], block.ends[at + width - 1], 0)
    return _mix(hashes ^ languages[block.rows[at]]) >> np.uint64(64 - bits)


def _occurrences(block: Block, prints: Fingerprints, at: np.ndarray, width: int, docs: np.ndarray | int) -> np.ndarray:
    """The document of each phrase, below the first bits of its second fingerprint."""
    second = prints.of(block.starts[at], block.ends[at + width - 1], 1).view(np.int64)
    return second >> DOC_BITS << DOC_BITS | docs


def _in_map(bit_map: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    place = keys >> np.uint64(max(0, bits - MAP_BITS))
    return (bit_map[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_map(keys: DataFrame, bits: int) -> np.ndarray:
    """A map of fixed size with the bits of all keys set."""
    place = F.shiftrightunsigned("key", max(0, bits - MAP_BITS))
    words = keys.select(place.alias("place")).groupBy(F.shiftrightunsigned("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    ).toArrow()
    bit_map = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    bit_map[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bit_map


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Block, Fingerprints, np.ndarray]]:
    """The batch's texts in blocks, with their fingerprints and the languages of its rows."""
    languages = batch.column("_language").to_numpy().view(np.uint64)
    for block in word_blocks(batch.column("_text").cast(pa.binary()).to_pylist(), _TABLE, MAX_WORDS - 1):
        if len(block.starts):
            yield block, Fingerprints(block.data), languages


def _count_words(batches):
    """All words of each text's language."""
    for batch in batches:
        words = np.zeros(batch.num_rows, dtype=np.int64)
        for block in word_blocks(batch.column("_text").cast(pa.binary()).to_pylist(), _TABLE, 0):
            words += np.bincount(block.rows, minlength=len(words))
        yield pa.record_batch([batch.column("lang"), pa.array(words)], names=["lang", "n"])


def _count(width: int, bits: int, shorter):
    """Counts of the phrases of ``width`` words whose shorter phrases are in the map."""

    def run(batches):
        held, size = [], 0

        def flush():
            keys, places = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            columns = [keys[firsts].view(np.int64), np.diff(np.append(firsts, len(keys))),
                       np.minimum.reduceat(places, firsts), np.maximum.reduceat(places, firsts)]
            # In the order of the texts, neighbours name the same document and compress well.
            read = np.argsort(order[firsts])
            return pa.record_batch([pa.array(c[read]) for c in columns], names=["key", "times", "low", "high"])

        for batch in batches:
            docs = batch.column("_doc").to_numpy()
            for block, prints, languages in _blocks(batch):
                at = block.phrases(width)
                if width > 1:
                    words = block._replace(own=len(block.starts)).phrases(width - 1)
                    known = np.zeros(len(block.starts) + 1, dtype=bool)
                    known[words] = _in_map(shorter.value, _keys(block, prints, words, width - 1, languages, bits), bits)
                    at = at[known[at] & known[at + 1]]
                if len(at):
                    held.append((_keys(block, prints, at, width, languages, bits), _occurrences(block, prints, at, width, docs[block.rows[at]])))
                    size += len(at)
                if size >= COUNT_ROWS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return run


def _listed_texts(in_list):
    """The texts that may have phrases listed, so that the others aren't moved."""

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_in_map(in_list.value, batch.column("_doc").to_numpy().view(np.uint64), DOC_BITS)))

    return run


def _doc_part(column: Column) -> Column:
    return column.bitwiseAND(F.lit((1 << DOC_BITS) - 1))


def _spelled(batch: pa.RecordBatch, block: Block, at: np.ndarray, width: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    data, starts, ends = block.data, block.starts[at].tolist(), block.ends[at + width - 1].tolist()
    texts = pa.array([data[a:b] for a, b in zip(starts, ends)], pa.binary()).cast(pa.string())
    return pa.record_batch(
        [pa.array(np.full(len(at), width)), pa.array(keys.view(np.int64)), batch.column("lang").take(pa.array(block.rows[at])),
         texts, pa.array(times)],
        names=["width", "key", "lang", "phrase", "times"],
    )


def _spell(bits: int):
    """The text of the phrases listed in ``_phrases``, each at least once."""

    def run(batches):
        short = np.uint64(max(0, bits - 20))
        for batch in batches:
            listed = batch.column("_phrases").flatten()
            widths, *columns = (listed.field(c).to_numpy() for c in ("width", "key", "times", "low"))
            wanted = []
            for width in range(1, MAX_WORDS + 1):
                keys, times, low = (c[widths == width] for c in columns)
                keys, first = np.unique(keys.view(np.uint64), return_index=True)
                maybe = np.zeros(1 << 20, dtype=bool)
                maybe[(keys >> short).astype(np.int64)] = True
                wanted.append((keys, times[first], low[first] >> DOC_BITS, maybe))
            for block, prints, languages in _blocks(batch):
                for width, (known, times, checks, maybe) in enumerate(wanted, start=1):
                    at = block.phrases(width)
                    keys = _keys(block, prints, at, width, languages, bits)
                    some = maybe[(keys >> short).astype(np.int64)]
                    at, keys = at[some], keys[some]
                    if len(at):
                        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                        # A rare phrase may share the key of the one that was counted.
                        found = (known[place] == keys) & (checks[place] == _occurrences(block, prints, at, width, 0) >> DOC_BITS)
                        keys, one = np.unique(keys[found], return_index=True)
                        yield _spelled(batch, block, at[found][one], width, keys, times[place[found][one]])

    return run


def _recount(bits: int, collided):
    """The text of every phrase whose key is in the map, for each time it occurs."""

    def run(batches):
        for batch in batches:
            for block, prints, languages in _blocks(batch):
                for width in range(1, MAX_WORDS + 1):
                    at = block.phrases(width)
                    keys = _keys(block, prints, at, width, languages, bits)
                    some = _in_map(collided.value, keys, bits)
                    yield _spelled(batch, block, at[some], width, keys[some], np.ones(int(some.sum()), dtype=np.int64))

    return run


def frequent_phrases(texts: DataFrame, min_times: int = MIN_TIMES, bits: int = 64) -> DataFrame:
    """Phrases of one to three words found ``min_times`` or more: ``lang``, ``phrase``, ``times``.

    ``texts`` has the columns ``lang``, ``_text`` and ``_doc``, a hash that tells
    the rows apart.  Fingerprints have ``bits`` bits; fewer of them mean more
    collisions and the same result.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", "_text", _doc_part(F.col("_doc")).alias("_doc"), F.xxhash64("lang").alias("_language"))
    by_width, shorter = [], None
    for width in range(1, MAX_WORDS + 1):
        counts = texts.mapInArrow(_count(width, bits, shorter), "key long, times long, low long, high long")
        frequent = counts.groupBy("key").agg(
            F.sum("times").alias("times"), F.min("low").alias("low"), F.max("high").alias("high")
        ).where(F.col("times") >= min_times)
        by_width.append(materialise(frequent.withColumn("width", F.lit(width).cast("long")), f"phrases-{width}"))
        shorter = spark.sparkContext.broadcast(_bit_map(by_width[-1], bits))
    keys = reduce(DataFrame.unionByName, by_width)

    schema = "width long, key long, lang string, phrase string, times long"
    same = F.shiftright("low", DOC_BITS) == F.shiftright("high", DOC_BITS)
    listed = materialise(
        keys.where(same).groupBy(_doc_part(F.col("low")).alias("_doc")).agg(F.collect_list(F.struct("width", "key", "times", "low")).alias("_phrases")),
        "phrases-listed",
    )
    in_list = spark.sparkContext.broadcast(_bit_map(listed.select(F.col("_doc").alias("key")), DOC_BITS))
    spelled = texts.mapInArrow(_listed_texts(in_list), texts.schema).join(listed, "_doc")
    phrases = spelled.mapInArrow(_spell(bits), schema).dropDuplicates(["width", "key"]).select("lang", "phrase", "times")

    collided = keys.where(~same).select("width", "key")
    if not collided.isEmpty():
        in_map = spark.sparkContext.broadcast(_bit_map(collided, bits))
        again = texts.mapInArrow(_recount(bits, in_map), schema).groupBy("width", "key", "lang", "phrase").agg(F.sum("times").alias("times"))
        again = again.where(F.col("times") >= min_times).join(collided, ["width", "key"], "left_semi")
        phrases = phrases.unionByName(again.select("lang", "phrase", "times"))
    return phrases


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words, with the counts and the score of their weakest cut."""
    cuts = phrases.where("phrase like '% %'").withColumn("k", F.explode(F.expr("sequence(1, size(split(phrase, ' ')) - 1)")))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    part = lambda column, count: phrases.select("lang", F.col("phrase").alias(column), F.col("times").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("times", "l", "r"))
    score = F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right)
    weakest = cuts.groupBy("lang", "phrase").agg(F.max("times").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _held_elsewhere(phrases: DataFrame) -> DataFrame:
    """Phrases that longer ones hold, with the highest count of such a longer phrase."""
    words = F.split("phrase", " ")
    longer = phrases.select("lang", "times", words.alias("words")).where(F.size("words") > 2)
    spans = longer.withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
    spans = spans.withColumn("first", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    inner = spans.withColumn("phrase", F.expr("array_join(slice(words, first, length), ' ')"))
    return inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))


def find_collocations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_times: int = MIN_TIMES,
    top: int = TOP,
    bits: int = 64,
) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    A phrase lies within a clause: none reaches over ``.,;:!?`` or a line break.
    Cutting it in two gives the counts ``l`` and ``r`` of its parts; its ``score``
    is a million times ``a * a / (l * r)``, rounded down, at the cut where that is
    lowest.  A phrase of which a longer frequent one holds half the occurrences or
    more is left out.  ``n`` counts all words of the language.  Languages return
    ``top`` phrases each, by score, count and text.

    Texts without a language count as ``und``; null and empty texts hold no words.
    Repeated rows count as often as they occur, whatever their ids.
    """
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(language.alias("lang"), F.col(text_col).alias("_text"), F.xxhash64(id_col, lang_col, text_col).alias("_doc"))
    words = texts.select("lang", "_text").mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = materialise(frequent_phrases(texts, min_times, bits), "phrases")
    scored = _scored(phrases).join(_held_elsewhere(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * HELD_PERCENT)).drop("longer")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    leading = kept.withColumn("rank", F.row_number().over(part.orderBy(*order))).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases over all documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
