"""Quality rules for every document, in DataFrame functions only.

Fixed rules reject texts that are too short or repeat themselves.  For the
rest, a document is judged by how much more likely its n-grams are under a
trusted part of the collection than under the whole of it.  Both are
multinomials over hashed character n-grams, counted over all documents.  Every
n-gram of the whole text counts, with one space between words, so a text of
unseen words is judged as well, and symbols anywhere in or between words,
shouting and table debris show.

The score is the mean log-likelihood ratio per n-gram, so long and short texts
compare; a document stays if it reaches a fixed threshold.  Where no trusted
document is written in the same script, only the fixed rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.tables import materialise, read_table, settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Hash buckets of the two multinomials, and the counts added to each bucket.
BUCKETS = 1 << 15
SMOOTHING = 1.0
# Characters of an n-gram, and n-grams per piece of text: finding a character
# takes as long as the string before it, so long texts are read in pieces.
NGRAM = 3
PIECE = 32
# Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_RATIO = -1.0
# The trusted part is counted on at most this many labelled documents, picked by
# a hash of their ids; the collection is counted whole.
TRUSTED_DOCUMENTS = 20_000
# Scripts told apart, as regular expressions for one letter; Latin is the rest.
SCRIPTS = {
    "Greek": r"\p{IsGreek}", "Cyrillic": r"\p{IsCyrillic}", "Armenian": r"\p{IsArmenian}", "Hebrew": r"\p{IsHebrew}",
    "Arabic": r"\p{IsArabic}", "Devanagari": r"\p{IsDevanagari}", "Bengali": r"\p{IsBengali}", "Tamil": r"\p{IsTamil}",
    "Thai": r"\p{IsThai}", "Georgian": r"\p{IsGeorgian}", "Hangul": r"\p{IsHangul}",
    "Chinese or Japanese": r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]",
}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _next(items: Column, by: int) -> Column:
    """The array without its first ``by`` items."""
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def _zip(**arrays: Column) -> Column:
    return F.arrays_zip(*[items.alias(name) for name, items in arrays.items()])


def _pieces(words: Column) -> Column:
    """The words with single spaces around them, in pieces that share no n-gram and miss none."""
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    pattern = f"(?s)(?=(.{{{NGRAM},{PIECE + NGRAM - 1}}})).{{1,{PIECE}}}"
    return F.when(F.size(words) > 0, F.regexp_extract_all(spaced, F.lit(pattern), F.lit(1)))


def _starts(piece: Column) -> Column:
    """Positions in a piece where an n-gram starts."""
    return F.sequence(F.lit(1), F.length(piece) - (NGRAM - 1))


def _bucket(piece: Column, start: Column) -> Column:
    """Hash bucket of the n-gram at a position."""
    return F.pmod(F.hash(F.substring(piece, start, F.lit(NGRAM))), F.lit(BUCKETS))


def _with_repeated_words(frame: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``, the words inside three-word windows that occur more than once.

    Each array is a column of its own: an array expression used twice inside
    another one would be computed twice.

    Sorting a text's windows by hash puts equal ones side by side.  Their
    positions, in order, then cover three words each, less what the next one
    covers.  Texts without an equal pair skip the sort.
    """
    words = F.col("_words")
    hashes = F.transform(
        words, lambda w, i: F.xxhash64(w, F.lit(" "), F.get(words, i + 1), F.lit(" "), F.get(words, i + 2))
    )
    frame = frame.withColumn("_windows", F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    frame = frame.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.col("_placed"))
    same = F.filter(
        _zip(x=F.col("_placed"), y=before, z=_next(F.col("_placed"), 1)),
        lambda s: (s["x"]["h"] == s["y"]["h"]) | (s["x"]["h"] == s["z"]["h"]),
    )
    frame = frame.withColumn("_at", F.sort_array(F.transform(same, lambda s: s["x"]["i"])))
    gaps = F.transform(_zip(a=F.col("_at"), b=_next(F.col("_at"), 1)), lambda g: F.least(F.lit(3), g["b"] - g["a"]))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_windows", "_placed", "_at")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the fixed rules' counts, all of them over the whole text.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    base_failed.  A null text counts as empty.
    """
    frame = docs.withColumn("_body", F.coalesce(F.col(text_col), F.lit("")))
    lines = F.filter(F.split("_body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    frame = frame.withColumn("_words", _words(F.col("_body"))).withColumn("_lines", lines)
    frame = _with_repeated_words(frame).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length("_body") - F.length(F.regexp_replace("_body", f"[{SYMBOLS}]+", ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return frame.withColumn("base_failed", failed).drop("_body", "_lines")


def _script(text: Column, characters: Column) -> Column:
    """The script of most letters of a text, told by the first that isn't Latin."""
    others = F.regexp_replace(text, r"[\P{L}\p{IsLatin}]+", "")
    named = F.coalesce(*[F.when(others.rlike(f"^{letter}"), F.lit(name)) for name, letter in SCRIPTS.items()], F.lit("other"))
    # Letters of other scripts take two bytes or more; most texts need no closer look.
    wide = (F.octet_length(text) - F.length(text)) * 2 > characters
    return F.when(wide & (F.length(others) * 2 > characters), named).otherwise(F.lit("Latin"))


def ngram_ratios(docs: DataFrame, trusted: Column, text_col: str = "text") -> DataFrame:
    """One row with the log-likelihood ratio of every bucket, in bucket order."""
    # The outer forms keep Spark from cutting each text again to test for pieces.
    words = docs.select(trusted.cast("int").alias("t"), F.explode_outer(F.array(_words(F.col(text_col)))).alias("words"))
    pieces = words.select("t", F.explode_outer(_pieces(F.col("words"))).alias("piece"))
    grams = pieces.select("t", "piece", F.explode_outer(_starts(F.col("piece"))).alias("start")).where("start is not null")
    counts = grams.groupBy(_bucket(F.col("piece"), F.col("start")).alias("bucket")).agg(F.count("*").alias("raw"), F.sum("t").alias("target"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").select(
        "bucket", *[(F.coalesce(c, F.lit(0)) + SMOOTHING).alias(c) for c in ("raw", "target")]
    )
    # A collection with no trusted document tells nothing: all ratios are 0.
    table = filled.agg(
        F.sum("raw").alias("raws"), F.sum("target").alias("targets"),
        F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("cells"),
    )
    ratio = lambda c: F.when(
        F.col("targets") > BUCKETS * SMOOTHING,
        F.log(c["target"] / F.col("targets")) - F.log(c["raw"] / F.col("raws")),
    ).otherwise(F.lit(0.0))
    return table.select(F.transform("cells", ratio).alias("ratios"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of ``measure``, ``mean_ratio`` and ``kept``.

    The trusted part is the documents that ``labels`` marks as of good quality
    and not toxic, in every row it has for them, or ``TRUSTED_DOCUMENTS`` of them.
    Without any in a document's script, ``mean_ratio`` is 0 and only the fixed
    rules decide.  Columns of ``docs`` with the names of new ones are replaced.
    """
    docs = docs.drop(*COUNTS, "base_failed", "mean_ratio", "kept")
    good = labels.groupBy(F.col("doc_id").alias("_good")).agg(F.min("quality").alias("_q"), F.max("toxic").alias("_t"))
    good = good.where("_q = 1 and coalesce(_t, 0) = 0 and _good is not null").select("_good")
    # Few enough to send to every task, so that no text is moved.
    good = F.broadcast(good.orderBy(F.xxhash64("_good"), "_good").limit(TRUSTED_DOCUMENTS))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        good, F.col("_id") == F.col("_good"), "left"
    )
    ratios = materialise(ngram_ratios(marked, F.col("_good").isNotNull(), "_text"), "ngram-ratios").scalar()
    characters = F.length(F.regexp_replace("_text", WHITE_SPACE, ""))
    trusted = marked.where("_good is not null and _text is not null").select(_script(F.col("_text"), characters).alias("script"))
    scripts = materialise(trusted.agg(F.collect_set("script").alias("scripts")), "trusted-scripts").scalar()
    scored = measure(docs, text_col).withColumns({"_ratios": ratios, "_scripts": scripts})
    known = F.array_contains("_scripts", _script(F.col(text_col), F.col("word_chars")))
    total = F.aggregate(_pieces(F.col("_words")), F.lit(0.0), lambda s, piece: F.aggregate(
        _starts(piece), s, lambda t, start: t + F.get(F.col("_ratios"), _bucket(piece, start))
    ))
    # Every character starts one n-gram, and so does every space between words.
    mean = F.when((F.col("n_words") > 0) & known, total / (F.col("word_chars") + F.col("n_words") - 1)).otherwise(F.lit(0.0))
    judged = scored.withColumn("mean_ratio", mean).withColumn(
        "kept", ~F.col("base_failed") & (F.col("mean_ratio") >= MIN_RATIO)
    )
    return settled(judged.drop("_words", "_ratios", "_scripts"), [*COUNTS, "base_failed", "mean_ratio", "kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "mean_ratio"
    )
