"""Feed snapshots: raw JSON documents saved by the traffic-feed pollers.

File names carry the provider, the kind and the fetch second:
``{provider}_[{kind}_]response_{epoch}.json``.  Payloads are parsed once into
Spark's VARIANT type, which keeps documents of any shape; fields are read with
``try_variant_get`` so a missing field, a JSON null or a value of another type
reads as null instead of failing the job.  A truncated document is flagged as
invalid rather than raising.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# provider, optional kind, epoch second
SNAPSHOT_NAME_PATTERN = r"^([A-Za-z]+)_(?:([A-Za-z]+)_)?response_(\d+)\.json$"

WAZE = "waze_response_"
TOMTOM_LIVE = "tomtom_live_response_"


def epoch_to_utc(seconds, unit: str = "SECOND"):
    """Seconds (or milliseconds with unit='MILLISECOND') since 1970 as a UTC ``timestamp_ntz``."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add(unit, c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def json_value(col: str):
    """The text as a VARIANT if the whole of it is one JSON value, else null.

    The parser stops after the first value and ignores what follows.  So the text
    is parsed as the first of two items in a list.  The second is the text's own
    hash, which nothing within the text can forge: whatever follows the value
    breaks the list or moves the hash from its place.
    """
    digest = F.sha2(F.col(col).cast("binary"), 256)
    parsed = F.try_parse_json(F.concat(F.lit("["), col, F.lit(',"'), digest, F.lit('"]')))
    items = F.try_variant_get(parsed, "$", "array<variant>")
    # Named once in a list of its own, so that the text is parsed once however often its items are used.
    once = F.array(F.struct(items.alias("items"), digest.alias("digest")))

    def whole(parsed):
        last = F.try_variant_get(F.get(parsed["items"], F.lit(1)), "$", "string")
        return F.when((F.size(parsed["items"]) == 2) & (last == parsed["digest"]), F.get(parsed["items"], F.lit(0)))

    return F.get(F.transform(once, whole), F.lit(0))


def is_json(col: str):
    """Whether the whole text is one JSON value."""
    return json_value(col).isNotNull()


def snapshot_documents(snapshots: DataFrame) -> DataFrame:
    """Distinct (file_name, payload) with provider, kind, fetch time and validity.

    A file listed twice counts once; two different documents sharing a name
    (two fetches in one second) both stay.  ``doc`` holds the parsed document, null
    if the payload is not valid JSON.  An object may repeat a key; the last one counts.
    """
    snapshots.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    docs = snapshots.select("file_name", "payload").distinct()
    epoch = F.regexp_extract("file_name", SNAPSHOT_NAME_PATTERN, 3)
    kind = F.regexp_extract("file_name", SNAPSHOT_NAME_PATTERN, 2)
    provider = F.regexp_extract("file_name", SNAPSHOT_NAME_PATTERN, 1)
    return docs.select(
        "file_name",
        F.when(provider != "", provider).alias("provider"),
        F.when(kind != "", kind).alias("kind"),
        F.when(epoch != "", epoch_to_utc(epoch.cast("long"))).alias("fetched_at"),
        "payload",
        json_value("payload").alias("doc"),
    ).withColumn("is_valid", F.col("doc").isNotNull())


def parsed_documents(snapshots: DataFrame, prefix: str) -> DataFrame:
    """Valid distinct documents whose name starts with ``prefix``, with a ``doc`` VARIANT.

    ``payload_rank`` orders documents sharing a file name by payload text, so
    later steps can pick "the smallest file_name, then payload" without
    carrying the payload itself through a shuffle.
    """
    docs = snapshot_documents(snapshots.where(F.col("file_name").startswith(prefix)))
    same_name = Window.partitionBy("file_name").orderBy("payload")
    # Filtered after the ranking, so that each document is parsed only once.
    ranked = docs.withColumn("payload_rank", F.dense_rank().over(same_name))
    return ranked.where("is_valid").drop("payload", "is_valid")


def vget(col, path: str, type_: str):
    c = F.col(col) if isinstance(col, str) else col
    return F.try_variant_get(c, path, type_)


def list_length(doc, path: str):
    """Length of a JSON list; null when the list is null, missing or not a list."""
    arr = vget(doc, path, "array<variant>")
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def read_snapshot_files(spark, folder: str) -> DataFrame:
    """Landed snapshot files under ``folder`` (any depth) as (file_name, payload).

    Each file is one whole JSON document; the name alone is kept, so the
    result feeds :func:`snapshot_documents` exactly like the snapshot table.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    name = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), r"([^/]+)$", 1)
    return files.select(name.alias("file_name"), F.col("value").alias("payload"))
