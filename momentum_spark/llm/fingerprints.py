"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed.  From every ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost of equal ones, with its position.
Any passage of at least ``GRAM + WINDOW - 1`` characters that two texts share
therefore leaves a common fingerprint in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import mix
from momentum_spark.llm.storage import broadcast_if_small, read_table, saved

GRAM = 16  # both are powers of two, as runs and windows grow by doubling
WINDOW = 64
BLOCK = 1 << 20  # characters hashed at once, so that a text's length does not bound memory
ID_RANGE = 4096  # doc_ids whose texts are put in order together


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes of a text, in order, and their character positions.

    A text too short for a gram or a window uses the longest power of two that fits
    instead.  An empty text has no fingerprint.
    """
    if not text:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kept: list[np.ndarray] = []
    for at in range(0, max(1, len(codes) - GRAM - WINDOW + 2), BLOCK):
        # Blocks overlap so that every window lies within one.
        kept.append(_window_minima(codes[at : at + BLOCK + GRAM + WINDOW - 2], at))
    found = np.concatenate(kept)
    found = found[np.append(True, found[1:] != found[:-1])]  # neighbouring blocks share minima
    return (found >> np.uint64(32)).astype(np.uint32), _positions(found)


def _positions(keys: np.ndarray) -> np.ndarray:
    return 0xFFFFFFFF - (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _window_minima(codes: np.ndarray, first: int) -> np.ndarray:
    """Distinct minima of all windows: the hash above, the position counted down below it."""
    h = codes.astype(np.uint64) + np.uint64(1)
    base, length = 0x9E3779B97F4A7C15, 1
    while length < GRAM and len(h) > length:
        h = h[:-length] * np.uint64(pow(base, length, 1 << 64)) + h[length:]
        length *= 2
    keys = mix(h) >> np.uint64(32) << np.uint64(32)
    keys |= np.uint64(0xFFFFFFFF - first) - np.arange(len(h), dtype=np.uint64)
    width = 1
    while width < WINDOW and len(keys) > width:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return keys[np.append(True, keys[1:] != keys[:-1])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def fingerprint_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each kept hash, in text order."""
    return hashes.astype(">u4").tobytes().hex()


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("position", T.LongType())])))
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column: hashes and positions in text order; null counts as empty."""
    found = [winnow(t) for t in texts.to_pylist()]
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(h) for h, _ in found])]).astype(np.int32))
    hashes = pa.array(np.concatenate([np.empty(0, np.int64), *(h for h, _ in found)]).astype(np.int64))
    places = pa.array(np.concatenate([np.empty(0, np.int64), *(p for _, p in found)]).astype(np.int64))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([hashes, places], ["hash", "position"]))


EDITS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited form and with the text in the next row of its range."""
    before = None  # range, doc_id, text and hashes of the row that waits for its next one
    for batch in batches:
        out = []
        for place, doc_id, text, lead in zip(*(c.to_pylist() for c in batch.columns)):
            row = (place, doc_id, text, winnow(text)[0])
            if before and before[0] == place:
                _, own_id, own, hashes = before
                half = len(own) // 2
                edited = own[: len(own) - half] + text[:half]
                changed = winnow(edited)[0]
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                near = likeness(hashes, changed), likeness(hashes, row[3])
                out.append((own_id, len(own), digest, fingerprint_text(hashes), fingerprint_text(changed), *near))
            before = None if lead else row  # a lead row only ends the range before its own
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ARROW)] if out else [pa.array([], t) for t in _ARROW], EDITS.names)


_ARROW = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text against a half-replaced form and the next text.

    Documents stand in descending order of doc_id, and the first follows the last.
    The edited form replaces a text's last half with the start of the next text.
    Null texts count as empty; rows with a null doc_id have no place and are left
    out; of rows that share a doc_id, the text with the greatest MD5 digest comes first.

    Texts are shuffled once, in ranges of doc_ids.  The first row of each range also
    goes to the range before it, where the last row needs it.
    """
    place = F.floor(F.col("doc_id") / -ID_RANGE)
    rows = docs.filter("doc_id is not null").select(place.alias("range"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    heads = rows.groupBy("range").agg(F.max(F.struct("doc_id", F.md5("text").alias("digest"))).alias("head"))
    # One row per range of ids: far fewer rows than documents.
    order = Window.orderBy("range")
    last = F.last("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("head.doc_id", "head.digest", F.coalesce(F.lag("range").over(order), last).alias("before"))
    heads = broadcast_if_small(saved(heads, "range-heads"))
    leads = rows.withColumn("digest", F.md5("text")).join(heads, ["doc_id", "digest"]).dropDuplicates(["doc_id"])
    placed = rows.withColumn("lead", F.lit(False)).union(leads.select("before", "doc_id", "text", F.lit(True)))
    parts = placed.repartition("range").sortWithinPartitions("range", "lead", F.desc("doc_id"), F.md5("text").desc())
    return parts.mapInArrow(_compare, EDITS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return edit_likeness(read_table(spark, data_dir, "documents"))
