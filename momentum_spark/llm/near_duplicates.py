"""Near-duplicate documents by weighted minwise signatures of hashed darts.

Each document is a weighted set of word shingles.  Darts fall on the plane of
(weight, rank) above every possible shingle at places that a hash fixes, so
all documents see the same darts.  A document is hit by those below its
shingles' weights.  Every dart belongs to one signature coordinate, and each
coordinate keeps the hit of earliest rank.  Two signatures then agree in a
coordinate with a probability equal to the weighted Jaccard similarity.  The
number of darts depends on the signature's length, not on the text's.

Documents are compared as plain sets, so every shingle's weight is 1, however
often it occurs.

Bands of coordinates bring similar documents into common buckets.  Inside a
bucket, members are compared with one pivot, not with each other.  Only where
that leaves a bucket in several classes are members of different classes
compared, and of these only pairs that a bound on their common shingles allows.
Every link is confirmed on the exact shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.components import components
from momentum_spark.llm.hashing import chunks, lists, mix, shingles, tokens
from momentum_spark.llm.storage import broadcast_if_small, keeps_columns, read_table, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares a bucket with a probability of 1 - (1 - 0.8 ** 8) ** 50 = 0.9999.
BANDS = 50
ROWS = 8
# A sketch keeps four bits of each coordinate.  At a similarity of 0.8 two sketches differ in 75 of the 400
# coordinates on average, and in more than 110 with a probability of some millionths.
SKETCH_BITS = 4
SKETCH_WORDS = -(-BANDS * ROWS // 64)
SKETCH_APART = 110
PARITY_WORDS = 16  # of 64 places each, a power of two


def dart_signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n: int, length: int) -> np.ndarray:
    """Signatures, ``n`` by ``length``, of weighted sets given as parallel arrays.

    ``elements`` are distinct 64-bit hashes within a row and ``weights`` are
    positive.  A row without elements keeps the largest value everywhere.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * length, empty, np.uint64)
    total = np.bincount(rows, weights, minlength=n)
    todo = total > 0
    # So many darts on average that few rows miss a coordinate; those look further.
    reach = (np.log(length) + 3) * length / np.maximum(total, 1e-300)
    while todo.any():
        out.reshape(n, length)[todo] = empty
        pick = todo[rows]
        _throw(elements[pick], weights[pick], rows[pick], reach, length, out)
        todo &= (out.reshape(n, length) == empty).any(axis=1)
        reach *= 2
    return out.reshape(n, length)


def _throw(elements, weights, rows, reach, length, out) -> None:
    """Put every dart of rank up to ``reach`` that hits into ``out``, the earliest first."""
    top = 1.0
    low = 0.0
    while len(elements):  # strips of weight [0, 1), [1, 2), [2, 4), ... with darts of their own
        width = top - low
        strip = mix(elements ^ np.uint64(int(top)))
        x, w, r = strip, weights, rows
        rank = np.zeros(len(x))
        while len(x):
            x = mix(x + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
            near = rank <= reach[r]
            x, w, r, rank = x[near], w[near], r[near], rank[near]
            place = mix(x ^ np.uint64(0xD6E8FEB86659FD93))
            hit = low + (place >> np.uint64(40)).astype(np.float64) / 2.0**24 * width < w
            at = r[hit] * length + ((place[hit] & np.uint64(0xFFFFFFFF)) * np.uint64(length) >> np.uint64(32)).astype(np.int64)
            # The rank's single-precision bits sort as the rank does; the rest names the dart.
            key = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | x[hit] >> np.uint64(32)
            np.minimum.at(out, at, key)
        more = weights > top
        elements, weights, rows = elements[more], weights[more], rows[more]
        low, top = top, top * 2


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-case word shingles with their rows and numbers of occurrences."""
    found, rows = shingles(*tokens(pc.utf8_lower(texts)), SHINGLE_WORDS)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    first = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))) if len(found) else np.empty(0, np.int64)
    return found[first], rows[first], np.diff(np.append(first, len(found)))


LONGS = T.ArrayType(T.LongType())


def _sketches(signature: np.ndarray) -> np.ndarray:
    """The lowest bits of all coordinates, one bit after the other, packed into 64-bit words."""
    bits = np.zeros((len(signature), SKETCH_BITS, SKETCH_WORDS * 64), bool)
    for k in range(SKETCH_BITS):
        bits[:, k, : signature.shape[1]] = signature >> np.uint64(k) & np.uint64(1)
    return np.packbits(bits, axis=2).view(np.int64).reshape(len(signature), -1)


def parities(elements: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` sets, the hashed places that hold an odd number of its elements, packed into 64-bit words.

    What two sets share cancels out, so they differ in at least as many elements as their parities do in places.
    """
    place = mix(elements) % np.uint64(PARITY_WORDS * 64)
    out = np.zeros(n * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(out, rows * PARITY_WORDS + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return out.view(np.int64).reshape(n, PARITY_WORDS)


MARKS = [T.StructField(name, LONGS) for name in ("buckets", "sketch", "parity")]


@F.arrow_udf(T.StructType([*MARKS, T.StructField("size", T.IntegerType())]))
def _signatures(texts: pa.Array) -> pa.Array:
    """Bucket keys, sketch, parity and number of shingles; no buckets for a text without words."""
    kinds = [*[pa.list_(pa.int64())] * len(MARKS), pa.int32()]
    out: list[list[pa.Array]] = [[pa.array([], kind)] for kind in kinds]
    for _, part in chunks(texts):
        found, rows, _ = _shingle_sets(part)
        n = len(part)
        signature = dart_signatures(found, np.ones(len(found)), rows, n, BANDS * ROWS)
        bands = signature.reshape(n, BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
        for k in range(ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
        size = np.bincount(rows, minlength=n)
        filled = np.flatnonzero(size)
        sketch = _sketches(signature)
        out[0].append(lists(key[filled].view(np.int64).ravel(), np.repeat(filled, BANDS), n))
        out[1].append(lists(sketch.ravel(), np.repeat(np.arange(n), sketch.shape[1]), n))
        out[2].append(lists(parities(found, rows, n).ravel(), np.repeat(np.arange(n), PARITY_WORDS), n))
        out[3].append(pa.array(size.astype(np.int32)))
    return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in out], ["buckets", "sketch", "parity", "size"])


@F.arrow_udf(LONGS)
def _sets(texts: pa.Array) -> pa.Array:
    out = []
    for _, part in chunks(texts):
        found, rows, _ = _shingle_sets(part)
        out.append(lists(found.view(np.int64), rows, len(part)))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of each document: documents linked by similarities of 0.8 or more.

    Returns one row (doc_id, class_id) per row of ``docs``; class_id is the
    smallest doc_id of the class, so a document alone in its class has its own.
    Similarity is the Jaccard similarity of the sets of five-word shingles in
    lower case.  Equal texts always share a class; a null text counts as empty.
    A text of fewer than five words is one shingle.  Rows with a null doc_id
    have a null class.  Repeated rows share a class.  Other columns of ``docs``
    are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter("doc_id is not null")
    digests = saved(rows.select("doc_id", F.md5("text").alias("digest")), "text-digests")
    # Copies of one text have one representative from here on.
    firsts = saved(digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")
    texts = rows.withColumn("digest", F.md5("text")).join(broadcast_if_small(firsts), ["doc_id", "digest"], "left_semi")
    signatures = saved(texts.select("doc_id", _signatures("text").alias("s")).select("doc_id", "s.*"), "signatures")
    members = saved(_crowded(signatures.select("doc_id", "size", F.explode("buckets").alias("bucket"))), "shared-buckets")
    wanted = broadcast_if_small(saved(members.select("doc_id").distinct(), "candidates"))
    sets = saved(texts.join(wanted, "doc_id", "left_semi").select("doc_id", _sets("text").alias("shingles")), "shingle-sets")

    starred = members.filter("doc_id != pivot and least(size, pivot_size) >= 0.8 * greatest(size, pivot_size)")
    stars = saved(starred.groupBy("doc_id", "pivot").agg(F.count("*").alias("shared")), "pivot-pairs")
    # First each document's most promising pivot, then only pairs that could still join two classes.
    best = stars.groupBy("doc_id").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("pivot"))
    classes = components(_confirmed(best, sets))
    classes = _merged(classes, _confirmed(_apart(stars.join(best, ["doc_id", "pivot"], "left_anti"), classes), sets))
    classes = _merged(classes, _confirmed(_across(members, classes, stars, signatures), sets))

    of_text = firsts.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "digest", F.coalesce("label", "doc_id").alias("class_id")
    )
    found = digests.join(of_text, "digest").select("doc_id", "class_id")
    return found.unionByName(docs.filter("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id")))


def _crowded(buckets: DataFrame) -> DataFrame:
    """Rows of buckets with several texts, with a pivot that differs from bucket to bucket."""
    chance = F.struct(F.xxhash64("doc_id", "bucket").alias("chance"), "doc_id", "size")
    pivots = buckets.groupBy("bucket").agg(F.min(chance).alias("p"), F.count("*").alias("n")).filter("n > 1")
    pivots = pivots.select("bucket", F.col("p.doc_id").alias("pivot"), F.col("p.size").alias("pivot_size"))
    return buckets.join(pivots, "bucket")


def _labelled(pairs: DataFrame, classes: DataFrame, column: str, name: str) -> DataFrame:
    """Add the class of ``column``; a text without links is its own class."""
    found = classes.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return pairs.join(found, column, "left").withColumn(name, F.coalesce("_label", column)).drop("_label")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after more links; only the classes that these join are gone through again."""
    ends = saved(_labelled(_labelled(links, classes, "a", "low"), classes, "b", "high"), "class-links")
    joined = components(ends.filter("low != high").select(F.col("low").alias("a"), F.col("high").alias("b")))
    nodes = classes.select("node", "label").union(ends.select("a", "low")).union(ends.select("b", "high")).distinct()
    joined = joined.select(F.col("node").alias("label"), F.col("label").alias("_joined"))
    return saved(nodes.join(joined, "label", "left").select("node", F.coalesce("_joined", "label").alias("label")), "labels")


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose texts are in different classes."""
    both = _labelled(_labelled(pairs, classes, "doc_id", "a"), classes, "pivot", "b")
    return both.filter("a != b").select("doc_id", "pivot")


def _across(members: DataFrame, classes: DataFrame, known: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs of different classes in one bucket that no pivot has compared and whose sketches and parities allow a link."""
    rows = saved(_labelled(members.select("bucket", "doc_id", "size"), classes, "doc_id", "class"), "open-buckets")
    mixed = rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    rows = rows.join(mixed.select("bucket"), "bucket", "left_semi").join(signatures.select("doc_id", "sketch", "parity"), "doc_id")
    rows = saved(rows, "mixed-buckets")
    other = rows.select("bucket", *(F.col(c).alias(f"pivot_{c}") for c in ("doc_id", "size", "class", "sketch", "parity")))
    apart = F.lit(0)
    for word in range(SKETCH_WORDS):
        differ = F.lit(0).cast("long")
        for k in range(SKETCH_BITS):
            place = F.lit(k * SKETCH_WORDS + word)
            differ = differ.bitwiseOR(F.get("sketch", place).bitwiseXOR(F.get("pivot_sketch", place)))
        apart = apart + F.bit_count(differ)
    places = F.lit(0)
    for word in range(PARITY_WORDS):
        places = places + F.bit_count(F.get("parity", F.lit(word)).bitwiseXOR(F.get("pivot_parity", F.lit(word))))
    sizes = F.col("size") + F.col("pivot_size")
    near = (
        (rows["bucket"] == other["bucket"])
        & (F.col("class") < F.col("pivot_class"))
        & (F.least("size", "pivot_size") >= SIMILARITY * F.greatest("size", "pivot_size"))
        & (apart <= SKETCH_APART)
        & _alike((sizes - places) / 2, sizes)  # no pair has more in common than that
    )
    pairs = rows.join(other, near).select("doc_id", F.col("pivot_doc_id").alias("pivot")).distinct()
    both = known.select("doc_id", "pivot").union(known.select("pivot", "doc_id"))
    return pairs.join(both, ["doc_id", "pivot"], "left_anti")


def _alike(common: Column, sizes: Column) -> Column:
    """Whether sets with so many common elements, and ``sizes`` elements in all, reach the similarity."""
    return common >= SIMILARITY * (sizes - common)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets reach the similarity."""
    left = sets.select("doc_id", F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("y"))
    both = pairs.join(left, "doc_id").join(right, "pivot")
    both = both.withColumn("common", F.size(F.array_intersect("x", "y")))
    return saved(both.filter(_alike(F.col("common"), F.size("x") + F.size("y"))).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")), "links")


@keeps_columns
def keep_first_of_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: that of smallest doc_id.

    Rows with a null doc_id stay; of rows that repeat a doc_id, all or none stay.
    """
    classes = near_duplicate_classes(docs)
    copies = saved(classes.filter("doc_id != class_id").select(F.col("doc_id").alias("_copy")).distinct(), "copies")
    return docs.join(broadcast_if_small(copies), F.col("doc_id") == F.col("_copy"), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
