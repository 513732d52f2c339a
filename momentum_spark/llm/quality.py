"""A document quality classifier on random-indexing word vectors.

Every token has a fixed sparse random index vector.  A token's word vector is
the sum of the index vectors around it over the whole corpus, so tokens used
alike get similar vectors without a vocabulary or a factorisation.  Tokens share
hashed slots, which bounds the table whatever the corpus holds.  A document is
the mean of its word vectors.  A network of two layers turns that mean into a
probability, and a temperature fitted on rows that it has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import WORDS_AND_PUNCTUATION, chunks, mix, tokens
from momentum_spark.llm.storage import read_table

SLOTS = 1 << 15  # hashed word vectors
WIDTH = 32  # numbers in a vector
NONZERO = 4  # entries of 1 or -1 in an index vector
WINDOW = 2  # neighbours on either side
REPEAT = 0x5851F42D4C957F2D  # stands for any token that repeats the one before it
TRAINING_ROWS = 20_000  # labelled documents that the network learns from, at most
KEEP_SCORE = 0.7


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality for each pooled vector."""
        return _sigmoid(_logits((pooled - self.mean) / self.scale, self.layers) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _logits(x: np.ndarray, layers) -> np.ndarray:
    w, b, v, c = layers
    return np.tanh(x @ w + b) @ v + c


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes and rows; a token that repeats the one before it counts as one common "repeat" token."""
    found, rows = tokens(texts, WORDS_AND_PUNCTUATION)
    again = np.append(False, (found[1:] == found[:-1]) & (rows[1:] == rows[:-1]))[: len(found)]
    return np.where(again, np.uint64(REPEAT), found), rows


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors by slot, over one partition."""
    sums = np.zeros(SLOTS * WIDTH)
    for batch in batches:
        for _, part in chunks(batch.column(0)):
            found, rows = _words(part)
            slot, bits = _slots(found) * WIDTH, mix(found)
            for k in range(NONZERO):
                entry = (bits >> np.uint64(8 * k) & np.uint64(WIDTH - 1)).astype(np.int64)
                sign = (bits >> np.uint64(40 + k) & np.uint64(1)).astype(np.float64) * 2 - 1
                for away in range(1, WINDOW + 1):
                    near = rows[away:] == rows[:-away]
                    at = np.concatenate([(slot[:-away] + entry[away:])[near], (slot[away:] + entry[:-away])[near]])
                    sums += np.bincount(at, np.concatenate([sign[away:][near], sign[:-away][near]]), len(sums))
    parts = sums.reshape(64, -1)
    yield pa.record_batch([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "sums"])


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(SLOTS * WIDTH // 64)
    for x in rows["sums"]:
        total += np.frombuffer(x)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length from all texts of ``docs``, one row per slot.

    The sums are whole numbers, so their order does not matter.  They are added in
    two steps; what reaches the driver is one table of fixed size.
    """
    shape = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("sums", T.BinaryType())])
    partial = docs.select("text").mapInArrow(_context_sums, shape).withColumn("group", F.spark_partition_id() % 64)
    added = partial.groupBy("part", "group").applyInPandas(_add, shape).groupBy("part").applyInPandas(_add, shape)
    sums = np.zeros((64, SLOTS * WIDTH // 64))
    for row in added.collect():
        sums[row["part"]] = np.frombuffer(row["sums"])
    sums = sums.reshape(SLOTS, WIDTH)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    out = np.zeros((len(texts), WIDTH))
    for first, part in chunks(texts):
        found, rows = _words(part)
        if len(found):
            start = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sums = np.add.reduceat(vectors[_slots(found)], start, axis=0, dtype=np.float64)
            out[first + rows[start]] = sums / np.diff(np.append(start, len(rows)))[:, None]
    return out


def _fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 4000, rate: float = 0.01):
    """Two layers fitted to the labels by Adam on shuffled batches."""
    rng = np.random.default_rng(0)
    size = min(256, len(x))
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    while step < steps:
        order = rng.permutation(len(x))
        for at in range(0, len(x) - size + 1, size):
            a, b = x[order[at : at + size]], y[order[at : at + size]]
            inner = np.tanh(a @ layers[0] + layers[1])
            error = (_sigmoid(inner @ layers[2] + layers[3]) - b) / len(a)
            back = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = [a.T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g**2
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers[0], layers[1], layers[2], float(layers[3])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality of 0 or 1) for texts of ``docs``.

    Word vectors come from all of ``docs``.  The network learns from at most ``rows``
    labelled documents, chosen by a hash of their doc_id; a fifth of them serves
    for the temperature only.  Labels that are null are ignored.  Without any
    labelled document every score is 0.5; with one label only, scores lean to it.
    """
    vectors, docs = word_vectors(docs), docs.select("doc_id", "text")
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("_id"), "quality")
    chosen = chosen.orderBy(F.xxhash64("_id"), "quality").limit(rows)
    pool = F.arrow_udf(lambda t: pa.array(list(pooled(t, vectors)), pa.list_(pa.float64())), T.ArrayType(T.DoubleType()))
    known = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "quality", pool("text").alias("x"))
    found = known.orderBy("_id", "quality", "x").limit(2 * rows).toPandas()
    if found.empty:
        zeros = np.zeros(WIDTH)
        return QualityModel(vectors, zeros, zeros + 1, (np.zeros((WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0), 1.0)
    x, y = np.stack(found["x"].to_numpy()), found["quality"].to_numpy(float)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    last = np.arange(len(x)) % 5 == 4
    layers = _fit_network(x[~last], y[~last])
    z, seen = (_logits(x[last], layers), y[last]) if last.any() else (_logits(x, layers), y)
    heat = np.geomspace(0.25, 16, 61)
    loss = [np.mean(np.logaddexp(0, -np.where(seen == 1, z, -z) / t)) for t in heat]
    return QualityModel(vectors, mean, scale, layers, float(heat[int(np.argmin(loss))]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score from 0 to 1 of a whole text; null counts as empty."""
    return F.arrow_udf(lambda t: pa.array(model.score(pooled(t, model.vectors))), T.DoubleType())(text)


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: three quarters by a checksum of doc_id; the rest is held out."""
    return labels.filter(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, learning_labels(read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
