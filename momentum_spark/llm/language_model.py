"""Log probabilities of whole texts by a log-bilinear language model.

The model predicts a word's class from the words before it: their vectors, each scaled
for its distance, add up to a prediction, and a class scores by its product with that.
The most frequent words are classes of their own; all others share a class with the words that
end alike.  Within a class, words have the shares that they have in the training texts,
and one more word stands for all that these lack.  So the probabilities of all words add up to one.

Training is noise-contrastive: the model learns to tell the next word from words drawn by
frequency, without a sum over all classes.  Every training text is used.  In each round,
tasks train on their own texts from the same start, and the mean of what they learned starts the next.

Word counts grow with the corpus, so only those of frequent words are broadcast; the
others meet their texts in a join.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import SPACE, WORD, chunks, hashes, mix, spans
from momentum_spark.llm.storage import read_table, saved

WORDS = np.array([SPACE if b == 32 or 9 <= b <= 13 else WORD for b in range(256)], np.uint8)
END = np.uint64(0x656E64)  # stands for the end of a text
ENDINGS = 192  # classes of words that end alike
SINGLES = 192  # words with a class of their own, the end of a text among them
BROADCAST_WORDS = 1 << 18  # words whose counts every task holds
WIDTH = 24  # numbers in a vector
BEFORE = 5  # words that a prediction looks back on
NOISE = 64  # noise words for each batch
BATCH = 1024
SCORED = 512  # words whose scores for all classes are held at once, so that they stay in the processor's cache
RATE = 0.1
ROUNDS = 3
LEAST_TOKENS = 8_000_000  # small corpora are read several times, up to about this many tokens
HELD_TOKENS = 1 << 21  # tokens counted at once

COUNTS = T.StructType([T.StructField("word", T.LongType()), T.StructField("ending", T.IntegerType()), T.StructField("count", T.LongType())])
LEARNED = T.StructType([T.StructField("tokens", T.LongType()), T.StructField("weights", T.BinaryType())])
SCORES = T.StructType(
    [
        T.StructField("row", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_seen", T.LongType()),
        T.StructField("seen", T.DoubleType()),
        T.StructField("classes", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.LongType())),
    ]
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and row of each word, with the end of each text as its last one."""
    data, starts, ends, rows = spans(pc.ascii_lower(pc.fill_null(texts, "")), WORDS)
    found, ending = hashes(data, starts, ends), np.zeros(len(starts), np.uint64)
    for k in range(1, 4):
        ending = ending * np.uint64(256) + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)] if len(data) else 0, 0).astype(np.uint64)
    ending = (mix(ending + np.uint64(1)) % np.uint64(ENDINGS)).astype(np.int32)
    last = np.searchsorted(rows, np.arange(len(texts)), "right")
    return np.insert(found, last, END), np.insert(ending, last, 0), np.insert(rows, last, np.arange(len(texts)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counts() -> pa.RecordBatch:
        words, endings = (np.concatenate(x) for x in zip(*held))
        words, first, count = np.unique(words, return_index=True, return_counts=True)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(endings[first]), pa.array(count)], COUNTS.names)

    for batch in batches:
        for _, part in chunks(batch.column(0)):
            held.append(_words(part)[:2])
            if sum(len(w) for w, _ in held) > HELD_TOKENS:
                yield counts()
                held.clear()
    if held:
        yield counts()


@dataclass
class LanguageModel:
    words: np.ndarray  # hashes of the most frequent words, ascending
    counts: np.ndarray  # how often each occurs in the training texts
    classes: np.ndarray  # the class of each
    sizes: np.ndarray  # of each class: how often its words occur, each once more than it does
    tokens: int
    distinct: int
    weights: np.ndarray  # vectors before, their scales by distance, vectors after and biases

    def parts(self, weights: np.ndarray | None = None) -> list[np.ndarray]:
        n, w = len(self.sizes), self.weights if weights is None else weights
        cuts = np.cumsum([n * WIDTH, BEFORE * WIDTH, n * WIDTH])
        a, b, c, d = np.split(w, cuts)
        return [a.reshape(n, WIDTH), b.reshape(BEFORE, WIDTH), c.reshape(n, WIDTH), d]

    def look_up(self, found: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is -1 if it is not among the frequent ones."""
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        known = self.words[at] == found
        return np.where(known, self.classes[at], endings), np.where(known, self.counts[at], -1)

    def before(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Classes of the words before each word; before a text stands the end of another."""
        out = np.full((len(classes), BEFORE), ENDINGS, np.int32)
        for k in range(1, BEFORE + 1):
            same = rows[k:] == rows[:-k]
            out[k:, k - 1][same] = classes[:-k][same]
        return out

    def log_probabilities(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word's class."""
        vectors, scales, after, bias = self.parts()
        # One more number in each vector adds the bias.
        scaled = np.zeros((BEFORE, len(bias), WIDTH + 1), np.float32)
        scaled[..., :WIDTH], scaled[0, :, WIDTH] = vectors * scales[:, None], 1
        columns = np.ascontiguousarray(np.column_stack([after, bias]).T)
        # Lengths bound products, so they tell whether a highest score may be too far from 0 for its exponential.
        length = lambda x: np.sqrt((x**2).sum(axis=-1)).max(axis=-1)
        far = length(scaled[..., :WIDTH]).sum() * length(after) + abs(bias.max()) > 60
        context, out = self.before(classes, rows), np.empty(len(classes))
        room, ones = np.empty((SCORED, len(bias)), np.float32), np.ones(len(bias), np.float32)
        for at in range(0, len(classes), SCORED):
            guess = _guess(scaled, context[at : at + SCORED])
            scores = np.matmul(guess, columns, out=room[: len(guess)])
            if far:
                scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(scores)), classes[at : at + SCORED]]
            np.exp(scores, out=scores)
            out[at : at + SCORED] = own - np.log(scores @ ones)
        return out


def _guess(scaled: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The prediction after each row of words: the sum of their vectors, scaled for their places."""
    out = scaled[0].take(context[:, 0], axis=0)
    for k in range(1, BEFORE):
        out += scaled[k].take(context[:, k], axis=0)
    return out


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by row number, each below 65,536; with more rows than values, the values repeat."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # numbers this short are sorted without comparisons
    found = rows[order]
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    out = np.zeros((n, values.shape[1]), np.float32)
    # Complex numbers add two columns at once, which halves the work.
    pairs = values.take(order % len(values), axis=0).view(np.complex64)
    out[found[first]] = np.add.reduceat(pairs, first, axis=0).view(np.float32)
    return out


def _learn(model: LanguageModel, weights: np.ndarray, speed: np.ndarray, classes: np.ndarray, context: np.ndarray, noise: np.ndarray, usual: np.ndarray) -> None:
    """One step: raise the scores of the words found and lower those of ``noise``, in place."""
    vectors, scales, after, bias = model.parts(weights)
    guess, own = _guess(vectors * scales[:, None], context), after.take(classes, axis=0)
    found = np.einsum("ij,ij->i", guess, own) + bias[classes] - usual[classes]
    other = guess @ after[noise].T
    other += bias[noise] - usual[noise]
    up = -1 / (1 + np.exp(np.clip(found, -30, 30)))
    down = 1 / (1 + np.exp(-np.clip(other, -30, 30)))
    back = up[:, None] * own + down @ after[noise]
    n = len(model.sizes)
    both = np.concatenate([classes, noise])
    moved = _summed(both, np.concatenate([up[:, None] * guess, down.T @ guess]), n)
    lifted = np.bincount(both, np.concatenate([up, down.sum(axis=0)]), n).astype(np.float32)
    # What goes back to each class at each place serves both its vector and the scale of the place.
    inner = _summed((context + n * np.arange(BEFORE)).T.ravel(), back, BEFORE * n).reshape(BEFORE, n, WIDTH)
    by_class, by_place = np.einsum("knw,kw->nw", inner, scales), np.einsum("knw,nw->kw", inner, vectors)
    slopes = np.concatenate([by_class.ravel(), by_place.ravel(), moved.ravel(), lifted]) / len(classes)
    speed += slopes**2
    weights -= RATE * slopes / np.sqrt(speed + 1e-8)


def _training(shared, passes: int, turn: int):
    """A function from batches of texts to what they teach the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, speed, tokens, rng = model.weights.copy(), np.full(len(model.weights), 1e-4, np.float32), 0, np.random.default_rng(turn)
        often = np.maximum(model.sizes, 1) / np.maximum(model.sizes, 1).sum()
        usual, steps = np.log(NOISE * often).astype(np.float32), np.cumsum(often)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                found, endings, rows = _words(part)
                classes, _ = model.look_up(found, endings)
                context = model.before(classes, rows)
                tokens += len(classes)
                for _ in range(passes):
                    order = rng.permutation(len(classes))
                    for at in range(0, len(order), BATCH):
                        pick = order[at : at + BATCH]
                        noise = np.minimum(np.searchsorted(steps, rng.random(NOISE)), len(often) - 1)
                        _learn(model, weights, speed, classes[pick], context[pick], noise, usual)
        if tokens:
            yield pa.record_batch([pa.array([tokens]), pa.array([(weights * np.float64(tokens)).tobytes()], pa.binary())], LEARNED.names)

    return run


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(w.as_py()) for w in table.column("weights"))
    return pa.table([[pc.sum(table.column("tokens")).as_py()], [total.tobytes()]], LEARNED.names)


def fit_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on column ``text`` of all rows; ``counts`` holds their words as :func:`word_counts` gives them."""
    spark = texts.sparkSession
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    end = np.int64(END)
    top = counts.filter(F.col("word") != F.lit(int(end))).orderBy(F.desc("count"), "word").limit(BROADCAST_WORDS).toArrow()
    ends = counts.filter(F.col("word") == F.lit(int(end))).agg(F.sum("count")).first()[0] or 0
    words = np.concatenate([[END], top.column("word").to_numpy().view(np.uint64)]).astype(np.uint64)
    often = np.concatenate([[ends], top.column("count").to_numpy()]).astype(np.int64)
    classes = np.concatenate([[0], top.column("ending").to_numpy()]).astype(np.int32)
    own = min(SINGLES, len(words))
    sizes = np.ones(ENDINGS + SINGLES)
    for row in counts.filter(F.col("word") != F.lit(int(end))).groupBy("ending").agg(F.sum(F.col("count") + 1).alias("size")).collect():
        sizes[row["ending"]] += row["size"]
    np.subtract.at(sizes, classes[1:own], often[1:own] + 1)
    classes[:own] = ENDINGS + np.arange(own)
    sizes[ENDINGS : ENDINGS + own] = often[:own] + 1
    order = np.argsort(words)
    rng, n = np.random.default_rng(0), len(sizes)
    start = [rng.normal(0, 0.1, n * WIDTH), np.full(BEFORE * WIDTH, 0.5), rng.normal(0, 0.1, n * WIDTH), np.log(sizes / sizes.sum())]
    # Classes without words keep a probability of almost nothing.
    start[3][ENDINGS + own :] = -30
    model = LanguageModel(words[order], often[order], classes[order], sizes, size[0], size[1], np.concatenate(start).astype(np.float32))

    passes = int(np.clip(LEAST_TOKENS // max(1, size[0]), 1, 8))
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)
        some = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learned = some.mapInArrow(_training(shared, passes, turn), LEARNED).withColumn("part", F.spark_partition_id() % 16)
        rows = learned.groupBy("part").applyInArrow(lambda t: _add(t.select(LEARNED.names)), LEARNED).collect()
        if rows:
            total = sum(np.frombuffer(r["weights"]) for r in rows) / sum(r["tokens"] for r in rows)
            model = replace(model, weights=total.astype(np.float32))
    return model


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, count) of every word in column ``text``, the ends of texts included."""
    return texts.select("text").mapInArrow(_counted, COUNTS).groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def _scoring(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        inside = np.log(model.sizes)
        for batch in batches:
            for first, part in chunks(batch.column(1)):
                found, endings, rows = _words(part)
                classes, counts = model.look_up(found, endings)
                start = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                near = np.add.reduceat(model.log_probabilities(classes, rows) - inside[classes], start) / np.log(10)
                seen = np.add.reduceat(np.log10(np.maximum(counts, 0) + 1.0), start)
                known = np.add.reduceat((counts > 0).astype(np.int64), start)
                rare = counts < 0
                offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=len(part)))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[rare].view(np.int64)))
                ids = batch.column(0).slice(first, len(part))
                yield pa.record_batch([ids, pa.array(np.diff(np.append(start, len(rows)))), pa.array(known), pa.array(seen), pa.array(near), lists], SCORES.names)

    return run


def language_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` without its text, with the log10 probability of each whole text.

    The model learns from the rows that are not ``held_out``.  Words are what white space separates, with A to Z in
    lower case, and each text has one end.  Adds held_out, n_tokens, n_known (words of the training
    texts), train_tokens, ``base_score`` by single word frequencies, each word counted once more
    than it occurs, and ``score`` by the model.  Columns of these names are replaced.

    Null and empty texts consist of their end.  A null ``held_out`` counts as false.  Repeated rows are scored,
    and learned from, one by one.  Without training texts, scores rest on no counts at all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.filter("not held_out").select("text")
    counts = saved(word_counts(training), "word-counts")
    model = fit_language_model(training, counts)

    added = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in docs.columns if c != "text" and c not in added]
    # Each row gets a number that is stored with all that is known of it.
    rows = docs.select(F.struct(*others).alias("kept"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    found = saved(rows.select("row", "text").mapInArrow(_scoring(spark.sparkContext.broadcast(model)), SCORES), "text-scores")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1.0)).alias("rare_seen"))
    scored = rows.drop("text").join(found.drop("rare"), "row").join(rare, "row", "left").fillna(0, ["n_rare", "rare_seen"])
    seen = F.col("seen") + F.col("rare_seen")
    return scored.select(
        "kept.*",
        "held_out",
        "n_tokens",
        (F.col("n_seen") + F.col("n_rare")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.distinct + 1)))).alias("base_score"),
        (seen + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them, by a checksum of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_scores(read_table(spark, data_dir, "documents").select("doc_id", "text"), held_out)
