"""Training batches of documents of similar length.

A histogram of all lengths is small whatever the corpus holds, so dynamic
programming can choose on it the bucket boundaries that pad least.  Inside each
bucket documents are numbered through and cut into batches whose padded size
stays within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from momentum_spark.llm.storage import keeps_columns, read_table, saved

BUCKETS = 16
BATCH_TOKENS = 262_144  # of padded text in a batch
SHARD_ROWS = 50_000  # rows of a bucket that one task numbers, about
FINE = 7  # lengths up to 2 ** 7 have bins of their own; above, a bin spans under a 64th of its length


def length_in_bytes(text: Column | str) -> Column:
    """Length for a model that reads bytes; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _bin(length: Column) -> Column:
    """Number of a length's histogram bin: some 64 bins for each doubling of length."""
    shift = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - FINE + 1, F.lit(0)).cast("int")
    return (F.floor(length / F.pow(F.lit(2.0), shift)) + shift * 2 ** (FINE - 1)).cast("int")


def choose_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Positions of the bins that end a bucket, for the least total padded length.

    ``longest`` is each bin's greatest length, ascending, and ``counts`` its documents.
    Padding a bucket costs its documents times its greatest length.
    """
    n, before = len(counts), np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    buckets = min(buckets, n)
    cost = before[1:] * longest  # of one bucket from the first bin to each
    cut = np.zeros((buckets, n), int)
    for k in range(1, buckets):
        new, cut[k] = cost.copy(), cut[k - 1]
        for end in range(1, n):
            options = cost[:end] + (before[end + 1] - before[1 : end + 1]) * longest[end]
            best = int(np.argmin(options))
            if options[best] < new[end]:
                new[end], cut[k, end] = options[best], best + 1
        cost = new
    ends, end = [], n
    for k in range(buckets - 1, -1, -1):
        ends.append(end - 1)
        end = cut[k, end - 1]
        if end == 0:
            break
    return ends[::-1]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``docs`` with the batch of each row.

    Adds ``length``, ``padded_length`` (the greatest length in the row's bucket),
    ``batch_id`` (unique over all buckets) and ``batch_row`` (from 0); columns of
    these names in ``docs`` are replaced.  A batch holds as many rows as fit the
    budget when padded, and one row if that alone exceeds it.  Every row gets a
    batch: texts are neither cut nor dropped, and empty ones pack with the shortest.
    Null lengths count as 0.  Rows that are equal throughout are told apart by number only.

    ``length`` is evaluated twice; save an expensive one as a column first.
    """
    docs = docs.withColumn("length", F.coalesce(length, F.lit(0)).cast("long"))
    return _in_batches(docs.drop("padded_length", "batch_id", "batch_row"), buckets, batch_tokens)


@keeps_columns
def _in_batches(docs: DataFrame, buckets: int, batch_tokens: int) -> DataFrame:
    chance = F.xxhash64(*[f"`{c}`" for c, kind in docs.dtypes if not kind.startswith("map")])
    bins = docs.groupBy(_bin(F.col("length")).alias("bin")).agg(F.max("length").alias("longest"), F.count("*").alias("n"))
    found = bins.orderBy("bin").collect()  # a few thousand rows at most
    if not found:
        return docs.select("*", *(F.lit(0).cast("long").alias(c) for c in ("padded_length", "batch_id", "batch_row")))
    longest, counts = (np.array([row[c] for row in found], np.int64) for c in ("longest", "n"))
    ends = choose_boundaries(longest, counts, buckets)
    sizes = np.diff(np.concatenate([[0], np.cumsum(counts)[ends]]))

    padded = F.lit(None).cast("long")
    shards = F.lit(None).cast("long")
    for end, size in list(zip(ends, sizes))[::-1]:
        fits = F.col("length") <= int(longest[end])
        padded = F.when(fits, F.lit(int(longest[end]))).otherwise(padded)
        shards = F.when(fits, F.lit(int(size) // SHARD_ROWS + 1)).otherwise(shards)
    docs = docs.withColumn("padded_length", padded).withColumn("_chance", chance)
    docs = docs.withColumn("_shard", F.pmod(F.col("_chance"), shards))

    # Each task numbers its shard; counts of the shards before it make that a number in the bucket.
    sums = Window.partitionBy("padded_length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_sizes = docs.groupBy("padded_length", "_shard").agg(F.count("*").alias("n"))
    shard_sizes = shard_sizes.select("padded_length", "_shard", F.coalesce(F.sum("n").over(sums), F.lit(0)).alias("_before"))
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    batches = F.ceil(F.col("n") / rows)
    offsets = docs.sparkSession.createDataFrame([(int(longest[e]), int(s)) for e, s in zip(ends, sizes)], "padded_length long, n long")
    earlier = Window.orderBy("padded_length").rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    offsets = offsets.select("padded_length", F.coalesce(F.sum(batches).over(earlier), F.lit(0)).alias("_first"))
    starts = saved(shard_sizes.join(F.broadcast(offsets), "padded_length"), "batch-starts")

    order = Window.partitionBy("padded_length", "_shard").orderBy("_chance")
    numbered = docs.withColumn("_number", F.row_number().over(order) - 1).join(starts, ["padded_length", "_shard"])
    number = F.col("_before") + F.col("_number")
    numbered = numbered.withColumn("batch_id", (F.col("_first") + F.floor(number / rows)).cast("long"))
    numbered = numbered.withColumn("batch_row", (number % rows).cast("long"))
    return numbered.select(*[f"`{c}`" for c in docs.columns if not c.startswith("_")], "batch_id", "batch_row")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", length_in_bytes("text").alias("bytes"))
    return pack(docs, F.col("bytes")).drop("bytes")
