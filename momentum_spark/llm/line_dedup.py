"""Removing passages that an earlier document already has.

First, lines are aligned.  A line leads to the first document that has it, and each
later document is aligned with those earlier ones by patience diff on line hashes:
lines that are unique in both anchor the alignment, which then grows around them.
This finds most copied text at the cost of one row a line.

Then every run of 50 words that no aligned passage holds is looked up among the runs
of all earlier documents, wherever in a line it starts.  Runs within an aligned passage
can be left out, as the earlier document has them too.  A run's key is the smallest hash
of the half runs in it.  Neighbouring runs mostly share their key, so a first look at the
few keys tells which runs can occur twice at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import SPACE, WORD, chunks, lists, mix, tokens
from momentum_spark.llm.storage import broadcast_if_small, keeps_columns, read_table, saved

BLOCK_WORDS = 50  # a common block with fewer words stays
RARE_WORDS = 8  # words of lines that no document before the earlier one has, for a pair to be aligned
HALF = BLOCK_WORDS // 2
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))  # the bytes that \s matches
PASSAGES = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (i, j) of equal lines in ``a`` and ``b``, both ascending, by patience diff."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        anchors = _anchors(a, b, i, i_end, j, j_end)
        for at, to in zip([(i, j), *anchors], [*anchors, (i_end, j_end)]):
            if anchors:  # each part starts with its anchor, which the loops above match and extend
                todo.append((at[0], to[0], at[1], to[1]))
    return sorted(found)


def _anchors(a: list[int], b: list[int], i: int, i_end: int, j: int, j_end: int) -> list[tuple[int, int]]:
    """Lines unique in both ranges, as the longest chain in the order of both."""
    often_a, often_b = Counter(a[i:i_end]), Counter(b[j:j_end])
    place = {b[k]: k for k in range(j, j_end) if often_b[b[k]] == 1}
    pairs = [(k, place[a[k]]) for k in range(i, i_end) if often_a[a[k]] == 1 and a[k] in place]
    tops: list[int] = []  # smallest last place in b of a chain of each length
    ends: list[int] = []
    links: list[int] = []
    for n, (_, k) in enumerate(pairs):
        at = bisect_left(tops, k)
        links.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [k], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = links[n]
    return chain[::-1]


def common_passages(later: list[int], words: list[int], earlier: list[int], least: int = BLOCK_WORDS) -> list[tuple[int, int]]:
    """First word and end of each aligned block in ``later`` that holds at least ``least`` words."""
    starts = [0, *accumulate(words)]
    out, first, before = [], 0, None
    for i, j in [*patience_matches(later, earlier), (-1, -1)]:
        if before != (i - 1, j - 1):
            if before and starts[before[0] + 1] - starts[first] >= least:
                out.append((starts[first], starts[before[0] + 1]))
            first = i
        before = (i, j)
    return out


def _run_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Keep Spark from running ``function`` a second time for a filter on its result.

    Spark moves such a filter ahead with a copy of the call, unless that may give another result.  Each task
    would then need two Python workers at once, which keep their memory for the tasks after it.
    """
    return function.asNondeterministic()


def _passages(found: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"first": a, "end": b} for a, b in row] for row in found], pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))


@_run_once
@F.arrow_udf(PASSAGES)
def _common(later: pa.Array, words: pa.Array, earlier: pa.Array) -> pa.Array:
    rows = zip(later, words, earlier)
    return _passages([common_passages(*(x.as_py() for x in row)) for row in rows])


@F.arrow_udf(PASSAGES)
def _merged(passages: pa.Array) -> pa.Array:
    """Overlapping and adjoining passages as one, in text order."""
    out = []
    for row in passages:
        first, end = (row.values.field(k).to_numpy() for k in ("first", "end"))
        order = np.argsort(first, kind="stable")
        first, end = first[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(first[1:] > end[:-1]) + 1
        out.append(list(zip(first[np.append(0, new)].tolist(), end[np.append(new - 1, len(end) - 1)].tolist())))
    return _passages(out)


def aligned_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, first, end): words from 0 of passages whose lines an earlier document has in the same order."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    rows = docs.select(
        "doc_id",
        F.transform(lines, lambda s: F.xxhash64(F.trim(s))).alias("hashes"),
        F.transform(lines, lambda s: F.regexp_count(s, F.lit(r"\S+"))).alias("words"),
    )
    rows = saved(rows.dropDuplicates(["doc_id"]), "line-hashes")
    each = rows.select("doc_id", F.explode(F.arrays_zip("hashes", "words")).alias("line"))
    each = each.select("doc_id", F.col("line.hashes").alias("hash"), F.col("line.words").alias("words")).filter("words > 0")
    firsts = each.groupBy("hash").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest")).filter("earlier < latest")
    pairs = each.join(firsts.select("hash", "earlier"), "hash").filter("earlier < doc_id")
    pairs = pairs.groupBy("doc_id", "earlier").agg(F.sum("words").alias("words")).filter(F.col("words") >= RARE_WORDS)
    pairs = saved(pairs.select("doc_id", "earlier"), "overlapping-documents")

    earlier = rows.select(F.col("doc_id").alias("earlier"), F.col("hashes").alias("old"))
    aligned = pairs.join(earlier, "earlier").join(rows, "doc_id").select("doc_id", _common("hashes", "words", "old").alias("passages"))
    return aligned.select("doc_id", F.inline("passages"))


def _runs(texts: pa.Array, passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, key, first word and row of every run of ``BLOCK_WORDS`` words that lies in none of its row's passages."""
    words, rows = tokens(texts, np.where(WHITE, SPACE, WORD))
    n = len(words) - BLOCK_WORDS + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    base = np.uint64(0x9E3779B97F4A7C15)
    half = np.zeros(len(words) - HALF + 1, np.uint64)
    for k in range(HALF):
        half = half * base + words[k : k + len(half)]
    half = mix(half)
    key, width = half, 1
    while width * 2 <= BLOCK_WORDS - HALF + 1:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    key = np.minimum(key[:n], key[-n:])
    starts = np.searchsorted(rows, np.arange(len(texts)))
    keep = rows[:n] == rows[-n:]
    for start, found in zip(starts.tolist(), passages.to_pylist()):
        for p in found or []:
            keep[start + p["first"] : start + p["end"] - BLOCK_WORDS + 1] = False
    at = np.flatnonzero(keep)
    return mix(half[at] * base + half[at + BLOCK_WORDS - HALF]), key[at], at - starts[rows[at]], rows[at]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each text's runs, each once for neighbouring runs that share it."""
    for batch in batches:
        for first, part in chunks(batch.column("text")):
            _, key, _, row = _runs(part, batch.column("passages").slice(first, len(part)))
            new = np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))[: len(key)]
            ids = batch.column("doc_id").slice(first, len(part))
            yield pa.record_batch([ids, lists(key[new].view(np.int64), row[new], len(part))], ["doc_id", "keys"])


def _runs_with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and first word of the runs that have one of their text's given keys, a few texts at a time."""
    for batch in batches:
        for first, part in chunks(batch.column("text")):
            run, key, place, row = _runs(part, batch.column("passages").slice(first, len(part)))
            # A key given for one text is given for all that have it.
            pick = np.isin(key, batch.column("keys").slice(first, len(part)).flatten().to_numpy().view(np.uint64))
            ids = batch.column("doc_id").slice(first, len(part)).take(pa.array(row[pick]))
            yield pa.record_batch([ids, pa.array(run[pick].view(np.int64)), pa.array(place[pick].astype(np.int32))], ["doc_id", "hash", "first"])


def _first_holders(each: DataFrame, name: str) -> DataFrame:
    """(hash, earlier): the first document of each hash that several documents have."""
    firsts = each.groupBy("hash").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("latest")).filter("earlier < latest")
    return broadcast_if_small(saved(firsts.select("hash", "earlier"), name))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, passages): first word from 0 and end of all passages of 50 words or more that an earlier document has.

    Only documents with such passages have a row.  Earlier means a smaller doc_id; words
    are what white space separates.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    aligned = saved(aligned_passages(docs), "aligned-passages")
    known = aligned.groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("passages"))
    texts = docs.join(broadcast_if_small(saved(known, "aligned-documents")), "doc_id", "left")

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    keys = texts.select("doc_id", "text", "passages").mapInArrow(_keys, f"doc_id {doc_id}, keys array<long>")
    keys = saved(keys.filter(F.size("keys") > 0), "run-keys")
    each = keys.select("doc_id", F.explode("keys").alias("hash"))
    shared = each.join(_first_holders(each, "shared-keys"), "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("keys"))
    runs = texts.join(saved(shared, "documents-with-shared-keys"), "doc_id")
    runs = runs.select("doc_id", "text", "passages", "keys").mapInArrow(_runs_with_keys, f"doc_id {doc_id}, hash long, first int")
    runs = saved(runs, "runs")
    held = runs.join(_first_holders(runs, "shared-runs"), "hash").filter("earlier < doc_id")
    held = held.select("doc_id", "first", (F.col("first") + BLOCK_WORDS).alias("end"))
    found = aligned.union(held).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("passages"))
    return found.select("doc_id", _merged("passages").alias("passages"))


def without_passages(text: str, passages: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words of ascending, separate passages, and the number of lines that lost words.

    Of the white space before and after a passage, that with more line breaks stays;
    at either end of the text, none does.
    """
    data = text.encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], WHITE[codes], [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    breaks = np.cumsum(codes == ord("\n"))
    out, done, lines = [], 0, set()
    for first, end in passages:
        lines.update(np.unique(breaks[starts[first:end]]).tolist())
        before = data[ends[first - 1] : starts[first]] if first else b""
        after = data[ends[end - 1] : starts[end]] if end < len(starts) else b""
        out.append(data[done : ends[first - 1]] if first else b"")
        out.append(max(before, after, key=lambda s: s.count(b"\n")) if first and end < len(starts) else b"")
        done = starts[end] if end < len(starts) else len(data)
    return b"".join([*out, data[done:]]).decode("utf-8", "surrogatepass"), len(lines)


@_run_once
@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("lines", T.IntegerType())]))
def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), passages.to_pylist())
    found = [(None, 0) if t is None else without_passages(t, [(p["first"], p["end"]) for p in ps]) for t, ps in rows]
    return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())], ["text", "lines"])


def document_key(docs: DataFrame) -> Column:
    """What tells documents apart and puts them in order: doc_id, or doc_id and a hash where different texts share one."""
    digest = F.xxhash64("text")
    texts = docs.filter("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    if texts.filter("low < high").isEmpty():
        return F.col("doc_id")
    return F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", digest.alias("digest")))


@keeps_columns
def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of 50 words or more that an earlier document has.

    Passages may start and end within a line.  Adds ``removed_lines``, the number of lines
    that lost some or all of their words; a column of that name is replaced.  The earliest
    document keeps a passage.  A copy of a whole text is left with an empty text.  All rows
    stay, those without repeated passages unchanged, and null texts and rows with a null
    doc_id too.  Rows that repeat both doc_id and text are taken for one document; different texts
    under one doc_id are different documents, ordered by a hash.
    """
    key = document_key(docs)
    found = saved(repeated_passages(docs.select(key.alias("doc_id"), "text")), "repeated-passages")
    found = found.select(F.col("doc_id").alias("_id"), F.col("passages").alias("_passages"))
    joined = docs.join(broadcast_if_small(found), key == F.col("_id"), "left")
    changed = F.col("_passages").isNotNull()
    joined = joined.withColumn("_left", _without(F.when(changed, F.col("text")), "_passages"))
    text = F.when(changed, F.col("_left.text")).otherwise(F.col("text"))
    return joined.withColumns({"text": text, "removed_lines": F.col("_left.lines")}).drop("_id", "_passages", "_left")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of earlier documents."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
