"""How the sources of a language differ in the terms they use.

A first pass counts, exactly, in how many documents of its language each term occurs, and
keeps the frequent ones.  These get slots by minimal perfect hashes, which are broadcast.  A second
pass looks up every word and increments a dense row of slots for each source.  Only
these sums are shuffled, not the words.  What is broadcast has a fixed size: the terms that do
not fit, the least frequent ones, are counted by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.hashing import SPACE, WORD, chunks, hashes, spans
from momentum_spark.llm.perfect_hash import build_vocabulary, same_bytes
from momentum_spark.llm.storage import read_table, saved

# Terms are runs of ASCII letters and of bytes of other alphabets.
TERMS = np.array([WORD if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)], np.uint8)
LEAST_DOCUMENTS = 30  # of its language, for a term to be kept
TOP_TERMS = 50
BROADCAST_TERMS = 1 << 20
HELD_TERMS = 1 << 20  # counts of single terms that a task holds before it adds them up
SLOT_PARTS = 16  # parts of the vocabulary, whose counts are added up apart
TASKS = 64  # tasks whose counts are added up at once
PART_TERMS = 1 << 10  # terms whose shares all sources are compared on at once
SCALE, PRIOR = 1_000_000_000, 5  # of a share, and the count that every term has in advance

GROUP = ["lang", "source"]
TERM_COUNTS = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("documents", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)
DOCUMENTS = T.StructType([TERM_COUNTS["lang"], TERM_COUNTS["term"], TERM_COUNTS["documents"]])
SLOT_COUNTS = T.StructType([*TERM_COUNTS.fields[:2], T.StructField("part", T.IntegerType()), T.StructField("slots", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))])
GAPS = T.StructType([T.StructField("lang", T.StringType()), *[T.StructField(n, T.StringType()) for n in ("source", "item")], T.StructField("value", T.LongType())])


def _coded(batch: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, list[tuple]]:
    """A number for each row's values in ``columns``, and the values of each number."""
    codes: dict[tuple, int] = {}
    rows = zip(*(batch.column(c).to_pylist() for c in columns))
    return np.array([codes.setdefault(row, len(codes)) for row in rows], np.int64), list(codes)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``TERM_COUNTS`` for pieces of text, each term once per piece, lang and source."""
    for batch in batches:
        groups, names = _coded(batch, GROUP)
        for first, part in chunks(batch.column("text")):
            data, starts, ends, rows = spans(pc.ascii_lower(part), TERMS)
            if not len(rows):
                continue
            group, found = groups[first + rows], hashes(data, starts, ends)
            order = np.lexsort([rows, found, group])
            group, found, rows = group[order], found[order], rows[order]
            new = np.append(True, (group[1:] != group[:-1]) | (found[1:] != found[:-1]))
            # Terms that only share their hash with the one before are counted apart.
            before = order[np.append(0, np.arange(len(order) - 1))]
            new |= ~same_bytes(data, starts[order], ends[order], data, starts[before], ends[before])
            at = np.flatnonzero(new)
            fresh = np.add.reduceat((new | np.append(True, rows[1:] != rows[:-1])).astype(np.int64), at)
            count = np.diff(np.append(at, len(order)))
            a, b = starts[order[at]], ends[order[at]]
            offsets = np.concatenate([[0], np.cumsum(b - a)])
            letters = data[np.repeat(a - offsets[:-1], b - a) + np.arange(offsets[-1])]
            terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            lang, source = (pa.array([n[k] for n in names], pa.string()).take(pa.array(group[at])) for k in (0, 1))
            yield pa.record_batch([lang, source, terms, pa.array(fresh), pa.array(count)], TERM_COUNTS.names)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a language each term occurs, added up over many texts before they are shuffled."""
    held: list[pa.RecordBatch] = []

    def total() -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).group_by(["lang", "term"], use_threads=False).aggregate([("documents", "sum")])
        return rows.select(["lang", "term", "documents_sum"]).rename_columns(DOCUMENTS.names).to_batches()

    for batch in _terms(batches):
        held.append(batch.select(DOCUMENTS.names))
        if sum(len(b) for b in held) > HELD_TERMS:
            yield from total()
            held.clear()
    if held:
        yield from total()


def _slot_counts(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], SLOT_COUNTS.names)


def _total(rows: pa.Table) -> pa.Table:
    """The sum of counts that several tasks made for one part of a source's slots."""
    slots = rows.column("slots").combine_chunks().flatten().to_numpy()
    first = int(slots.min())
    counts = np.zeros(int(slots.max()) - first + 1, np.int64)
    np.add.at(counts, slots - first, rows.column("counts").combine_chunks().flatten().to_numpy())
    used = np.flatnonzero(counts)
    lang, source, part = (rows.column(c)[0].as_py() for c in ("lang", "source", "part"))
    return pa.Table.from_batches([_slot_counts([(lang, source, part, used + first, counts[used])])])


def _recount(vocabulary) -> callable:
    """A function from batches of texts, ordered by source, to rows of ``SLOT_COUNTS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        counts, current = np.zeros(len(terms.keys), np.int64), None
        width = -(-len(counts) // SLOT_PARTS)

        def counted() -> pa.RecordBatch:
            slots = np.flatnonzero(counts)
            cuts = np.searchsorted(slots, np.arange(1, SLOT_PARTS) * width)
            return _slot_counts([(*current, n, some, counts[some]) for n, some in enumerate(np.split(slots, cuts)) if len(some)])

        for batch in batches:
            groups, names = _coded(batch, GROUP)
            for first, part in chunks(batch.column("text")):
                data, starts, ends, rows = spans(pc.ascii_lower(part), TERMS)
                slots = terms.slots(data, starts, ends)
                known = slots >= 0
                group, slots = groups[first + rows[known]], slots[known]
                for g in np.unique(group).tolist():
                    if names[g] != current:
                        if current:
                            yield counted()
                        current = names[g]
                        counts[:] = 0
                    np.add.at(counts, slots[group == g], 1)
        if current:
            yield counted()

    return run


def frequent_terms(texts: DataFrame, least: int) -> DataFrame:
    """(lang, term, documents) of the terms that at least ``least`` documents of their language hold."""
    # Sources don't matter here; as one, they share their terms.
    found = texts.withColumn("source", F.lit("")).mapInArrow(_documents, DOCUMENTS).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    return found.filter(F.col("documents") >= least)


def term_counts(texts: DataFrame, kept: DataFrame, most: int = BROADCAST_TERMS) -> DataFrame:
    """(lang, source, term, count) of each term of ``kept`` that a source uses; up to ``most`` terms are broadcast."""
    spark = texts.sparkSession
    keys = kept.groupBy(F.col("term").alias("key")).agg(F.sum("documents").alias("documents"))
    size, rest = keys.count(), None
    if size > most:
        keys = saved(keys, "terms")
        top = saved(keys.orderBy(F.desc("documents"), "key").limit(most), "broadcast-terms")
        rest, keys, size = keys.join(top, "key", "left_anti").select(F.col("key").alias("term")), top, most
    vocabulary = build_vocabulary(keys, size)
    names = spark.createDataFrame(pa.table({"slot": pa.array(range(len(vocabulary.keys)), pa.int32()), "term": vocabulary.keys.cast(pa.string())}))
    # In order of source, a task needs one row of slots at a time.
    cells = texts.sortWithinPartitions(*GROUP).mapInArrow(_recount(spark.sparkContext.broadcast(vocabulary)), SLOT_COUNTS)
    near = F.floor(F.spark_partition_id() / TASKS)  # so that no group grows with the number of tasks
    cells = cells.withColumn("near", near).groupBy(*GROUP, "part", "near").applyInArrow(_total, SLOT_COUNTS)
    cells = cells.groupBy(*GROUP, "part").applyInArrow(_total, SLOT_COUNTS)
    cells = cells.select(*GROUP, F.explode(F.arrays_zip("slots", "counts")).alias("cell")).select(*GROUP, F.col("cell.slots").alias("slot"), F.col("cell.counts").alias("n"))
    counts = cells.join(names, "slot").select(*GROUP, "term", F.col("n").alias("count"))
    if rest is not None:
        others = texts.mapInArrow(_terms, TERM_COUNTS).join(rest, "term", "left_semi")
        counts = counts.union(others.groupBy(*GROUP, "term").agg(F.sum("count").alias("count")))
    return counts.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select(*GROUP, "term", "count")


def share(count: Column | str, total: str, terms: str) -> Column:
    """A term's share of all kept words, in billionths and with a prior, exact at any size."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(18,0)")
    above = (whole(count) + PRIOR) * F.lit(SCALE).cast("decimal(10,0)")
    below = whole(total) + PRIOR * whole(terms)
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", above, below)).otherwise(F.lit(1)).cast("long")


def _gaps(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between the shares of all sources of a language, over one part of its terms."""
    if not len(cells):
        return pa.table([[]] * 4, pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))
    names = sources.column("source").combine_chunks()
    row = pc.index_in(cells.column("source").combine_chunks(), names).to_numpy()
    _, column = np.unique(cells.column("term").to_numpy(), return_inverse=True)
    shares = np.repeat(sources.column("unused").to_numpy()[:, None], column.max() + 1, axis=1)
    shares[row, column] = cells.column("share").to_numpy()
    n = len(names)
    value = np.concatenate([np.abs(shares - one).sum(axis=1) for one in shares])
    lang = pa.array([sources.column("lang")[0].as_py()] * (n * n), pa.string())
    a, b = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)], GAPS.names)


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, most: int = BROADCAST_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and its most typical terms.

    Terms are runs of letters, with A to Z in lower case; those in fewer than ``least`` documents of
    a language are left out there.  A term's share of a source is in billionths, rounded down, with a prior.
    Part ``pair`` ranks the other sources by the summed difference of all shares.  Part ``term`` ranks
    the ``top`` terms that the source uses more than its language does, by that difference.
    Equal values rank by item.  Returns lang, source, part, item, value and rank.

    Null texts, languages and sources count as empty.  Every row is a document, repeated ones too.  Other
    columns are ignored.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)])
    kept = saved(frequent_terms(texts, least), "frequent-terms")
    counts = saved(term_counts(texts, kept, most), "term-counts")

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    sizes = counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    groups = texts.select(*GROUP).distinct().join(sizes, GROUP, "left").join(terms, "lang", "left").fillna(0)
    groups = saved(groups.withColumn("unused", share(F.lit(0), "total", "terms")), "source-sizes")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("all"), F.max("terms").alias("terms"))
    by_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("all_count")).join(langs, "lang")
    by_lang = by_lang.select("lang", "term", share("all_count", "all", "terms").alias("usual"))
    shares = counts.join(groups.select(*GROUP, "total", "terms"), GROUP).select(*GROUP, "term", share("count", "total", "terms").alias("share"))
    shares = saved(shares, "term-shares")

    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    typical = shares.join(by_lang, ["lang", "term"]).filter("share > usual")
    typical = typical.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top)

    part = F.pmod(F.xxhash64("term"), F.greatest(F.lit(1), F.ceil(F.col("terms") / PART_TERMS)))
    cells = shares.join(terms, "lang").withColumn("part", part)
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.col("terms") / PART_TERMS)) - 1)))
    gaps = cells.groupBy("lang", "part").cogroup(parts.groupBy("lang", "part")).applyInArrow(_gaps, GAPS)
    # Without kept terms, all sources of a language are alike.
    names = groups.filter("terms = 0").select(*GROUP)
    alike = names.join(names.select("lang", F.col("source").alias("item")), "lang").withColumn("value", F.lit(0).cast("long"))
    pairs = gaps.union(alike).filter("source != item").groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    return pairs.union(typical)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence and typical terms of every source of the table ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
