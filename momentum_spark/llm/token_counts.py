"""Token counts with a cache by content and tokenizer.

Counting tokens is the slowest pass over a corpus, and most of a corpus stays the
same between runs.  Counts are stored under a digest of the text and a digest of
the tokenizer.  A run joins its texts to the stored counts, encodes each text that
is missing once, and appends what it counted.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.llm.storage import broadcast_if_small, new_path, read_table, saved

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

CACHE = T.StructType(
    [
        T.StructField("tokenizer", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)

_LOADED: dict[str, object] = {}


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer by its file's content and its library's version."""
    if path.endswith(".json"):
        import tokenizers as library
    else:
        import sentencepiece as library
    with open(path, "rb") as f:
        return f"{hashlib.sha256(f.read()).hexdigest()}-{library.__name__}-{library.__version__}"


def _counter(path: str):
    """A function from a text to its number of tokens, loaded once per process."""
    if path not in _LOADED:
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _LOADED[path] = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            _LOADED[path] = lambda text: len(model.encode(text))
    return _LOADED[path]


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(content, n_tokens) stored for a tokenizer; none if nothing was stored yet."""
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    # A retried or parallel run may have stored a count twice.
    return found.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``, by the tokenizer file at ``tokenizer``.

    ``tokenizer`` is a ``.json`` file for the tokenizers library or a ``.model`` file
    for sentencepiece, readable on all machines.  Whole texts are counted, without
    begin, end or other added tokens.  Null counts as the empty text.  Copies of a text
    are encoded once, and those in the table ``cache`` not at all; new counts are appended to it.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    contents = saved(texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "contents")

    missing = contents.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    missing = saved(missing.join(stored_counts(spark, cache, version), "content", "left_anti"), "missing-counts")
    same = texts["content"].eqNullSafe(missing["content"]) & texts["doc_id"].eqNullSafe(missing["doc_id"])
    to_count = texts.join(broadcast_if_small(missing), same, "left_semi")
    count = F.arrow_udf(lambda t: pa.array(list(map(_counter(tokenizer), t.to_pylist())), pa.int64()), T.LongType())
    counted = to_count.select(F.lit(version).alias("tokenizer"), "content", count("text").alias("n_tokens"))
    counted.dropDuplicates(["content"]).write.mode("append").parquet(cache)

    return contents.join(stored_counts(spark, cache, version), "content").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with a cache of this run's own."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer, new_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
