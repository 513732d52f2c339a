"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a table.  ``run``
writes every result as Parquet to the shared folder and hands it, read again,
to the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.llm.line_dedup import remove_repeated_lines
from momentum_spark.llm.mixing import sampling_weights, text_topic, word_count
from momentum_spark.llm.near_duplicates import keep_first_of_class
from momentum_spark.llm.packing import length_in_bytes, pack
from momentum_spark.llm.quality import KEEP_SCORE, fit_quality, learning_labels, quality_score
from momentum_spark.llm.storage import read_table, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels at hand, accepts."""
    model = fit_quality(docs, learning_labels(read_table(spark, data_dir, "labels")))
    return docs.filter(quality_score("text", model) >= KEEP_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    left = remove_repeated_lines(docs.drop("removed_lines"))
    left = left.filter((F.col("removed_lines") == 0) | F.rlike("text", F.lit(r"\S")))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_first_of_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample of half the text in which no source, language or topic dominates."""
    return sampling_weights(docs, word_count("text"), text_topic("text")).filter("sampled").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their places in training batches."""
    return pack(docs, length_in_bytes("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training corpus made from the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
