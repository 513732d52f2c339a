"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momentum_spark.session import checkpoint_root

# Texts reach Python in batches of about this size, so long ones don't fill the memory of its workers.
BATCH_BYTES = 4 << 20
# A broadcast side may hold at most this many narrow rows (a few numbers each).
BROADCAST_ROWS = 1_000_000


def bound_batches(spark: SparkSession) -> None:
    """Set the size of Arrow batches for this session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path for one table of this run, under the shared folder."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work so far.
    """
    bound_batches(df.sparkSession)
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved, narrow table for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is and joins by shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` give its own columns names that start with an underscore.

    Such columns of the table it gets have other names meanwhile, so they neither clash nor get lost.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        own = {c: f"caller:{c}" for c in docs.columns if c.startswith("_")}
        return operator(docs.withColumnsRenamed(own), *args, **kwargs).withColumnsRenamed({v: k for k, v in own.items()})

    return run


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
