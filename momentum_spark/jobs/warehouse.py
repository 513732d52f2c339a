"""Where the jobs keep their tables.

A :class:`Warehouse` is a folder of Parquet tables, one sub-folder per
table, in a location every executor can read (the shared folder named by
``spark.checkpoint.dir`` or a path the caller gives).  A table may also
have *base* locations: Parquet data that already exists elsewhere, for
example the stored price history.  Reading a table reads its base and its
own folder together; writing only ever appends to its own folder.  The
stored history is therefore never copied or rewritten: an insert-only merge
adds a few new files per run.

Every write is one Spark job whose files appear when it commits, so a failed
or lost task leaves nothing behind that a reader sees.  Jobs that must not repeat rows (merges, reports) anti-join
against what the table already holds before appending, which makes a rerun
or a retry of the same batch a no-op.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momentum_spark.session import checkpoint_root, work_dir
from momentum_spark.sources.schemas import JOB_TABLES, TABLES
from momentum_spark.sources.tables import table_path


ALL_TABLES = {**TABLES, **JOB_TABLES}


class RejectedBatch(ValueError):
    """A batch held rows that do not fit the target table; nothing was written."""


@dataclass
class Warehouse:
    """Tables under ``root``, each optionally stacked on read-only base data."""

    root: str
    base: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def over_data_dir(cls, spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...]) -> Warehouse:
        """A new run folder whose ``tables`` start from those stored in ``data_dir``."""
        return cls(work_dir(spark, name), {t: [table_path(data_dir, t)] for t in tables})

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _own_parts(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows: base data plus everything appended; empty when absent."""
        schema = schema or ALL_TABLES[name]
        frames = [spark.read.schema(schema).parquet(*self.base[name])] if self.base.get(name) else []
        own = self._own_parts(spark, name, schema)
        if own is not None:
            frames.append(own)
        if not frames:
            return spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def create_if_absent(self, spark: SparkSession, name: str, schema: T.StructType) -> None:
        """Create an empty table; an existing table is left as it is (and no job runs)."""
        if self._own_parts(spark, name, schema) is None:
            spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(name))

    def append(self, rows: DataFrame, name: str, schema: T.StructType | None = None, checked: bool = False) -> None:
        """Append ``rows`` after checking every row fits ``schema``.

        The check runs before anything is written; one bad row rejects the
        whole batch with :class:`RejectedBatch`.  ``checked=True`` skips it
        for rows that already went through :func:`conform`.
        """
        schema = schema or ALL_TABLES[name]
        typed = rows if checked else conform(rows, schema)
        self.create_if_absent(spark_of(rows), name, schema)
        typed.write.mode("append").parquet(self.path(name))

    def replace(self, rows: DataFrame, name: str, run_id: str, schema: T.StructType) -> DataFrame:
        """Write what a run puts in place of a table's former rows (such as staging), and read it back.

        Every attempt writes a folder of its own and reads only that one, so
        neither an earlier run nor a failed attempt of this one leaves rows
        behind that count.
        """
        path = os.path.join(self.root, f"{name}@{run_id}-{uuid.uuid4().hex[:12]}")
        conform(rows, schema).write.parquet(path)
        return spark_of(rows).read.schema(schema).parquet(path)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` cast to ``schema``; raise :class:`RejectedBatch` if any row does not fit.

    A row does not fit when a column the schema declares non-nullable is
    NULL, or when a value does not survive the cast to the declared type
    (the cast gives NULL for a non-NULL value, or changes it).  Columns
    whose type already matches, and whose NULL rule the frame's own schema
    guarantees, need no check; when no column needs one the batch is not
    scanned at all.
    """
    missing = [f.name for f in schema.fields if f.name not in rows.columns]
    if missing:
        raise RejectedBatch(f"batch lacks columns {missing}")
    have = {f.name: f for f in rows.schema.fields}
    bad = None
    cast_cols = []
    for f in schema.fields:
        src = F.col(f.name)
        same_type = have[f.name].dataType == f.dataType
        cast = src if same_type else src.try_cast(f.dataType)
        cast_cols.append(cast.alias(f.name))
        checks = []
        if not f.nullable and have[f.name].nullable:
            checks.append(src.isNull())
        if not same_type:
            # A value fits if it comes back unchanged, so an integer fits a double column.
            back = cast.try_cast(have[f.name].dataType)
            checks.append(src.isNotNull() & (cast.isNull() | ~back.eqNullSafe(src)))
        for c in checks:
            bad = c if bad is None else bad | c
    if bad is not None and rows.where(bad).limit(1).count():
        raise RejectedBatch("batch holds rows that do not fit the table schema; nothing was written")
    return rows.select(*cast_cols)


def insert_absent(
    warehouse: Warehouse,
    rows: DataFrame,
    name: str,
    keys: list[str],
    schema: T.StructType | None = None,
    present_filter: Column | None = None,
    returning: bool = False,
) -> DataFrame | None:
    """Append the rows whose ``keys`` the table does not hold yet.

    Whole key groups are inserted or skipped, so a report (all rows of one
    basket and month) is written once however often it is offered.

    ``present_filter`` narrows the table's keys that can match (for example
    to the dates a batch covers); it is pushed into the Parquet scan so a
    large table is not read whole.

    By default the anti-join and the append run as one Spark job.  With
    ``returning=True`` the new rows are first checkpointed (in the shared
    checkpoint folder) and returned, so the caller sees exactly what was
    written even after the table has grown.
    """
    spark = spark_of(rows)
    schema = schema or ALL_TABLES[name]
    present = warehouse.read(spark, name, schema)
    if present_filter is not None:
        present = present.where(present_filter)
    held = present.select(*(F.col(k).alias(f"_held_{k}") for k in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
    fresh = rows.join(held, same, "left_anti")
    if returning:
        checkpoint_root(spark)
        fresh = fresh.checkpoint(eager=True)
    fresh = conform(fresh, schema)
    warehouse.append(fresh, name, schema, checked=True)
    return fresh if returning else None
