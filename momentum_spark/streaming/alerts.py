"""The change alert as a stream over snapshot readings.

Readings land as files; each micro-batch (inside ``foreachBatch``):

1. appends the batch's distinct readings that the readings table lacks
   (so a replayed batch adds nothing),
2. re-evaluates change points only where they can have moved: for each
   fund in the batch, from its earliest new reading onward; what came
   before is known from the fund's last change point,
3. appends the change points found there that were not emitted before.

A fund's readings are ordered by pull_timestamp, then return descending
with NULL last; a reading is emitted when it is the fund's first or its
return differs from the previous one (exact, NULL equal to NULL).  With
readings arriving in time order, the emitted rows are exactly the change
points of the whole history, whatever the batch boundaries.  A batch reads
the stored readings of the span it covers and older change points, of which
there are few, but no older readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from momentum_spark.functions.dates import wall_clock
from momentum_spark.jobs.warehouse import Warehouse, insert_absent
from momentum_spark.operators.snapshots import distinct_readings
from momentum_spark.session import checkpoint_root
from momentum_spark.sources.schemas import SNAPSHOTS

# Landed files that one batch takes at most.
FILES_PER_BATCH = 1000
READING_KEYS = ["etf", "pull_timestamp", "return"]
CHANGES = T.StructType(
    [
        *SNAPSHOTS.fields,
        T.StructField("previous_return", T.DoubleType()),
        T.StructField("is_first", T.BooleanType()),
    ]
)

CHANGE_LOG = T.StructType([*CHANGES.fields, T.StructField("version", T.LongType()), T.StructField("valid", T.BooleanType())])


def snapshot_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed snapshot files as a stream with the declared schema."""
    return (
        spark.readStream.schema(SNAPSHOTS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def span_changes(readings: DataFrame, new: DataFrame) -> DataFrame:
    """Change points among each touched fund's readings from just before its earliest new one."""
    lo = new.groupBy("etf").agg(F.min("pull_timestamp").alias("lo"))
    with_lo = readings.join(lo, "etf")
    prev = with_lo.where(F.col("pull_timestamp") < F.col("lo")).groupBy("etf").agg(
        F.max("pull_timestamp").alias("prev_ts")
    )
    span = with_lo.join(prev, "etf", "left").where(
        F.col("pull_timestamp") >= F.coalesce(F.col("prev_ts"), F.col("lo"))
    )
    order = Window.partitionBy("etf").orderBy(F.col("pull_timestamp").asc(), F.col("return").desc_nulls_last())
    return (
        span.withColumn("previous_return", F.lag("return").over(order))
        .withColumn("is_first", (F.row_number().over(order) == 1) & F.col("prev_ts").isNull())
        .withColumn("is_span_head", F.row_number().over(order) == 1)
        .where(F.col("pull_timestamp") >= F.col("lo"))
        .where(F.col("is_first") | (~F.col("is_span_head") & ~F.col("return").eqNullSafe(F.col("previous_return"))))
        .select("etf", "pull_timestamp", "return", "previous_return", "is_first")
    )


def current_changes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The change points that hold now: the newest version of each, without withdrawn ones."""
    log = wh.read(spark, "changes", CHANGE_LOG)
    newest = log.groupBy(*READING_KEYS).agg(F.max_by(F.struct("previous_return", "is_first", "valid"), "version").alias("v"))
    return newest.where("v.valid").select(*READING_KEYS, "v.previous_return", "v.is_first")


def process_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Store one batch's readings and log how they alter the change points.

    From each fund's earliest reading in the batch on, the change points are
    worked out anew and compared with those that hold.  Differences are
    appended: new and altered ones, and withdrawals of those that a late
    reading explains away.  Replaying a batch finds no difference.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    readings = distinct_readings(batch).checkpoint(eager=True)
    # Stored keys a batch can match are no older than its earliest reading;
    # as a literal, that bound reaches the scans of both tables.
    earliest = readings.agg(F.min("pull_timestamp")).first()[0]
    if earliest is None:
        return
    recent = F.col("pull_timestamp") >= wall_clock(earliest)
    insert_absent(wh, readings, "readings", READING_KEYS, SNAPSHOTS, present_filter=recent)
    # A fund's return stays the same from one change point to the next, so they stand for all older readings.
    older = current_changes(spark, wh).where(~recent).select(*SNAPSHOTS.names)
    known = wh.read(spark, "readings", SNAPSHOTS).where(recent).unionByName(older)
    changes = span_changes(known, readings).select(*CHANGES.names)
    since = readings.groupBy("etf").agg(F.min("pull_timestamp").alias("since"))
    held = current_changes(spark, wh).where(recent).join(since, "etf").where("pull_timestamp >= since").select(*CHANGES.names)
    sides = changes.withColumn("side", F.lit(1)).unionByName(held.withColumn("side", F.lit(-1)))
    altered = sides.groupBy(*CHANGES.names).agg(F.sum("side").alias("side")).where("side != 0").checkpoint(eager=True)
    # An altered change point is both gone in its old form and there in its new one; the new one counts.
    log = altered.groupBy(*READING_KEYS).agg(F.max_by(F.struct("previous_return", "is_first", "side"), "side").alias("v"))
    version = (wh.read(spark, "changes", CHANGE_LOG).agg(F.max("version")).first()[0] or 0) + 1
    log = log.select(*READING_KEYS, "v.previous_return", "v.is_first", F.lit(version).cast("long").alias("version"), (F.col("v.side") > 0).alias("valid"))
    wh.append(log, "changes", CHANGE_LOG)


def start_change_alert(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the change-alert stream; with ``available_now`` it stops when the landing is drained."""
    checkpoint_root(spark)
    writer = (
        snapshot_stream(spark, landing_dir, file_glob, files_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(wh, df))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
