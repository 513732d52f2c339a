"""Streams: several batches and a restart give the batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from momentum_spark.jobs.warehouse import Warehouse
from momentum_spark.plans.snapshots import snapshot_change_points
from momentum_spark.sources.tables import table_path
from momentum_spark.streaming.alerts import current_changes, start_change_alert
from tests.conftest import assert_same_rows, data_dir, rows_of


def land_in_chunks(source: str, column: str, chunks: int, folder: str) -> list[str]:
    """Split a table by a time column into ``chunks`` files, oldest first, with rising file times."""
    table = pq.read_table(source)
    days = pc.unique(pc.cast(table[column], "date32")).sort()
    cut = [days[i * len(days) // chunks] for i in range(1, chunks)]
    files = []
    bounds = [None, *cut, None]
    for i in range(chunks):
        key = pc.cast(table[column], "date32")
        mask = None
        if bounds[i] is not None:
            mask = pc.greater_equal(key, bounds[i])
        if bounds[i + 1] is not None:
            upper = pc.less(key, bounds[i + 1])
            mask = upper if mask is None else pc.and_(mask, upper)
        part = table if mask is None else table.filter(mask)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        files.append(path)
        pq.write_table(part, path)
    return files


def publish(files: list[str], folder: str, base_time: int) -> None:
    """Move staged files into the landing folder with rising modification times."""
    for i, f in enumerate(files):
        target = os.path.join(folder, os.path.basename(f))
        os.replace(f, target)
        os.utime(target, (base_time + i, base_time + i))


def test_change_alert_stream_in_batches_with_restart(spark):
    d = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="alert-test-")
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged), os.makedirs(landing)
    files = land_in_chunks(table_path(d, "return_snapshots"), "pull_timestamp", 5, staged)
    wh = Warehouse(os.path.join(scratch, "warehouse"))
    checkpoint = os.path.join(scratch, "checkpoint")
    publish(files[:2], landing, 1_000_000)
    start_change_alert(spark, wh, landing, checkpoint, files_per_batch=1).awaitTermination()
    publish(files[2:], landing, 2_000_000)
    start_change_alert(spark, wh, landing, checkpoint, files_per_batch=1).awaitTermination()
    got = rows_of(current_changes(spark, wh))
    assert_same_rows(got, rows_of(snapshot_change_points(spark, d)))
