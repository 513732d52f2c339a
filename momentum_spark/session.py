"""Spark session settings and the shared working folder.

Jobs that write tables put them under a run folder inside the folder that
the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so written tables and checkpoints survive a lost executor.
A local session without that setting gets a fresh temporary folder; a
cluster session without it is an error, because a machine-local folder
would not be visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every session of this library relies on.  UTC keeps
# timestamps and dates identical across machines; AQE re-plans joins at run
# time (broadcast only when the measured side is under the threshold,
# otherwise a sort-merge join) and splits skewed join partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "momentum", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-modifiable settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder,
    which is then also used for ``DataFrame.checkpoint``.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(spark.sparkContext))
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="momentum-")
        _LOCAL_ROOTS[id(spark.sparkContext)] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


# Fallback roots of local sessions that had no spark.checkpoint.dir.
_LOCAL_ROOTS: dict[int, str] = {}


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job, under the shared root; Spark's first write creates it."""
    return os.path.join(checkpoint_root(spark), "momentum-runs", f"{name}-{uuid.uuid4().hex[:12]}")
