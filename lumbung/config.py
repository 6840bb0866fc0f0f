"""Where jobs keep their tables and checkpoints.

On a cluster the shared folder is the one named by `spark.checkpoint.dir`. Only a
local session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

from lumbung.sources.store import TableStore

# Load stamps used by the runnable jobs when none is passed: the first load and a
# second, later load of a two-run incremental job.
DEFAULT_LOADED_AT = _dt.datetime(2026, 8, 1, 0, 0, 0)
SECOND_LOADED_AT = _dt.datetime(2026, 8, 2, 0, 0, 0)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new temporary folder only in local mode."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    folder = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lumbung-")
    if sc is not None:
        sc.setCheckpointDir(folder)
    else:
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh warehouse for one run of a job, under the shared folder."""
    return TableStore(spark, f"{shared_folder(spark)}/warehouse/{label}-{uuid.uuid4().hex[:12]}")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's files (stream checkpoints, staged drops)."""
    return f"{shared_folder(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
