"""Snapshot folders with atomic commit, on any Hadoop-compatible file system.

A job writes a complete new snapshot folder under a table root and only then creates an empty
``_COMMITTED`` marker inside it.  Readers take the newest committed snapshot, so a stopped job
leaves the previous complete snapshot readable, and a rerun simply writes a fresh one.  Nothing is
ever deleted or renamed over: older snapshots stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from margincraft.functions.lineage import shared_dir

COMMITTED = "_COMMITTED"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_snapshot_name(prefix: str = "snapshot") -> str:
    """A name that sorts after every earlier snapshot of the same prefix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a completely written snapshot folder as committed (an empty marker file)."""
    p, fs = _path(spark, f"{folder}/{COMMITTED}")
    fs.create(p, False).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMMITTED}")


def committed_snapshots(spark: SparkSession, root: str, prefix: str = "snapshot") -> list[str]:
    """Committed snapshot folders under ``root``, oldest first."""
    names = [n for n in list_children(spark, root) if n.startswith(prefix + "-")]
    return [f"{root}/{n}" for n in names if is_committed(spark, f"{root}/{n}")]


def current_snapshot(spark: SparkSession, root: str, prefix: str = "snapshot") -> str | None:
    """The newest committed snapshot folder under ``root``, or None before the first commit."""
    names = [n for n in list_children(spark, root) if n.startswith(prefix + "-")]
    for name in reversed(names):  # newest first; stop at the first committed one
        if is_committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` in the cluster's shared storage (``spark.checkpoint.dir``)."""
    return f"{shared_dir(spark)}/margincraft-jobs/{new_snapshot_name(job)}"
