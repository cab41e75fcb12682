"""The nightly load: a new warehouse is built beside the current one and released only if it passes its checks.

Readers take the newest committed snapshot (:func:`margincraft.plans.jobs.open_warehouse`).  A candidate is a
snapshot that is not committed yet, so nobody reads it while it is built and checked, and the commit switches
all ten tables at once.  A refused candidate, or one whose load was stopped, is never committed: the current
warehouse stays whole, and the next load starts a new candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from margincraft.operators.star import Warehouse
from margincraft.plans import jobs
from margincraft.plans.stored_checks import RELEASE_CHECKS, check_stored_warehouse
from margincraft.sources import storage
from margincraft.sources.raw import RawTables


@dataclass(frozen=True)
class Release:
    """The outcome of one load."""

    failed_checks: int
    released: bool
    #: Parquet table with each check's result, kept for refused loads too.
    report: str


def build_candidate(spark: SparkSession, raw: RawTables, root: str) -> str:
    """Write the ten tables of a new warehouse under ``root``, unseen by readers; returns their folder."""
    folder = f"{root}/{storage.new_snapshot_name()}"
    jobs.write_warehouse(Warehouse(raw=raw), folder)
    return folder


def release_candidate(spark: SparkSession, folder: str) -> Release:
    """Check the tables in ``folder`` as they are stored, keep the results, and make them current if all checks pass.

    All checks are made even after failures.  Their results are stored beside the snapshots, in
    ``checks/<snapshot>``, before the switch.
    """
    root, _, name = folder.rpartition("/")
    report = f"{root}/checks/{name}"
    check_stored_warehouse(spark, folder, RELEASE_CHECKS).coalesce(1).write.mode("error").parquet(report)
    failed = spark.read.parquet(report).where("check_name = 'overall'").first()["observed"]
    if failed == 0:
        storage.commit(spark, folder)
    return Release(failed, failed == 0, report)


def load_and_release(spark: SparkSession, raw: RawTables, root: str) -> Release:
    """The whole load of the extracts ``raw`` into the warehouse under ``root``."""
    return release_candidate(spark, build_candidate(spark, raw, root))
