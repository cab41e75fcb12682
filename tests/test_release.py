"""A new warehouse reaches readers only as a whole and only if it passes its checks."""

import pytest
from pyspark.sql import functions as F

from margincraft.plans import jobs, release
from margincraft.sources import storage
from tests.fixtures import LINES, raw_tables


def seen_by_readers(spark, root):
    return {t: sorted(map(str, jobs.open_warehouse(spark, root).table(t).collect())) for t in ("stg_order_lines", "dim_date", "fact_sales")}


def test_refused_and_stopped_loads_change_nothing(spark, scratch, monkeypatch):
    root = f"{scratch}/w"
    first = release.load_and_release(spark, raw_tables(spark, order_lines=LINES[:4]), root)
    assert first.released and first.failed_checks == 0
    before = seen_by_readers(spark, root)
    assert len(before["fact_sales"]) == 4

    # deliberately damaged for the test: one table is missing and the profit of another no longer adds up
    built = release.build_candidate(spark, raw_tables(spark), root)
    assert seen_by_readers(spark, root) == before
    damaged = f"{root}/{storage.new_snapshot_name()}"
    for table in jobs.WAREHOUSE_TABLES:
        df = spark.read.parquet(f"{built}/{table}")
        if table == "fact_sales":
            df = df.withColumn("gross_profit", (F.col("gross_profit") + 1).cast("decimal(14,2)"))
        if table != "dim_region":
            df.write.parquet(f"{damaged}/{table}")
    refused = release.release_candidate(spark, damaged)
    results = {r["check_name"]: r["passed"] for r in spark.read.parquet(refused.report).collect()}
    assert not refused.released and refused.failed_checks == 3
    assert {name for name, passed in results.items() if not passed} == {"row_count:dim_region", "fk:fact.region_key", "formula:gross_profit", "overall"}
    assert len(results) == 27 and seen_by_readers(spark, root) == before

    with monkeypatch.context() as patch:
        patch.setattr(release, "check_stored_warehouse", lambda *_: 1 / 0)  # a load that stops at its checks
        with pytest.raises(ZeroDivisionError):
            release.load_and_release(spark, raw_tables(spark), root)
    assert seen_by_readers(spark, root) == before

    assert release.load_and_release(spark, raw_tables(spark), root).released
    assert len(seen_by_readers(spark, root)["fact_sales"]) == len(LINES)


def test_orphans_in_staging_refuse_nothing(spark, scratch):
    orphan = ("L9", "no such order", *LINES[0][2:])
    assert release.load_and_release(spark, raw_tables(spark, order_lines=[*LINES, orphan]), scratch).released
