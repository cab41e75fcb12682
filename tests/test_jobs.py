"""Whole jobs: full reload, views, exports, CSV round trip, validation and point-in-time totals."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from margincraft.functions.lineage import materialize
from margincraft.operators import metrics
from margincraft.operators.star import Warehouse
from margincraft.plans import jobs, staging_load
from margincraft.sources import storage
from margincraft.sources.raw import read_raw_tables
from tests.fixtures import LINES, PRODUCTS, T0, raw_tables


def test_reload_twice_gives_same_counts_and_keeps_a_readable_snapshot(spark, scratch):
    raw = raw_tables(spark)
    first = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse_to(spark, raw, scratch).collect()}
    snap1 = storage.current_snapshot(spark, scratch)
    second = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse_to(spark, raw, scratch).collect()}
    snap2 = storage.current_snapshot(spark, scratch)
    assert first == second and snap1 != snap2
    assert first["fact_sales"] == 6 and first["dim_date"] == 5 and first["stg_orders"] == 5
    w = jobs.open_warehouse(spark, scratch)
    assert w.fact_sales.count() == 6
    # an uncommitted (stopped) snapshot folder is ignored by readers
    spark.range(1).write.parquet(f"{scratch}/{storage.new_snapshot_name()}/stg_regions")
    assert storage.current_snapshot(spark, scratch) == snap2


def test_reload_refuses_duplicate_staged_keys(spark, scratch):
    products = PRODUCTS + [("A", "Other widget", "Tools", D("1.00"), D("2.00"))]  # same id, other values
    try:
        jobs.refresh_warehouse_to(spark, raw_tables(spark, products=products), scratch)
        raised = False
    except jobs.WarehouseLoadError:
        raised = True
    assert raised and storage.current_snapshot(spark, scratch) is None


def test_views_read_the_stored_warehouse(spark, scratch):
    jobs.refresh_warehouse_to(spark, raw_tables(spark), scratch)
    jobs.publish_warehouse_views(spark, scratch)
    jobs.publish_warehouse_views(spark, scratch)  # publishing again replaces the views
    assert spark.table("vw_metric_sales_monthly").count() == 4
    assert spark.table("mart_loss_making_products_monthly").count() == 4
    assert len(spark.table("mart_monthly_trends").columns) == 26


def test_export_parquet_and_csv_read_back(spark, scratch):
    w = Warehouse(raw=raw_tables(spark))
    for fmt in ("parquet", "csv"):
        rows = jobs.export_marts_to(w, f"{scratch}/{fmt}", fmt).collect()
        assert len(rows) == 7
        assert all(r["rows_written"] == r["rows_read_back"] for r in rows)
    again = jobs.export_marts_to(w, f"{scratch}/parquet", "parquet").collect()
    assert all(r["rows_written"] == r["rows_read_back"] for r in again)


def test_a_table_written_by_order_is_grouped_without_a_shuffle(spark):
    rows = materialize(spark.range(100).selectExpr("id", "id % 7 AS order_id", "id % 2 AS product"), together="order_id")
    grouped = rows.groupBy("product", "order_id").count()
    assert grouped.count() == 14 and "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("margincraft_")]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # made-up names with spaces, commas, quotes, line breaks and accents
    products = PRODUCTS + [
        ("P1", '  Lamp, "large"  ', "Home ", D("2.00"), D("3.00")),
        ("P2", "Two\nlines", "Kitchen", None, D("3.00")),
        ("P3", "", "Ünïcode", D("0.10"), D("0.20")),
    ]
    lines = LINES + [LINES[0]]
    rows = {
        r["table_name"]: r
        for r in jobs.csv_round_trip_to(spark, raw_tables(spark, products=products, order_lines=lines), scratch).collect()
    }
    assert rows["retail_products"]["rows_read"] == 6 and rows["retail_order_lines"]["rows_read"] == 7
    assert all(r["mismatched_rows"] == 0 and r["rows_written"] == r["rows_read"] for r in rows.values())


def test_validation_report_has_every_check_and_an_overall_row(spark, sf_small):
    rows = jobs.validation_report(spark, sf_small).collect()
    names = [r["check_name"] for r in rows]
    assert len(rows) == 53 and names[-1] == "overall"
    failed = sum(1 for r in rows[:-1] if not r["passed"])
    assert rows[-1]["observed"] == failed and rows[-1]["passed"] == (failed == 0)


def test_as_of_after_the_last_extraction_equals_the_current_totals(spark, sf_small):
    now = jobs.sales_monthly_as_of(spark, sf_small, "2100-01-01 00:00:00")
    current = metrics.sales_monthly(Warehouse(raw=read_raw_tables(spark, sf_small)).fact_sales)
    cols = current.columns
    assert sorted(map(tuple, now.select(cols).collect())) == sorted(map(tuple, current.collect()))


def test_as_of_ignores_later_versions(spark):
    raw = raw_tables(spark, order_lines=LINES + [LINES[0][:3] + (9,) + LINES[0][4:7] + (dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),)])
    past = jobs.as_of_extracts(raw, "2024-05-01 00:00:00")
    assert past.order_lines.where(F.col("order_line_id") == "L1").collect()[0]["quantity"] == 1
    assert past.order_lines.count() == 6 and T0 < dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_quarantined_rows_are_written_with_their_reason(spark, scratch):
    lines = LINES + [LINES[0], LINES[1][:4] + (None,) + LINES[1][5:7] + (dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc),)]
    counts = {(r["source"], r["reason"]): r["row_count"] for r in jobs.quarantine_to(spark, raw_tables(spark, order_lines=lines), scratch).collect()}
    assert counts[("order_lines", "duplicate")] == 2 and counts[("order_lines", "incomplete")] == 1
    written = spark.read.parquet(storage.current_snapshot(spark, scratch))
    got = sorted((r["source"], r["reason"], r["record_key"], r["copies"]) for r in written.collect())
    assert got == [("order_lines", "duplicate", "L1", 1), ("order_lines", "duplicate", "L2", 1), ("order_lines", "incomplete", "L2", 1)]


def test_quarantine_collapses_many_copies_of_one_row(spark, scratch):
    lines = LINES + [LINES[2]] * 40  # one line re-sent forty times (made-up)
    jobs.quarantine_to(spark, raw_tables(spark, order_lines=lines), scratch)
    written = spark.read.parquet(storage.current_snapshot(spark, scratch)).collect()
    assert [(r["record_key"], r["reason"], r["copies"]) for r in written] == [("L3", "duplicate", 40)]


def test_written_quarantine_adds_up_to_the_report(spark, odd):
    from margincraft.operators import staging

    raw = read_raw_tables(spark, odd)
    report = {(r["source"], r["reason"]): r["row_count"] for r in staging.quarantine_report(raw).collect()}
    written = staging.quarantined_rows(raw).groupBy("source", "reason").agg(F.sum("copies").alias("n")).collect()
    got = {(r["source"], r["reason"]): r["n"] for r in written}
    assert {k: v for k, v in report.items() if v} == got


def test_csv_load_refuses_impossible_dates_and_fractional_quantities(spark, scratch):
    import pytest

    from margincraft.sources.csv import SourceLoadError, load_source_csv, write_csv

    # made-up extract text: an impossible date, a fractional and a whole-valued decimal quantity
    orders = spark.createDataFrame(
        [("O1", "C1", "2023-02-30", "R1", "2024-03-01T12:00:00Z"), ("O2", "C1", "2023-02-28", "R1", "2024-03-01T12:00:00Z")],
        "order_id string, customer_id string, order_date string, region_id string, extracted_at string",
    )
    write_csv(orders, f"{scratch}/orders")
    with pytest.raises(SourceLoadError, match="order_date"):
        load_source_csv(spark, f"{scratch}/orders", "orders")
    lines = spark.createDataFrame(
        [("L1", "O1", "A", "2.0", "1.05", "", "1.00", "2024-03-01T12:00:00Z"),
         ("L2", "O1", "B", "2.5", "1.05", "10", "1.00", "2024-03-01T12:00:00Z")],
        "order_line_id string, order_id string, product_id string, quantity string, unit_price string, "
        "discount_percent string, unit_cost string, extracted_at string",
    )
    write_csv(lines.select("unit_cost", *[c for c in lines.columns if c != "unit_cost"]), f"{scratch}/lines")  # columns reordered
    with pytest.raises(SourceLoadError, match="quantity"):
        load_source_csv(spark, f"{scratch}/lines", "order_lines")
    write_csv(lines.where(F.col("order_line_id") == "L1"), f"{scratch}/lines_ok")
    row = load_source_csv(spark, f"{scratch}/lines_ok", "order_lines").collect()[0]
    assert (row["quantity"], row["discount_percent"], row["unit_price"]) == (2, None, D("1.05"))


def test_staging_load_from_csv_extracts_equals_the_parquet_load(spark, scratch, sf_small):
    raw = read_raw_tables(spark, sf_small)
    jobs.csv_round_trip_to(spark, raw, f"{scratch}/csv")
    from_csv = staging_load.load_staging_to(spark, jobs.read_csv_extracts(spark, f"{scratch}/csv"), f"{scratch}/a").collect()
    from_parquet = staging_load.load_staging_to(spark, raw, f"{scratch}/b").collect()
    assert sorted(map(tuple, from_csv)) == sorted(map(tuple, from_parquet))


def test_checks_report_a_missing_source_and_go_on(spark, scratch):
    whole, partial = f"{scratch}/whole", f"{scratch}/partial"
    for name, df in raw_tables(spark).items():
        for folder in (whole, partial) if name != "regions" else (whole,):
            df.write.parquet(f"{folder}/retail_{name}.parquet")
    expected = {r["check_name"] for r in jobs.validation_report(spark, whole).collect()}
    found = {r["check_name"]: r["passed"] for r in jobs.validation_report(spark, partial).collect()}
    assert set(found) == expected and len(found) == 53
    assert not found["source_exists:retail_regions" if "source_exists:retail_regions" in found else "source_exists:regions"]
    assert not found["row_count:stg_regions"] and not found["overall"]
    assert jobs.run_validation(spark, partial, f"{scratch}/report") == 1
    assert spark.read.parquet(f"{scratch}/report").count() == 53


def test_staging_writes_what_it_removes(spark, scratch):
    bad = list(LINES) + [("L99",) + LINES[0][1:3] + (None,) + LINES[0][4:]]
    raw_tables(spark, order_lines=bad).order_lines.write.parquet(f"{scratch}/in/retail_order_lines.parquet")
    staged = jobs.stage_order_lines(spark, f"{scratch}/in", f"{scratch}/out")
    assert "L99" not in {r["order_line_id"] for r in staged.collect()}
    removed = spark.read.option("recursiveFileLookup", "false").parquet(f"{scratch}/out/*").where("reason = 'incomplete'")
    assert removed.count() >= 1


def test_large_csv_files_are_split_unless_values_have_several_lines(spark, scratch):
    from margincraft.sources.csv import read_csv_text, write_csv

    few = spark.range(20000).selectExpr("cast(id as string) as k", "concat(' \"', id, '\", a') as v").coalesce(1)
    write_csv(few, f"{scratch}/lines")
    write_csv(few.selectExpr("k", "concat(v, '\\n', k) as v").coalesce(1), f"{scratch}/longer")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines, longer = (read_csv_text(spark, f"{scratch}/{name}") for name in ("lines", "longer"))
        assert lines.rdd.getNumPartitions() > 4
        assert lines.exceptAll(few).isEmpty() and lines.count() == 20000
        assert longer.where("v = concat(' \"', k, '\", a\\n', k)").count() == longer.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
