"""Injected faults are each counted exactly by the gate and the checks."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from margincraft.operators import quality, staging
from margincraft.operators.star import Warehouse
from margincraft.plans import jobs, staging_load
from margincraft.sources import storage
from margincraft.sources.specs import SOURCES
from tests.fixtures import LINES, ORDERS, T0, raw_tables


def _gate(spark, **kw):
    raw = raw_tables(spark, **kw)
    return {r["source"]: r for r in quality.union_all([staging_load.gate_source(df.count(), staging_load.current_rows(df, SOURCES[n]), n) for n, df in raw.items()]).collect()}


def test_clean_fixture_passes_the_gate(spark):
    assert all(r["accepted"] for r in _gate(spark).values())


def test_missing_order_date_refuses_the_load(spark):
    orders = [ORDERS[0][:2] + (None,) + ORDERS[0][3:]] + ORDERS[1:]
    g = _gate(spark, orders=orders)["orders"]
    assert (g["missing_dates"], g["accepted"]) == (1, False)


def test_missing_quantity_refuses_the_load(spark):
    lines = [LINES[0][:3] + (None,) + LINES[0][4:]] + LINES[1:]
    g = _gate(spark, order_lines=lines)["order_lines"]
    assert (g["missing_quantity"], g["accepted"]) == (1, False)


def test_missing_discount_is_kept_as_zero(spark):
    lines = [LINES[0][:5] + (None,) + LINES[0][6:]] + LINES[1:]
    g = _gate(spark, order_lines=lines)["order_lines"]
    assert (g["incomplete_rows"], g["accepted"]) == (0, True)
    staged = Warehouse(raw=raw_tables(spark, order_lines=lines)).stg_order_lines
    assert staged.where(F.col("order_line_id") == "L1").collect()[0]["discount_percent"] == D("0.00")


def test_missing_price_drops_the_row_and_counts_it(spark):
    lines = [LINES[0][:4] + (None,) + LINES[0][5:]] + LINES[1:]
    g = _gate(spark, order_lines=lines)["order_lines"]
    assert (g["incomplete_rows"], g["accepted"]) == (1, True)
    report = {(r["source"], r["reason"]): r["row_count"] for r in staging.quarantine_report(raw_tables(spark, order_lines=lines)).collect()}
    assert report[("order_lines", "incomplete")] == 1


def test_a_line_sent_three_times_is_one_duplicate_key(spark):
    lines = LINES + [LINES[0], LINES[0]]
    g = _gate(spark, order_lines=lines)["order_lines"]
    assert (g["rows_read"], g["duplicate_keys"], g["accepted"]) == (8, 0, True)  # copies only add to the rows read
    w = Warehouse(raw=raw_tables(spark, order_lines=lines))
    dup = {r["check_name"]: r["observed"] for r in quality.check_duplicate_keys(w.raw.order_lines, w.stg_order_lines, w.fact_sales).collect()}
    assert dup == {"duplicate_keys:raw_order_lines": 1, "duplicate_keys:stg_order_lines": 0, "duplicate_keys:fact_sales": 0}


def test_refused_load_writes_nothing_and_keeps_earlier_staging(spark, scratch):
    staging_load.load_staging_to(spark, raw_tables(spark), scratch)
    first = storage.current_snapshot(spark, scratch)
    assert first is not None
    conflicting = LINES + [LINES[0][:3] + (8,) + LINES[0][4:]]  # two versions extracted at the same time
    report = staging_load.load_staging_to(spark, raw_tables(spark, order_lines=conflicting), scratch)
    assert not all(r["accepted"] for r in report.collect())
    assert storage.current_snapshot(spark, scratch) == first
    assert spark.read.parquet(f"{first}/stg_order_lines").count() == 6


def test_superseded_versions_do_not_matter_to_the_gate(spark):
    older = LINES[0][:3] + (None,) + LINES[0][4:7] + (T0 - dt.timedelta(days=1),)
    g = _gate(spark, order_lines=LINES + [older])["order_lines"]
    assert (g["rows_read"], g["duplicate_keys"], g["missing_quantity"], g["accepted"]) == (7, 0, 0, True)


def test_rows_without_quantity_can_be_set_aside(spark, scratch):
    raw = raw_tables(spark, order_lines=LINES[1:] + [LINES[0][:3] + (None,) + LINES[0][4:]])
    refused = staging_load.load_staging_to(spark, raw, scratch).collect()
    assert storage.current_snapshot(spark, scratch) is None
    report = staging_load.load_staging_to(spark, raw, scratch, set_aside=True).collect()
    assert [r[:-1] for r in report] == [r[:-1] for r in refused] and all(r["accepted"] for r in report)
    folder = storage.current_snapshot(spark, scratch)
    assert "L1" not in {r["order_line_id"] for r in spark.read.parquet(f"{folder}/stg_order_lines").collect()}
    removed = spark.read.parquet(storage.current_snapshot(spark, f"{scratch}/removed")).collect()
    assert [(r["source"], r["reason"]) for r in removed] == [("order_lines", "missing quantity")] and '"L1"' in removed[0]["row_json"]


def test_unknown_product_drops_the_line_from_the_fact(spark):
    lines = LINES + [("L7", "O1", "ZZ", 1, D("5.00"), D("0"), D("1.00"), T0)]
    w = Warehouse(raw=raw_tables(spark, order_lines=lines))
    fk = {r["check_name"]: r["observed"] for r in quality.check_foreign_keys(
        w.stg_orders, w.stg_order_lines, w.stg_customers, w.stg_regions, w.stg_products,
        w.fact_sales, w.dim_date, w.dim_customer, w.dim_product, w.dim_region).collect()}
    assert fk["fk:order_lines.product_id"] == 1
    assert sum(fk.values()) == 1
    r = quality.check_fact_vs_staging(w.stg_order_lines, w.fact_sales).collect()[0]
    assert (r["observed"], r["staging_count"], r["fact_count"]) == (1, 7, 6)


def test_null_customer_on_an_order_is_a_null_key(spark):
    orders = ORDERS[:4] + [("O5", None, dt.date(2024, 2, 10), "R1", T0)]
    w = Warehouse(raw=raw_tables(spark, orders=orders))
    nulls = {r["check_name"]: r["observed"] for r in quality.check_null_keys(dict(w.raw.items()), w.fact_sales).collect()}
    assert nulls["null:orders.customer_id"] == 1
    assert sum(nulls.values()) == 1


def test_profit_tolerance_is_strictly_exceeded(spark):
    fact = Warehouse(raw=raw_tables(spark)).fact_sales
    off = lambda d: fact.withColumn(
        "gross_profit", F.when(F.col("order_line_id") == "L2", F.col("gross_profit") + F.lit(D(d))).otherwise(F.col("gross_profit"))
    )
    assert {r["check_name"]: r["observed"] for r in quality.check_profit_formulas(off("0.02")).collect()}["formula:gross_profit"] == 0
    assert {r["check_name"]: r["observed"] for r in quality.check_profit_formulas(off("0.03")).collect()}["formula:gross_profit"] == 1


def test_customer_missing_from_dimension_is_counted(spark):
    w = Warehouse(raw=raw_tables(spark))
    dim = w.dim_customer.where(F.col("customer_id") != "C4")
    cov = {r["check_name"]: r["observed"] for r in quality.check_dimension_coverage(
        w.stg_customers, w.stg_products, w.stg_regions, dim, w.dim_product, w.dim_region).collect()}
    assert cov == {"coverage:customers": 1, "coverage:products": 0, "coverage:regions": 0}


def test_source_files_missing_or_empty_fail(spark, scratch):
    paths = {name: os.path.join(scratch, name) for name in ("regions", "products", "customers", "orders", "order_lines")}
    for name, p in paths.items():
        raw_tables(spark).get(name).limit(0).write.parquet(p)  # schema only: passes
    os.makedirs(os.path.join(scratch, "empty"))
    open(os.path.join(scratch, "empty", "part-0"), "w").close()
    paths["orders"] = os.path.join(scratch, "empty")
    paths["regions"] = os.path.join(scratch, "missing")
    rows = {r["check_name"]: (r["observed"], r["passed"]) for r in quality.check_sources(spark, paths).collect()}
    assert rows["source_exists:products"] == (0, True)
    assert rows["source_exists:orders"] == (1, False)
    assert rows["source_exists:regions"] == (1, False)


def test_row_count_check_fails_empty_and_unreadable_tables(spark):
    w = Warehouse(raw=raw_tables(spark))
    tables = {t: w.table(t) for t in quality.WAREHOUSE_TABLES}
    tables["dim_date"] = tables["dim_date"].limit(0)
    tables["fact_sales"] = None
    rows = {r["check_name"]: (r["observed"], r["passed"]) for r in quality.table_row_counts(tables).collect()}
    assert rows["row_count:dim_date"] == (0, False)
    assert rows["row_count:fact_sales"] == (0, False)
    assert rows["row_count:stg_order_lines"] == (6, True)
