"""Whole jobs: full reload, validation, view publishing, exports and reconciliation.

Jobs write tables, so each takes a target folder.  The ``(spark, source_dir)`` forms used by the
query catalog write into a fresh folder of the session's shared checkpoint storage.  Every table a
job writes goes into a new snapshot folder that is committed only when complete, so readers never
see a half-written warehouse.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margincraft.functions.calendar import utc_instant
from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.functions.lineage import materialize
from margincraft.operators import marts, metrics, quality, staging
from margincraft.operators.star import Warehouse
from margincraft.plans import queries as Q
from margincraft.sources import storage
from margincraft.sources.csv import load_source_csv, read_csv_text, write_csv
from margincraft.sources.raw import RawTables, conform, read_available_tables, read_raw_tables, read_source
from margincraft.sources.specs import SOURCES, STAGING_TABLES, WAREHOUSE_TABLES

def read_csv_extracts(spark: SparkSession, csv_dir: str) -> RawTables:
    """The five raw sources from CSV folders named by table, read by header name and typed.

    A source with values that do not fit their declared types is refused before anything loads.
    """
    return RawTables(**{name: load_source_csv(spark, f"{csv_dir}/{spec.table}", name) for name, spec in SOURCES.items()})


# Quarantine ------------------------------------------------------------------------------------


def quarantine_to(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Write every raw row staging removes, with source and reason, and return the counts.

    The rows go to a new committed snapshot under ``target``, partitioned by source and reason,
    each row kept whole as JSON next to its key.  Returns the ten-row count report.
    """
    folder = f"{target}/{storage.new_snapshot_name()}"
    staging.quarantined_rows(raw).write.mode("error").partitionBy("source", "reason").parquet(folder)
    storage.commit(spark, folder)
    return staging.quarantine_report(raw)


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rows staging removes from the extracts in ``source_dir`` to a fresh folder and count them."""
    return quarantine_to(spark, read_raw_tables(spark, source_dir), storage.job_folder(spark, "quarantine"))


def _staged_with_quarantine(spark: SparkSession, source_dir: str, source: str, root: str | None) -> DataFrame:
    folder = f"{root or storage.job_folder(spark, 'quarantine')}/{storage.new_snapshot_name(source)}"
    raw = read_source(spark, source_dir, source)
    staging.removed_rows(raw, source).write.mode("error").partitionBy("source", "reason").parquet(folder)
    storage.commit(spark, folder)
    return staging.stage_source(raw, source)


def stage_products(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Staged products; removed rows go with their reason to a new folder under ``quarantine``."""
    return _staged_with_quarantine(spark, source_dir, "products", quarantine)


def stage_customers(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Staged customers; removed rows go with their reason to a new folder under ``quarantine``."""
    return _staged_with_quarantine(spark, source_dir, "customers", quarantine)


def stage_orders(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Staged order headers; removed rows go with their reason to a new folder under ``quarantine``."""
    return _staged_with_quarantine(spark, source_dir, "orders", quarantine)


def stage_order_lines(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Staged order lines; removed rows go with their reason to a new folder under ``quarantine``."""
    return _staged_with_quarantine(spark, source_dir, "order_lines", quarantine)


# Full reload -----------------------------------------------------------------------------------


class WarehouseLoadError(RuntimeError):
    """The staged data breaks a key rule, so the warehouse was left untouched."""


KEYS = {
    "stg_regions": "region_id",
    "stg_products": "product_id",
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_order_lines": "order_line_id",
}


def staged_key_problems(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Per staging table: (duplicated keys, null keys); empty when all keys are unique and filled."""
    problems = {}
    for table, key in KEYS.items():
        row = (
            tables[table]
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).alias("d"), F.count_if(F.col(key).isNull()).alias("z"))
            .collect()[0]
        )
        if row["d"] or row["z"]:
            problems[table] = (row["d"], row["z"])
    return problems


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def write_warehouse(w: Warehouse, folder: str) -> Warehouse:
    """Write the ten tables into ``folder``; each layer is built from the written layer below.

    Staged keys are checked on the written staging tables before any dimension is built; the
    folder is not committed, so a refused load is never read.
    """
    staged = {t: _write_table(w.table(t), f"{folder}/{t}") for t in STAGING_TABLES}
    problems = staged_key_problems(staged)
    if problems:
        raise WarehouseLoadError(f"staged keys are duplicated or null: {problems}")
    w2 = Warehouse.from_tables(staged)
    dims = {t: _write_table(w2.table(t), f"{folder}/{t}") for t in ("dim_region", "dim_product", "dim_customer", "dim_date")}
    w3 = Warehouse.from_tables({**staged, **dims})
    fact = _write_table(w3.fact_sales, f"{folder}/fact_sales")
    return Warehouse.from_tables({**staged, **dims, "fact_sales": fact})


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The current committed warehouse snapshot under ``root``."""
    folder = storage.current_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    return Warehouse.from_tables({t: spark.read.parquet(f"{folder}/{t}") for t in WAREHOUSE_TABLES})


def refresh_warehouse_to(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Rebuild all ten tables from the raw extracts as a new committed snapshot under ``root``.

    Staged keys are checked before any table is replaced: the new snapshot only becomes current
    when committed, so until then (and after a refusal or a stop) the previous one stays current;
    a rerun starts a fresh snapshot.  Returns (table_name, row_count) for the ten written tables.
    """
    w = Warehouse(raw=raw)
    folder = f"{root}/{storage.new_snapshot_name()}"
    written = write_warehouse(w, folder)
    counts = [(t, written.table(t).count()) for t in WAREHOUSE_TABLES]
    storage.commit(spark, folder)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the extracts in ``source_dir`` into a fresh warehouse folder."""
    return refresh_warehouse_to(spark, read_raw_tables(spark, source_dir), storage.job_folder(spark, "warehouse"))


# Views -----------------------------------------------------------------------------------------

VIEW_NAMES = {
    "vw_metric_sales_monthly": "sales_monthly",
    "vw_metric_revenue": "revenue_monthly",
    "vw_metric_profit_margin": "profit_margin_monthly",
    "vw_metric_aov": "aov_monthly",
    "vw_metric_mom_growth": "mom_growth",
    "vw_metric_yoy_growth": "yoy_growth",
    "mart_product_profitability": "product_profitability",
    "mart_region_profitability": "region_profitability",
    "mart_customer_profitability": "customer_profitability",
    "mart_discount_impact": "discount_impact",
    "mart_monthly_trends": "monthly_trends",
    "mart_loss_making_products": "loss_making_products",
    "mart_loss_making_products_monthly": "loss_making_products_monthly",
}


def mart_frames(w: Warehouse) -> dict[str, DataFrame]:
    """The thirteen metric and mart queries over one warehouse, keyed by query name."""
    monthly = metrics.sales_monthly(w.fact_sales)
    product_month = marts.product_profitability(w.fact_sales, w.dim_product)
    return {
        "sales_monthly": monthly,
        "revenue_monthly": metrics.revenue_monthly(monthly),
        "profit_margin_monthly": metrics.profit_margin_monthly(monthly),
        "aov_monthly": metrics.aov_monthly(monthly),
        "mom_growth": metrics.mom_growth(monthly),
        "yoy_growth": metrics.yoy_growth(monthly),
        "product_profitability": product_month,
        "region_profitability": marts.region_profitability(w.fact_sales, w.dim_region),
        "customer_profitability": marts.customer_profitability(w.fact_sales, w.dim_customer),
        "discount_impact": marts.discount_impact(w.fact_sales, w.dim_product),
        "monthly_trends": metrics.monthly_trends(monthly),
        "loss_making_products": marts.loss_making_products(w.fact_sales, w.dim_product),
        "loss_making_products_monthly": marts.loss_making_products_monthly(product_month),
    }


def publish_warehouse_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the thirteen views over the current stored warehouse, replacing earlier ones.

    The views read the warehouse's own tables.  To see a later reload too, query them through
    :class:`margincraft.plans.stored_views.StoredViews`.
    """
    frames = mart_frames(open_warehouse(spark, root))
    for view, query in VIEW_NAMES.items():
        frames[query].createOrReplaceTempView(view)
    return frames


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload a warehouse from ``source_dir``, publish the views and count each view's rows."""
    root = storage.job_folder(spark, "warehouse")
    refresh_warehouse_to(spark, read_raw_tables(spark, source_dir), root)
    publish_warehouse_views(spark, root)
    counts = [(view, spark.table(view).count()) for view in VIEW_NAMES]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


# Exports ---------------------------------------------------------------------------------------

EXPORTED_MARTS = (
    "product_profitability",
    "region_profitability",
    "customer_profitability",
    "discount_impact",
    "monthly_trends",
    "loss_making_products",
    "loss_making_products_monthly",
)


def export_marts_to(w: Warehouse, target: str, fmt: str = "parquet") -> DataFrame:
    """Write the seven marts to ``target/<mart>`` (replacing earlier files) and verify by reading back."""
    if fmt not in ("parquet", "csv"):
        raise ValueError("fmt must be 'parquet' or 'csv'")
    spark = w.fact_sales.sparkSession
    frames = mart_frames(w)
    product_month = materialize(frames["product_profitability"])  # two marts are made of it
    frames |= {"product_profitability": product_month, "loss_making_products_monthly": marts.loss_making_products_monthly(product_month)}
    rows = []
    for name in EXPORTED_MARTS:
        path = f"{target}/{name}"
        written = Observation()  # counts the rows while they are written
        df = frames[name].observe(written, F.count(F.lit(1)).alias("rows"))
        if fmt == "csv":
            write_csv(df, path)
            back = read_csv_text(spark, path)
        else:
            df.write.mode("overwrite").parquet(path)
            back = spark.read.parquet(path)
        rows.append((name, written.get["rows"], back.count()))
    return spark.createDataFrame(rows, "mart_name string, rows_written bigint, rows_read_back bigint")


def export_marts(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Export the marts of the extracts in ``source_dir`` to a fresh folder."""
    w = Q.warehouse(spark, source_dir)
    fact = materialize(w.fact_sales, together="order_id")  # most marts sum or count by order first
    w = Warehouse.from_tables({**{t: w.table(t) for t in WAREHOUSE_TABLES if t != "fact_sales"}, "fact_sales": fact})
    return export_marts_to(w, storage.job_folder(spark, "export"), fmt)


# CSV round trip --------------------------------------------------------------------------------


def mismatched_rows(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """Rows of ``original`` whose number of exact copies differs in ``read_back`` (one-row count).

    Empty strings count as null, as CSV keeps no difference between them.
    """
    columns = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in original.schema.fields
    ]
    sides = original.select(*columns, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        read_back.select(*columns, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    copies = sides.groupBy(*original.columns).agg(F.sum("__a").alias("a"), F.sum("__b").alias("b"))
    return copies.where("a <> b").agg(F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("mismatched_rows"))


def csv_round_trip_to(spark: SparkSession, raw: RawTables, target: str) -> DataFrame:
    """Write each raw table as CSV and read it back by header name with the declared types."""
    rows = []
    for name, df in raw.items():
        table = SOURCES[name].table
        path = f"{target}/{table}"
        write_csv(df, path)
        back = conform(read_csv_text(spark, path), SOURCES[name])
        mism = mismatched_rows(df, back).collect()[0][0]
        rows.append((table, df.count(), back.count(), mism))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, mismatched_rows bigint")


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    return csv_round_trip_to(spark, read_raw_tables(spark, source_dir), storage.job_folder(spark, "csv"))


# Validation ------------------------------------------------------------------------------------


def _check_families(spark: SparkSession, source_dir: str, w: Warehouse):
    raw = w.raw
    return [
        ("check_sources", lambda: quality.check_sources(spark, quality.source_paths(source_dir))),
        ("table_row_counts", lambda: quality.table_row_counts({t: w.table(t) for t in WAREHOUSE_TABLES})),
        ("check_duplicate_keys", lambda: quality.check_duplicate_keys(raw.order_lines, w.stg_order_lines, w.fact_sales)),
        ("check_null_keys", lambda: quality.check_null_keys(dict(raw.items()), w.fact_sales)),
        (
            "check_foreign_keys",
            lambda: quality.check_foreign_keys(
                w.stg_orders, w.stg_order_lines, w.stg_customers, w.stg_regions, w.stg_products,
                w.fact_sales, w.dim_date, w.dim_customer, w.dim_product, w.dim_region,
            ),
        ),
        ("check_profit_formulas", lambda: quality.check_profit_formulas(w.fact_sales)),
        (
            "check_fact_vs_staging",
            lambda: quality.check_fact_vs_staging(w.stg_order_lines, w.fact_sales).select("check_name", "observed", "passed"),
        ),
        (
            "check_dimension_coverage",
            lambda: quality.check_dimension_coverage(
                w.stg_customers, w.stg_products, w.stg_regions, w.dim_customer, w.dim_product, w.dim_region
            ),
        ),
        ("orders_without_lines", lambda: quality.orders_without_lines(w.stg_orders, w.stg_order_lines)),
    ]


def validation_rows(spark: SparkSession, source_dir: str) -> list[tuple]:
    """Run every check family; a failing or erroring family never stops the others.

    The warehouse tables are cached for the report (their lineage is short, so a lost executor
    only recomputes its part) and released at the end, so the check families do not each rebuild
    them.  A family that raises is reported as failed under each of its names.
    """
    w = Warehouse(raw=read_available_tables(spark, source_dir))
    cached: list[DataFrame] = []
    try:
        tables: dict[str, DataFrame] = {}
        for t in WAREHOUSE_TABLES:
            tables[t] = Warehouse.from_tables(tables, raw=w.raw).table(t).persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(tables[t])
        w = Warehouse.from_tables(tables, raw=w.raw)
    except Exception:
        pass  # keep the lazy warehouse; the families that need a broken table report the error
    rows: list[tuple] = []
    try:
        for family, build in _check_families(spark, source_dir, w):
            try:
                rows.extend(tuple(r) for r in build().collect())
            except Exception:
                rows.extend((name, None, False) for name in quality.CHECK_NAMES[family])
    finally:
        for df in cached:
            df.unpersist()
    failed = sum(1 for r in rows if not r[2])
    rows.append(("overall", failed, failed == 0))
    return rows


def write_validation_report(spark: SparkSession, source_dir: str, report_path: str) -> DataFrame:
    """Run every check on the extracts in ``source_dir`` and write the report as a Parquet table."""
    rows = validation_rows(spark, source_dir)
    spark.createDataFrame(rows, quality.CHECK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check's (check_name, observed, passed) plus an ``overall`` row, written to a fresh folder."""
    return write_validation_report(spark, source_dir, f"{storage.job_folder(spark, 'validation')}/report")


def run_validation(spark: SparkSession, source_dir: str, report_path: str) -> int:
    """Validation job: write the report as a Parquet table and return 1 when any check failed."""
    report = write_validation_report(spark, source_dir, report_path)
    return 0 if report.where("check_name = 'overall'").first()["passed"] else 1


# Reconciliation --------------------------------------------------------------------------------


def reconcile_totals(w: Warehouse) -> DataFrame:
    """Total net revenue of the fact and of every monthly metric and mart built from it."""
    fact = materialize(w.fact_sales)
    w = Warehouse.from_tables({**{t: w.table(t) for t in WAREHOUSE_TABLES if t != "fact_sales"}, "fact_sales": fact})
    sources = [
        ("fact_sales", fact, "net_revenue"),
        ("sales_monthly", metrics.sales_monthly(fact), "net_revenue"),
        ("product_profitability", marts.product_profitability(fact, w.dim_product), "net_revenue"),
        ("region_profitability", marts.region_profitability(fact, w.dim_region), "net_revenue"),
        ("customer_profitability", marts.customer_profitability(fact, w.dim_customer), "total_spend"),
        ("discount_impact", marts.discount_impact(fact, w.dim_product), "net_revenue"),
        ("sales_daily", metrics.sales_daily(fact, w.dim_region), "net_revenue"),
    ]
    totals = quality.union_all(
        [
            df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)").alias("net_revenue")).select(
                F.lit(name).alias("source"), "net_revenue"
            )
            for name, df, col in sources
        ]
    )
    # seven rows: a window over all of them is bounded
    base = F.max(F.when(F.col("source") == "fact_sales", F.col("net_revenue"))).over(Window.partitionBy(F.lit(1)))
    diff = (F.col("net_revenue") - base).cast("decimal(38,2)")
    return totals.select("source", "net_revenue", diff.alias("difference"), (diff == 0).alias("passed"))


def reconcile_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_totals(Q.warehouse(spark, source_dir))


# Point-in-time ---------------------------------------------------------------------------------

DEFAULT_AS_OF = "2025-01-01 00:00:00"


def as_of_extracts(raw: RawTables, as_of: str) -> RawTables:
    """The versioned extracts as they stood at ``as_of`` (UTC): later rows and versions removed.

    The cut-off is a timestamp literal, so the filter is pushed into the Parquet scan.
    """
    keep = F.col("extracted_at") <= utc_instant(as_of)
    return raw.replace(orders=raw.orders.where(keep), order_lines=raw.order_lines.where(keep))


def sales_monthly_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales totals as they stood at ``as_of``, from the versioned extracts."""
    raw = as_of_extracts(read_raw_tables(spark, source_dir), as_of)
    return metrics.sales_monthly(Warehouse(raw=raw).fact_sales)


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

CSV_ROUND_TRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.table}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(0 AS BIGINT) AS mismatched_rows FROM {spec.table}"
    for spec in SOURCES.values()
)

WAREHOUSE_RELOAD_COUNTS_SQL = with_warehouse(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in WAREHOUSE_TABLES)
)

POINT_IN_TIME_MONTHLY_SQL = with_warehouse(
    "SELECT * FROM monthly", metrics._MONTHLY_CTE
).replace("FROM retail_orders)", "FROM retail_orders WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')").replace(
    "FROM retail_order_lines)", "FROM retail_order_lines WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)

REVENUE_RECONCILIATION_SQL = with_warehouse(
    """
SELECT source, CAST(t AS DECIMAL(38,2)) AS net_revenue, CAST(0 AS DECIMAL(38,2)) AS difference, true AS passed
FROM (SELECT sum(net_revenue) AS t FROM fact_sales),
     (VALUES ('fact_sales'), ('sales_monthly'), ('product_profitability'), ('region_profitability'),
             ('customer_profitability'), ('discount_impact'), ('sales_daily')) AS s(source)"""
)

_QUERY_SQL = {
    "sales_monthly": metrics.MONTHLY_SALES_TOTALS_SQL,
    "revenue_monthly": metrics.MONTHLY_REVENUE_VIEW_SQL,
    "profit_margin_monthly": metrics.MONTHLY_PROFIT_MARGIN_SQL,
    "aov_monthly": metrics.MONTHLY_ORDER_AVERAGES_SQL,
    "mom_growth": metrics.MONTH_OVER_MONTH_GROWTH_SQL,
    "yoy_growth": metrics.YEAR_OVER_YEAR_GROWTH_SQL,
    "product_profitability": marts.PRODUCT_MONTH_PROFITABILITY_SQL,
    "region_profitability": marts.REGION_MONTH_PROFITABILITY_SQL,
    "customer_profitability": marts.CUSTOMER_LIFETIME_PROFITABILITY_SQL,
    "discount_impact": marts.DISCOUNT_BAND_IMPACT_SQL,
    "monthly_trends": metrics.MONTHLY_TRENDS_SQL,
    "loss_making_products": marts.LOSS_MAKING_PRODUCTS_SQL,
    "loss_making_products_monthly": marts.LOSS_MAKING_PRODUCT_MONTHS_SQL,
}

PUBLISHED_VIEW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({_QUERY_SQL[query]})"
    for view, query in VIEW_NAMES.items()
)

EXPORTED_MART_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read_back "
    f"FROM ({_QUERY_SQL[name]})"
    for name in EXPORTED_MARTS
)
