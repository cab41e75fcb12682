"""Every report of the library as a function of (spark, source_dir).

``source_dir`` is a folder holding the five raw extracts as Parquet tables (``retail_regions``,
``retail_products``, ``retail_customers``, ``retail_orders``, ``retail_order_lines``).  Each
function builds its plan lazily from the raw extracts through staging, dimensions and the fact, and
returns the result DataFrame without running it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from margincraft.functions.calendar import utc_instant
from margincraft.functions.lineage import materialize
from margincraft.operators import approx, baskets, dashboard, marts, metrics, planning, quality, repurchase, restatements, staging, summaries
from margincraft.operators import forecast as forecasting
from margincraft.operators.star import Warehouse, line_measures as _line_measures
from margincraft.sources.raw import read_available_tables, read_raw_tables


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A lazily built warehouse over the raw extracts in ``source_dir``."""
    return Warehouse(raw=read_raw_tables(spark, source_dir))


# Staging ---------------------------------------------------------------------------------------


def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.dedupe_order_lines(read_raw_tables(spark, source_dir).order_lines)


def dedupe_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.dedupe_orders(read_raw_tables(spark, source_dir).orders)


def stage_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).stg_regions


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).stg_products


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).stg_customers


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).stg_orders


def stage_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).stg_order_lines


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.quarantine_report(read_raw_tables(spark, source_dir))


# Star schema -----------------------------------------------------------------------------------


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_region


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_product


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_customer


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).dim_date


def line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _line_measures(warehouse(spark, source_dir).stg_order_lines)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).fact_sales


# Monthly metrics -------------------------------------------------------------------------------


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.sales_monthly(warehouse(spark, source_dir).fact_sales)


def sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _monthly(spark, source_dir)


def revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.revenue_monthly(_monthly(spark, source_dir))


def profit_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.profit_margin_monthly(_monthly(spark, source_dir))


def aov_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.aov_monthly(_monthly(spark, source_dir))


def mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.mom_growth(_monthly(spark, source_dir))


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.yoy_growth(_monthly(spark, source_dir))


def monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.monthly_trends(_monthly(spark, source_dir))


def sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return metrics.sales_daily(w.fact_sales, w.dim_region)


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return metrics.category_yoy_growth(w.fact_sales, w.dim_product)


# Marts -----------------------------------------------------------------------------------------


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.product_profitability(w.fact_sales, w.dim_product)


def loss_making_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.loss_making_products_monthly(product_profitability(spark, source_dir))


def region_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.region_profitability(w.fact_sales, w.dim_region)


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.customer_profitability(w.fact_sales, w.dim_customer)


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.discount_impact(w.fact_sales, w.dim_product)


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.loss_making_products(w.fact_sales, w.dim_product)


def loss_making_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.loss_making_regions(w.fact_sales, w.dim_region)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.top_customers(marts.customer_summary(w.fact_sales, w.dim_customer), k)


def dashboard_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    sales = dashboard.sales_with_slices(w.fact_sales, w.dim_product, w.dim_region)
    return dashboard.dashboard_measures(sales, dim_customer_df=w.dim_customer)


# Summaries -------------------------------------------------------------------------------------


def _enriched(w: Warehouse) -> DataFrame:
    return summaries.enriched_order_lines(w.stg_order_lines, w.stg_products, w.stg_orders, w.stg_customers, w.stg_regions)


def enriched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(warehouse(spark, source_dir))


def dataset_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return summaries.dataset_profile(
        w.stg_regions, w.stg_products, w.stg_customers, w.stg_orders, w.stg_order_lines, _enriched(w)
    )


def overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return summaries.overall_summary(w.stg_order_lines, w.stg_orders)


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.repeat_customer_rate(warehouse(spark, source_dir).stg_orders)


def category_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.category_profitability(_enriched(warehouse(spark, source_dir)))


def top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.top_regions(_enriched(warehouse(spark, source_dir)))


def peak_and_low_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.peak_and_low_month(_enriched(warehouse(spark, source_dir)))


def worst_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.worst_products(_enriched(warehouse(spark, source_dir)))


def high_volume_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return summaries.high_volume_products(_enriched(w), w.stg_products)


def segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.segment_performance(_enriched(warehouse(spark, source_dir)))


# Planning --------------------------------------------------------------------------------------


def budget_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    budgets = spark.read.parquet(f"{source_dir}/retail_budgets.parquet")
    return planning.budget_variance(budgets, w.fact_sales, w.dim_product, w.dim_region)


def budget_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    budgets = spark.read.parquet(f"{source_dir}/retail_budgets.parquet")
    monthly = materialize(_monthly(spark, source_dir))  # a row per month, read for the actuals and the forecast
    return planning.budget_outlook(budgets, monthly, forecasting.revenue_forecast(monthly))


def profit_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return planning.profit_bridge(w.fact_sales, w.dim_product)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.customer_retention(warehouse(spark, source_dir).fact_sales)


def restated_months(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Changes since ``as_of`` (UTC) to the months closed by then."""
    w = warehouse(spark, source_dir)
    return restatements.restated_months(
        w.raw.order_lines, w.raw.orders, w.dim_product, w.dim_customer, w.dim_region, utc_instant(as_of)
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return baskets.products_bought_together(w.fact_sales, w.dim_product)


def repurchase_scores(spark: SparkSession, source_dir: str, as_of: str = "2025-03-31", days: int = 90) -> DataFrame:
    w = warehouse(spark, source_dir)
    return repurchase.repurchase_scores(w.fact_sales, w.dim_customer, dt.date.fromisoformat(as_of), days)


# Quality ---------------------------------------------------------------------------------------


def check_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_sources(spark, quality.source_paths(source_dir))


def table_row_counts(spark: SparkSession, source_dir: str, minimum: int = 1) -> DataFrame:
    w = Warehouse(raw=read_available_tables(spark, source_dir))
    return quality.table_row_counts({name: w.table(name) for name in quality.WAREHOUSE_TABLES}, minimum)


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.check_duplicate_keys(w.raw.order_lines, w.stg_order_lines, w.fact_sales)


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.check_null_keys(dict(w.raw.items()), w.fact_sales)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.check_foreign_keys(
        w.stg_orders, w.stg_order_lines, w.stg_customers, w.stg_regions, w.stg_products,
        w.fact_sales, w.dim_date, w.dim_customer, w.dim_product, w.dim_region,
    )


def check_profit_formulas(spark: SparkSession, source_dir: str, tolerance: str = "0.02") -> DataFrame:
    return quality.check_profit_formulas(warehouse(spark, source_dir).fact_sales, tolerance)


def check_fact_vs_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.check_fact_vs_staging(w.stg_order_lines, w.fact_sales)


def check_dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.check_dimension_coverage(
        w.stg_customers, w.stg_products, w.stg_regions, w.dim_customer, w.dim_product, w.dim_region
    )


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return quality.orders_without_lines(w.stg_orders, w.stg_order_lines)


def check_margin_bounds(spark: SparkSession, source_dir: str, low: int = -100, high: int = 100) -> DataFrame:
    return quality.check_margin_bounds(warehouse(spark, source_dir).fact_sales, low, high)


# Approximate and planning ----------------------------------------------------------------------


def approx_monthly_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_distinct_counts(warehouse(spark, source_dir).fact_sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return approx.approx_top_products(w.fact_sales, w.dim_product)


def approx_customer_value_tertiles(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return approx.approx_customer_value_tertiles(w.fact_sales, w.dim_customer)


def revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 12) -> DataFrame:
    return forecasting.revenue_forecast(materialize(_monthly(spark, source_dir)), horizon)


def product_investment_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return marts.product_investment_candidates(w.fact_sales, w.dim_product)
