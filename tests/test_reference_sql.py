"""Every query with a fixed result equals its independent DuckDB reference SQL.

Run on the smallest extracts and on the copy with nulls, repeated rows and repeated keys.
"""

import pytest

from margincraft.operators import dashboard, marts, metrics, quality, staging, star, summaries
from margincraft.plans import queries as Q
from tests.compare import diff_report

CASES = [
    (Q.dedupe_order_lines, staging.CURRENT_ORDER_LINES_SQL),
    (Q.dedupe_orders, staging.CURRENT_ORDERS_SQL),
    (Q.stage_regions, staging.STAGED_REGIONS_SQL),
    (Q.stage_products, staging.STAGED_PRODUCTS_SQL),
    (Q.stage_customers, staging.STAGED_CUSTOMERS_SQL),
    (Q.stage_orders, staging.STAGED_ORDERS_SQL),
    (Q.stage_order_lines, staging.STAGED_ORDER_LINES_SQL),
    (Q.quarantine_report, staging.REMOVED_ROW_COUNTS_SQL),
    (Q.dim_region, star.REGION_DIMENSION_SQL),
    (Q.dim_product, star.PRODUCT_DIMENSION_SQL),
    (Q.dim_customer, star.CUSTOMER_DIMENSION_SQL),
    (Q.dim_date, star.DATE_DIMENSION_SQL),
    (Q.line_measures, star.LINE_MEASURES_SQL),
    (Q.fact_sales, star.SALES_FACT_SQL),
    (Q.sales_monthly, metrics.MONTHLY_SALES_TOTALS_SQL),
    (Q.revenue_monthly, metrics.MONTHLY_REVENUE_VIEW_SQL),
    (Q.profit_margin_monthly, metrics.MONTHLY_PROFIT_MARGIN_SQL),
    (Q.aov_monthly, metrics.MONTHLY_ORDER_AVERAGES_SQL),
    (Q.mom_growth, metrics.MONTH_OVER_MONTH_GROWTH_SQL),
    (Q.yoy_growth, metrics.YEAR_OVER_YEAR_GROWTH_SQL),
    (Q.monthly_trends, metrics.MONTHLY_TRENDS_SQL),
    (Q.sales_daily, metrics.DAILY_REGION_SALES_SQL),
    (Q.category_yoy_growth, metrics.CATEGORY_YEAR_OVER_YEAR_SQL),
    (Q.product_profitability, marts.PRODUCT_MONTH_PROFITABILITY_SQL),
    (Q.loss_making_products_monthly, marts.LOSS_MAKING_PRODUCT_MONTHS_SQL),
    (Q.region_profitability, marts.REGION_MONTH_PROFITABILITY_SQL),
    (Q.customer_profitability, marts.CUSTOMER_LIFETIME_PROFITABILITY_SQL),
    (Q.top_customers, marts.TOP_PROFIT_CUSTOMERS_SQL),
    (Q.discount_impact, marts.DISCOUNT_BAND_IMPACT_SQL),
    (Q.loss_making_products, marts.LOSS_MAKING_PRODUCTS_SQL),
    (Q.loss_making_regions, marts.LOSS_MAKING_REGIONS_SQL),
    (Q.product_investment_candidates, marts.PRODUCT_INVESTMENT_CANDIDATES_SQL),
    (Q.dashboard_measures, dashboard.DASHBOARD_MEASURES_SQL),
    (Q.enriched_order_lines, summaries.ENRICHED_ORDER_LINES_SQL),
    (Q.dataset_profile, summaries.DATASET_PROFILE_SQL),
    (Q.overall_summary, summaries.COMPANY_TOTALS_SQL),
    (Q.repeat_customer_rate, summaries.REPEAT_CUSTOMER_RATE_SQL),
    (Q.category_profitability, summaries.CATEGORY_PROFITABILITY_SQL),
    (Q.top_regions, summaries.TOP_REGIONS_SQL),
    (Q.peak_and_low_month, summaries.PEAK_AND_LOW_MONTH_SQL),
    (Q.worst_products, summaries.WORST_PRODUCTS_SQL),
    (Q.high_volume_products, summaries.HIGH_VOLUME_PRODUCTS_SQL),
    (Q.segment_performance, summaries.SEGMENT_PERFORMANCE_SQL),
    (Q.table_row_counts, quality.WAREHOUSE_ROW_COUNTS_SQL),
    (Q.check_duplicate_keys, quality.DUPLICATE_LINE_KEYS_SQL),
    (Q.check_null_keys, quality.NULL_KEY_COUNTS_SQL),
    (Q.check_foreign_keys, quality.ORPHAN_COUNTS_SQL),
    (Q.check_profit_formulas, quality.PROFIT_FORMULA_CHECKS_SQL),
    (Q.check_fact_vs_staging, quality.FACT_VS_STAGING_SQL),
    (Q.check_dimension_coverage, quality.DIMENSION_COVERAGE_SQL),
    (Q.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    (Q.check_margin_bounds, quality.MARGIN_BOUNDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_small_extracts(spark, sf_small, query, sql):
    assert diff_report(query(spark, sf_small), sf_small, sql) == ""


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_extracts(spark, odd, query, sql):
    assert diff_report(query(spark, odd), odd, sql) == ""
