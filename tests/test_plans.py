"""Physical plans stay JVM-side, push filters into scans and read only needed columns."""

import pytest

from margincraft.plans import jobs
from margincraft.plans import queries as Q

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [Q.fact_sales, Q.monthly_trends, Q.product_profitability, Q.region_profitability, Q.customer_profitability,
     Q.discount_impact, Q.dashboard_measures, Q.enriched_order_lines, Q.check_foreign_keys, Q.approx_monthly_distinct_counts],
    ids=lambda q: q.__name__,
)
def test_no_python_in_plans(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_point_in_time_cut_off_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.sales_monthly_as_of(spark, sf_small, "2024-06-01 00:00:00"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "extracted_at" in line]
    assert scans and all("LessThanOrEqual(extracted_at" in line for line in scans)


def test_staging_filters_reach_the_scans(spark, sf_small):
    plan = _plan(Q.sales_daily(spark, sf_small))
    scans = [line.strip() for line in plan.splitlines() if "FileScan parquet" in line]
    customer_scans = [s for s in scans if "retail_customers" in s]
    assert customer_scans and all("PushedFilters: [IsNotNull(customer_id), IsNotNull(customer_name)" in s for s in customer_scans)


def test_dashboard_joins_customers_to_totals(spark, sf_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(Q.dashboard_measures(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # lines are shuffled by order only, not once more by customer
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(customer_key" not in plan
