"""Budget variance on hand-computed rows, and retention against its reference SQL."""

import datetime as dt
from decimal import Decimal as D

from margincraft.operators import planning
from margincraft.plans import queries as Q
from tests.compare import diff_report


def test_budget_variance_by_hand(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    budgets = spark.createDataFrame(
        [
            (1, 2024, 1, "Toys", "R1", D("100.00"), D("10.00"), day(1)),
            (1, 2024, 1, "Toys", "R1", D("80.00"), D("0.00"), day(2)),  # the revised version counts
            (1, 2024, 1, "Toys", "R1", D("80.00"), D("0.00"), day(2)),
            (2, 2024, 1, None, "R1", D("5.00"), D("5.00"), day(1)),
            (3, 2024, 2, "Toys", "R1", D("5.00"), D("5.00"), day(1)),  # after the last month with sales
            (4, 2023, 12, "Toys", "R2", D("8.00"), D("2.00"), day(1)),
        ],
        "budget_line_id long, year int, month int, category string, region_id string, planned_net_revenue decimal(14,2), "
        "planned_gross_profit decimal(14,2), approved_at timestamp",
    )
    fact = spark.createDataFrame(
        [(20240105, 1, 1, D("90.00"), D("7.00")), (20240131, 2, 1, D("1.00"), D("-1.00"))],
        "date_key int, product_key long, region_key long, net_revenue decimal(14,2), gross_profit decimal(14,2)",
    )
    products = spark.createDataFrame([(1, "Toys"), (2, "Toys ")], "product_key long, category string")
    regions = spark.createDataFrame([(1, "R1"), (2, "R2")], "region_key long, region_id string")
    rows = planning.budget_variance(budgets, fact, products, regions).orderBy("year", "category").collect()
    assert [tuple(r) for r in rows] == [
        (2023, 12, "Toys", "R2", D("8.00"), D("0.00"), D("-8.00"), D("-100.00"), D("2.00"), D("0.00"), D("-2.00"), D("-100.00")),
        (2024, 1, "Toys", "R1", D("80.00"), D("90.00"), D("10.00"), D("12.50"), D("0.00"), D("7.00"), D("7.00"), None),
        (2024, 1, "Toys ", "R1", D("0.00"), D("1.00"), D("1.00"), None, D("0.00"), D("-1.00"), D("-1.00"), None),
    ]


def test_actual_revenue_adds_up_to_the_fact(spark, sf_small):
    total = Q.fact_sales(spark, sf_small).agg({"net_revenue": "sum"}).first()[0]
    assert Q.budget_variance(spark, sf_small).agg({"net_revenue": "sum"}).first()[0] == total


def test_retention_matches_its_sql(spark, sf_small):
    assert diff_report(Q.customer_retention(spark, sf_small), sf_small, planning.CUSTOMER_RETENTION_SQL) == ""


def test_profit_bridge_by_hand(spark):
    fact = spark.createDataFrame(
        [
            (20230110, 1, 10, D("100.00"), D("90.00"), D("50.00")),
            (20240105, 1, 20, D("220.00"), D("187.00"), D("110.00")),
            (20240107, 2, 1, D("9.00"), D("9.00"), D("4.00")),  # new in the range
            (20240207, 2, 1, D("9.00"), D("9.00"), D("4.00")),  # no such month a year earlier
        ],
        "date_key int, product_key long, quantity int, gross_revenue decimal(14,2), net_revenue decimal(14,2), cogs decimal(14,2)",
    )
    products = spark.createDataFrame([(1, "Toys"), (2, "Toys")], "product_key long, category string")
    rows = planning.profit_bridge(fact, products).collect()
    # twice the units earn 40 more at last year's rates; 20 more gross, 13 more discount, 10 more cost
    assert [tuple(r) for r in rows] == [
        ("Toys", 2024, 1, D("42.00"), D("40.00"), D("20.00"), D("-13.00"), D("-10.00"), D("5.00"))
    ]


def test_budget_outlook_adds_actual_and_forecast_months(spark, sf_small):
    rows = Q.budget_outlook(spark, sf_small).collect()
    assert {r["year"] for r in rows} == {2023, 2024, 2025, 2026}
    for r in rows:
        assert abs(r["revenue_variance"] - (float(r["actual_net_revenue"] - r["planned_net_revenue"]) + r["forecast_net_revenue"])) < 0.01
        assert (r["forecast_net_revenue"] > 0) == (r["year"] >= 2025)
