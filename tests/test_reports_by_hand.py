"""Reports on the small fixture against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from margincraft.operators import marts, metrics, planning, quality, summaries
from margincraft.operators.star import Warehouse
from tests.fixtures import LINES, ORDERS, T0, raw_tables

#: One more order in January 2023, so that the month has two regions and two customers.
EARLY_ORDER = ("O6", "C2", dt.date(2023, 1, 10), "R2", T0)
EARLY_LINE = ("L7", "O6", "A", 10, D("1.05"), None, D("1.00"), T0)


@pytest.fixture(scope="module")
def small(spark):
    return Warehouse(raw=raw_tables(spark))


@pytest.fixture(scope="module")
def shared_month(spark):
    return Warehouse(raw=raw_tables(spark, orders=[*ORDERS, EARLY_ORDER], order_lines=[*LINES, EARLY_LINE]))


@pytest.fixture(scope="module")
def enriched(small):
    return summaries.enriched_order_lines(small.stg_order_lines, small.stg_products, small.stg_orders, small.stg_customers, small.stg_regions)


def _rows(df, *columns):
    """The rows as tuples, numbers as text, in order of their first columns."""
    plain = lambda x: x if x is None or isinstance(x, int) else str(x)
    return sorted(tuple(plain(r[c]) for c in columns) for r in df.collect())


def test_region_months(shared_month):
    found = marts.region_profitability(shared_month.fact_sales, shared_month.dim_region)
    assert _rows(
        found, "region_id", "year", "month", "net_revenue", "gross_revenue", "gross_profit", "total_discount_amount", "units_sold", "order_count",
        "customer_count", "products_sold_count", "profit_margin_pct", "average_order_value", "avg_discount_pct", "revenue_share_pct",
    ) == [
        ("R1", 2023, 1, "200.95", "201.05", "79.94", "0.11", 3, 1, 1, 2, "39.78", "200.95", "5.00", "95.03"),
        ("R1", 2023, 2, "80.00", "100.00", "-15.00", "20.00", 1, 1, 1, 1, "-18.75", "80.00", "20.00", "100.00"),
        ("R2", 2023, 1, "10.50", "10.50", "0.50", "0.00", 10, 1, 1, 1, "4.76", "10.50", "0.00", "4.97"),
        ("R2", 2023, 4, "285.00", "300.00", "105.00", "15.00", 3, 1, 1, 1, "36.84", "285.00", "5.00", "100.00"),
        ("R2", 2024, 1, "319.96", "500.00", "-120.04", "180.04", 5, 1, 1, 2, "-37.52", "319.96", "60.01", "100.00"),
    ]


def test_daily_sales_and_losing_regions(small):
    daily = metrics.sales_daily(small.fact_sales, small.dim_region)
    assert _rows(daily, "order_date", "region_id", "net_revenue", "gross_profit", "order_count") == [
        ("2023-01-31", "R1", "200.95", "79.94", 1),
        ("2023-02-28", "R1", "80.00", "-15.00", 1),
        ("2023-04-15", "R2", "285.00", "105.00", 1),
        ("2024-01-07", "R2", "319.96", "-120.04", 1),
    ]
    losing = marts.loss_making_regions(small.fact_sales, small.dim_region)
    assert _rows(losing, *losing.columns) == [("R2", "South", "Land", "604.96", "-15.04", "-2.49")]


def test_category_growth_needs_the_same_month_a_year_earlier(small):
    found = metrics.category_yoy_growth(small.fact_sales, small.dim_product)
    assert _rows(found.where("category = 'Home' and year = 2024"), *found.columns) == [
        ("Home", 2024, 1, "319.96", "200.00", "59.98", "-120.04", "80.00", "-250.05")
    ]
    assert found.where("prior_year_revenue is null and revenue_yoy_growth_pct is null").count() == found.count() - 1 == 4


def test_retention_of_first_purchase_months(shared_month):
    found = planning.customer_retention(shared_month.fact_sales)
    assert _rows(found, *found.columns) == [
        ("2023-01-01", 0, 2, 2, "100.00", 2, "211.45", "80.44"),
        ("2023-01-01", 1, 2, 1, "50.00", 1, "80.00", "-15.00"),
        ("2023-01-01", 3, 2, 1, "50.00", 1, "285.00", "105.00"),
        ("2024-01-01", 0, 1, 1, "100.00", 1, "319.96", "-120.04"),
    ]


def test_margin_bounds_include_their_ends(small):
    # two lines lie exactly on these bounds; one is below, and one has no revenue
    assert quality.check_margin_bounds(small.fact_sales, "-18.75", "40").first()["observed"] == 2
    assert quality.check_margin_bounds(small.fact_sales).first()["observed"] == 1


def test_investment_candidates(small):
    found = marts.product_investment_candidates(small.fact_sales, small.dim_product)
    assert _rows(found, *found.columns) == [
        ("A", "Widget", "Tools", "0.95", "-0.06", "-6.32", "0.00", "0.95", "-100.00", "Review"),
        ("B", "Lamp", "Home", "485.00", "125.00", "25.77", "285.00", "200.00", "42.50", "Invest"),
        ("C", "Chair", "Home", "399.96", "-75.04", "-18.76", "399.96", "0.00", None, "Review"),
    ]


def test_company_summaries(small, enriched):
    profile = summaries.dataset_profile(
        small.stg_regions, small.stg_products, small.stg_customers, small.stg_orders, small.stg_order_lines, enriched
    )
    assert _rows(profile, *profile.columns) == [(2, 3, 4, 5, 6, "2023-01-31", "2024-01-07", 342)]
    overall = summaries.overall_summary(small.stg_order_lines, small.stg_orders)
    assert _rows(overall, *overall.columns) == [("1101.05", "885.91", "836.00", "49.91", "5.63", "25.84", "1.20")]
    months = summaries.peak_and_low_month(enriched)
    assert _rows(months, *months.columns) == [("2024-01", "319.96", "2023-02", "80.00")]


def test_summaries_round_only_their_totals(enriched, small):
    categories = summaries.category_profitability(enriched)
    assert _rows(categories, *categories.columns) == [("Home", "884.96", "49.96", "5.65", 1), ("Tools", "0.95", "-0.06", "-5.82", 2)]
    regions = summaries.top_regions(enriched)
    assert _rows(regions, *regions.columns) == [("North", "280.95", "64.95", "23.12", 2), ("South", "604.96", "-15.04", "-2.49", 1)]
    assert _rows(summaries.top_regions(enriched, 1), "region_name") == [("South",)]
    segments = summaries.segment_performance(enriched)
    assert _rows(segments, *segments.columns) == [("Consumer", 3, "600.91", "-55.10"), ("Corporate", 1, "285.00", "105.00")]
    worst = summaries.worst_products(enriched)
    assert _rows(worst, *worst.columns) == [("A", "Widget", "-0.06", "0.95", 1, 2, 2), ("C", "Chair", "-75.04", "399.96", 5, 1, 2)]
    units = summaries.high_volume_products(enriched, small.stg_products)
    assert _rows(units, *units.columns) == [
        ("A", "Widget", 1, "0.95", "-0.06", "4.76", 3),
        ("B", "Lamp", 6, "485.00", "125.00", "54.55", 1),
        ("C", "Chair", 5, "399.96", "-75.04", "5.00", 2),
    ]
