"""Hand-computed expectations on the small fixture."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from margincraft.operators import dashboard, marts, metrics, quality, summaries
from margincraft.operators.star import Warehouse, line_measures
from tests.fixtures import raw_tables


def _w(spark, **kw):
    return Warehouse(raw=raw_tables(spark, **kw))


def test_line_measures_round_each_measure_on_its_own(spark):
    rows = {r["order_line_id"]: r for r in line_measures(_w(spark).stg_order_lines).collect()}
    expected = {
        "L1": ("1.05", "0.11", "0.95", "1.00", "-0.06"),
        "L2": ("200.00", "0.00", "200.00", "120.00", "80.00"),
        "L3": ("100.00", "20.00", "80.00", "95.00", "-15.00"),
        "L4": ("300.00", "15.00", "285.00", "180.00", "105.00"),
        "L5": ("400.00", "80.04", "319.96", "380.00", "-60.04"),
        "L6": ("100.00", "100.00", "0.00", "60.00", "-60.00"),
    }
    for line, values in expected.items():
        r = rows[line]
        got = (r["gross_revenue"], r["discount_amount"], r["net_revenue"], r["cogs"], r["gross_profit"])
        assert got == tuple(D(v) for v in values), line


def test_discount_bands_include_their_upper_bound(spark):
    w = _w(spark)
    bands = {
        (r["discount_band"], r["order_line_count"])
        for r in marts.discount_impact(w.fact_sales, w.dim_product).collect()
    }
    assert ("0-5%", 1) in bands  # L2 (0%) and L4 (5%) fall in the first band in different months
    assert ("5-10%", 1) in bands
    assert ("10-20%", 1) in bands
    assert ("20%+", 2) in bands


def test_monthly_trends_growth_follows_previous_row_and_calendar_year(spark):
    w = _w(spark)
    rows = {
        (r["year"], r["month"]): r for r in metrics.monthly_trends(metrics.sales_monthly(w.fact_sales)).collect()
    }
    assert sorted(rows) == [(2023, 1), (2023, 2), (2023, 4), (2024, 1)]

    def v(x):
        return None if x is None else D(x)

    expected = {
        (2023, 1): ("200.95", "79.94", "39.78", None, None, None, None),
        (2023, 2): ("80.00", "-15.00", "-18.75", "-60.19", "-118.76", None, None),
        (2023, 4): ("285.00", "105.00", "36.84", "256.25", "-800.00", None, None),
        (2024, 1): ("319.96", "-120.04", "-37.52", "12.27", "-214.32", "59.22", "-250.16"),
    }
    for key, exp in expected.items():
        r = rows[key]
        got = (
            r["net_revenue"], r["gross_profit"], r["profit_margin_pct"], r["revenue_mom_growth_pct"],
            r["profit_mom_growth_pct"], r["revenue_yoy_growth_pct"], r["profit_yoy_growth_pct"],
        )
        assert got == tuple(v(x) for x in exp), key
    assert len(rows[(2024, 1)]) == 26


def test_date_dimension_has_every_order_date_and_weekends(spark):
    rows = _w(spark).dim_date.collect()
    assert len(rows) == 5
    assert sum(r["is_weekend"] for r in rows) == 3
    by_date = {str(r["full_date"]): r for r in rows}
    assert by_date["2023-04-15"]["day_name"] == "Saturday" and by_date["2023-04-15"]["day_of_week"] == 7
    assert by_date["2024-01-07"]["day_of_week"] == 1 and by_date["2024-01-07"]["date_key"] == 20240107
    assert by_date["2023-01-31"]["month_name"] == "January"


def test_customer_tertiles_and_order_frequency(spark):
    w = _w(spark)
    rows = {r["customer_id"]: r for r in marts.customer_profitability(w.fact_sales, w.dim_customer).collect()}
    assert set(rows) == {"C1", "C2", "C3"}
    assert rows["C3"]["customer_value_segment"] == "High Value"
    assert rows["C2"]["customer_value_segment"] == "Medium Value"
    assert rows["C1"]["customer_value_segment"] == "Low Value"
    c1 = rows["C1"]
    assert c1["average_order_value"] == D("140.48")  # 280.95 / 2 is an exact half cent
    assert c1["customer_tenure_days"] == 28
    assert c1["active_months"] == 2
    assert c1["orders_per_month"] == D("2.00")  # 31 January to 28 February is no complete month


def test_loss_making_products_rank_only_losers(spark):
    w = _w(spark)
    rows = {r["product_id"]: r for r in marts.loss_making_products(w.fact_sales, w.dim_product).collect()}
    assert set(rows) == {"A", "C"}
    assert (rows["C"]["gross_profit"], rows["C"]["profit_margin_pct"]) == (D("-75.04"), D("-18.76"))
    assert (rows["C"]["loss_severity_rank"], rows["C"]["loss_severity_band"]) == (1, "Critical Loss")
    assert (rows["A"]["gross_profit"], rows["A"]["profit_margin_pct"]) == (D("-0.06"), D("-6.32"))
    assert (rows["A"]["loss_severity_rank"], rows["A"]["loss_severity_band"]) == (2, "Severe Loss")


def test_loss_making_product_months_include_lifetime_profitable_products(spark):
    w = _w(spark)
    rows = marts.loss_making_products_monthly(marts.product_profitability(w.fact_sales, w.dim_product)).collect()
    assert len(rows) == 4
    b = [r for r in rows if r["product_id"] == "B"]
    assert len(b) == 1 and (b[0]["year"], b[0]["month"]) == (2024, 1) and b[0]["profit_margin_pct"] is None
    assert {r["profitability_flag"] for r in rows} == {"Loss Making"}


def test_repeat_rate_counts_orders_without_lines(spark):
    r = summaries.repeat_customer_rate(_w(spark).stg_orders).collect()[0]
    assert r["repeat_customer_rate_pct"] == D("66.67")


def test_dashboard_counts_lines_as_orders_by_default(spark):
    w = _w(spark)
    sales = dashboard.sales_with_slices(w.fact_sales, w.dim_product, w.dim_region, w.dim_customer)
    overall = dashboard.dashboard_measures(sales).where(F.col("slice_type") == "overall").collect()[0]
    assert overall["total_orders"] == 6 and overall["distinct_orders"] == 4
    assert overall["total_revenue"] == D("885.91")
    assert overall["total_profit"] == D("49.90")
    assert abs(overall["profit_margin"] - 49.90 / 885.91) < 1e-12
    assert abs(overall["average_order_value"] - 885.91 / 6) < 1e-9
    by_order = dashboard.dashboard_measures(sales, distinct_orders=True).where(F.col("slice_type") == "overall").collect()[0]
    assert abs(by_order["average_order_value"] - 885.91 / 4) < 1e-9


def test_orders_without_lines_is_informational(spark):
    w = _w(spark)
    r = quality.orders_without_lines(w.stg_orders, w.stg_order_lines).collect()[0]
    assert (r["observed"], r["passed"]) == (1, True)
