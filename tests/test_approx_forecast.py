"""Approximate reports stay inside their stated error; the forecast beats a naive baseline."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from margincraft.operators import approx, forecast, marts, metrics
from margincraft.plans import queries as Q


def test_distinct_counts_within_five_percent(spark, sf_medium):
    w = Q.warehouse(spark, sf_medium)
    exact = {(r["year"], r["month"]): r for r in metrics.sales_monthly(w.fact_sales).collect()}
    est = {(r["year"], r["month"]): r for r in approx.approx_monthly_distinct_counts(w.fact_sales).collect()}
    assert set(est) == set(exact)
    for k, e in exact.items():
        assert abs(est[k]["approx_order_count"] - e["order_count"]) <= 0.05 * e["order_count"]
        assert abs(est[k]["approx_customer_count"] - e["customer_count"]) <= 0.05 * e["customer_count"]


def test_top_products_against_brute_force(spark, sf_medium):
    w = Q.warehouse(spark, sf_medium)
    units = {r["product_id"]: r["u"] for r in w.fact_sales.join(w.dim_product, "product_key").groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    ranked = sorted(units.values(), reverse=True)
    u20 = ranked[19]
    got = {r["product_id"]: r["approx_units"] for r in approx.approx_top_products(w.fact_sales, w.dim_product).collect()}
    assert len(got) == 20
    for p, u in got.items():
        assert abs(u - units[p]) <= 0.02 * units[p]
        assert units[p] >= 0.95 * u20
    for p, u in units.items():
        if u > 1.05 * u20:
            assert p in got


def test_tertiles_are_ordered_and_balanced(spark, sf_medium):
    w = Q.warehouse(spark, sf_medium)
    rows = approx.approx_customer_value_tertiles(w.fact_sales, w.dim_customer).collect()
    n = len(rows)
    by_tile = {t: [r["total_spend"] for r in rows if r["value_tertile"] == t] for t in (1, 2, 3)}
    for t in (1, 2, 3):
        assert n / 3 - 0.01 * n - 1 <= len(by_tile[t]) <= n / 3 + 0.01 * n + 1
    assert min(by_tile[1]) >= max(by_tile[2])
    assert min(by_tile[2]) >= max(by_tile[3])


def test_tertiles_split_a_value_shared_by_many_customers(spark):
    # a third of the customers share one spend value (made-up rows)
    rows = [(i, f"K{i:04d}", D(100) if i % 3 == 0 else D(i)) for i in range(1, 901)]
    fact = spark.createDataFrame([(k, D(s)) for k, _, s in rows], "customer_key long, net_revenue decimal(14,2)")
    dim = spark.createDataFrame([(k, c) for k, c, _ in rows], "customer_key long, customer_id string")
    out = approx.approx_customer_value_tertiles(fact, dim).collect()
    sizes = [sum(1 for r in out if r["value_tertile"] == t) for t in (1, 2, 3)]
    assert all(300 - 9 - 1 <= s <= 300 + 9 + 1 for s in sizes)


def test_tertiles_of_equal_spends_are_equal(spark):
    # made-up customers who all spent the same
    fact = spark.createDataFrame([(k, D(7)) for k in range(300)], "customer_key long, net_revenue decimal(14,2)")
    dim = spark.createDataFrame([(k, f"K{k}") for k in range(300)], "customer_key long, customer_id string")
    out = approx.approx_customer_value_tertiles(fact, dim).collect()
    assert [sum(1 for r in out if r["value_tertile"] == t) for t in (1, 2, 3)] == [100, 100, 100]


def test_forecast_beats_last_value_on_held_out_months(spark, sf_medium):
    monthly = Q.sales_monthly(spark, sf_medium)
    rows = sorted(monthly.collect(), key=lambda r: (r["year"], r["month"]))
    train = spark.createDataFrame(rows[:-6], monthly.schema)
    held = rows[-6:]
    fc = {(r["year"], r["month"]): r["forecast_net_revenue"] for r in forecast.revenue_forecast(train, 6).collect()}
    assert set(fc) == {(r["year"], r["month"]) for r in held}
    err = sum(abs(fc[(r["year"], r["month"])] - float(r["net_revenue"])) for r in held)
    naive = sum(abs(float(rows[-7]["net_revenue"]) - float(r["net_revenue"])) for r in held)
    assert err < naive
    assert err / sum(float(r["net_revenue"]) for r in held) < 0.25


def test_marts_add_up_to_the_fact(spark, sf_small):
    from margincraft.plans import jobs

    rows = jobs.reconcile_revenue_totals(spark, sf_small).collect()
    assert len(rows) == 7 and all(r["passed"] for r in rows)
    assert {r["difference"] for r in rows} == {D("0.00")}
