"""Budget comparison and outlook, causes of profit changes, and customer retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.functions.money import pct, per, round_money
from margincraft.operators.metrics import with_year_month

_CELL = ("year", "month", "category", "region_id")
_AMOUNTS = ("planned_net_revenue", "planned_gross_profit", "net_revenue", "gross_profit")


def current_budget(budgets: DataFrame) -> DataFrame:
    """The version of each budget line approved last; lines with a missing value there are left out."""
    latest = Window.partitionBy("budget_line_id").orderBy(F.desc("approved_at"))
    return budgets.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn").dropna()


def budget_variance(budgets: DataFrame, fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Planned and actual revenue and profit per month, category and region, and how they differ.

    Cells found on either side appear, with 0 for what the other lacks; months planned beyond the last
    month with sales are left out.
    """
    planned = current_budget(budgets).select(*_CELL, *_AMOUNTS[:2])
    # sales shrink to one row per month, product and region before the names are joined
    sold = with_year_month(fact).groupBy("year", "month", "product_key", "region_key")
    sold = sold.agg(*(F.sum(c).alias(c) for c in _AMOUNTS[2:]))
    sold = sold.join(dim_product.select("product_key", "category"), "product_key")
    sold = sold.join(dim_region.select("region_key", "region_id"), "region_key").select(*_CELL, *_AMOUNTS[2:])
    cells = planned.unionByName(sold, allowMissingColumns=True).groupBy(*_CELL)
    cells = cells.agg(*(F.coalesce(round_money(F.sum(c)), F.lit(0)).cast("decimal(24,2)").alias(c) for c in _AMOUNTS), F.count("net_revenue").alias("_sales"))
    # months, categories and regions are few whatever the number of orders, so one window holds them
    at = F.col("year") * 12 + F.col("month")
    cells = cells.withColumn("_last", F.max(F.when(F.col("_sales") > 0, at)).over(Window.partitionBy())).where(at <= F.col("_last"))
    columns = [F.col(c) for c in _CELL]
    for name, actual in (("revenue", "net_revenue"), ("profit", "gross_profit")):
        variance = (F.col(actual) - F.col(f"planned_{actual}")).cast("decimal(24,2)")
        columns += [F.col(f"planned_{actual}"), F.col(actual), variance.alias(f"{name}_variance")]
        columns.append(pct(variance, F.col(f"planned_{actual}")).alias(f"{name}_variance_pct"))
    return cells.select(*columns)


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy in later months, and what they bring in."""
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    orders = with_year_month(fact).groupBy("customer_key", month, "order_id").agg(F.sum("net_revenue").alias("n"), F.sum("gross_profit").alias("p"))
    active = orders.groupBy("customer_key", "at").agg(F.count("*").alias("orders"), F.sum("n").alias("n"), F.sum("p").alias("p"))
    active = active.withColumn("first", F.min("at").over(Window.partitionBy("customer_key")))
    cohorts = active.groupBy("first", "at").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"), F.sum("n").alias("n"), F.sum("p").alias("p")
    )
    everyone = F.max(F.when(F.col("at") == F.col("first"), F.col("active_customers"))).over(Window.partitionBy("first"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("at") - F.col("first")).cast("int").alias("months_since_first"),
        "cohort_customers",
        "active_customers",
        pct(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"),
        "order_count",
        round_money(F.col("n")).alias("net_revenue"),
        round_money(F.col("p")).alias("gross_profit"),
    )


def budget_outlook(budgets: DataFrame, monthly: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each planned year's budget against its actual months plus its forecast months."""
    planned = current_budget(budgets).select("year", *_AMOUNTS[:2], F.lit(1).alias("_lines"))
    actual = monthly.select("year", *[F.col(c).alias(f"actual_{c}") for c in _AMOUNTS[2:]])
    ahead = forecast.select("year", *[f"forecast_{c}" for c in _AMOUNTS[2:]])
    years = planned.unionByName(actual, allowMissingColumns=True).unionByName(ahead, allowMissingColumns=True).groupBy("year")
    total = lambda c, t: F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)
    exact = [f"{side}_{c}" for side in ("planned", "actual") for c in _AMOUNTS[2:]]
    years = years.agg(*[total(c, "decimal(24,2)") for c in exact], *[total(f"forecast_{c}", "double") for c in _AMOUNTS[2:]], F.sum("_lines").alias("_lines"))
    columns = ["year"]
    for name, c in (("revenue", "net_revenue"), ("profit", "gross_profit")):
        variance = (F.col(f"actual_{c}") - F.col(f"planned_{c}")).cast("double") + F.col(f"forecast_{c}")
        columns += [f"planned_{c}", f"actual_{c}", f"forecast_{c}", variance.alias(f"{name}_variance")]
    return years.where("_lines > 0").select(*columns)


def profit_bridge(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What moved each category's monthly profit since the same month a year earlier.

    Products sold in both months are compared at last year's revenue, discount and cost per unit: more or
    fewer units (volume), then price, discount and cost.  Products sold in only one of them make up the
    range effect.  The five effects add up to the change exactly.
    """
    sums = ("quantity", "gross_revenue", "net_revenue", "cogs")
    at = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    sold = with_year_month(fact).groupBy("product_key", at).agg(*[F.sum(c).cast("decimal(24,2)").alias(c) for c in sums])

    def as_side(months: int, side: int) -> Column:
        values = [F.col(c) if side == s else F.lit(0).cast("decimal(24,2)") for s in (0, 1) for c in sums]
        names = ("q", "g", "n", "c", "q0", "g0", "n0", "c0")
        flags = [F.lit(int(side == s)).alias(f) for s, f in ((0, "now"), (1, "before"))]
        return F.struct((F.col("at") + months).alias("at"), *[v.alias(n) for v, n in zip(values, names)], *flags)

    # each month counts for itself and as the year before of the month twelve months on
    sides = sold.select("product_key", F.inline(F.array(as_side(0, 0), as_side(12, 1))))
    products = sides.groupBy("product_key", "at").agg(
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in ("q", "g", "n", "c", "q0", "g0", "n0", "c0")], F.max("now").alias("now"), F.max("before").alias("before")
    )
    at_last_year = {c: per(F.col(f"{c}0") * F.col("q").cast("decimal(12,0)"), F.col("q0")) for c in "gnc"}
    products = products.join(dim_product.select("product_key", "category"), "product_key").withColumns({f"{c}1": v for c, v in at_last_year.items()})
    both = (F.col("q") != 0) & (F.col("q0") != 0)
    change = F.expr("(n - c) - (n0 - c0)")
    effects = {
        "profit_change": change,
        "volume_effect": F.when(both, F.expr("(n1 - c1) - (n0 - c0)")),
        "price_effect": F.when(both, F.expr("g - g1")),
        "discount_effect": F.when(both, F.expr("(n - g) - (n1 - g1)")),
        "cost_effect": F.when(both, F.expr("c1 - c")),
        "range_effect": F.when(~both, change),
    }
    totals = products.groupBy("category", "at").agg(
        *[F.coalesce(F.sum(e), F.lit(0)).cast("decimal(24,2)").alias(name) for name, e in effects.items()], F.max("now").alias("now"), F.max("before").alias("before")
    )
    year, month = F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month")
    return totals.where("now = 1 and before = 1").select("category", year, month, *effects)


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

CUSTOMER_RETENTION_SQL = with_warehouse("""
SELECT make_date(f // 12, f % 12 + 1, 1) AS cohort_month, CAST(mon - f AS INT) AS months_since_first,
  any_value(size) AS cohort_customers, count(DISTINCT customer_key) AS active_customers,
  CAST(floor((20000 * count(DISTINCT customer_key) + any_value(size)) / (2 * any_value(size))) / 100 AS DECIMAL(38,2)) AS retention_pct,
  count(DISTINCT order_id) AS order_count, CAST(sum(net_revenue) AS DECIMAL(24,2)) AS net_revenue,
  CAST(sum(gross_profit) AS DECIMAL(24,2)) AS gross_profit
FROM (SELECT *, date_key // 10000 * 12 + date_key // 100 % 100 - 1 AS mon FROM fact_sales)
JOIN (SELECT customer_key, f, count(*) OVER (PARTITION BY f) AS size FROM (
  SELECT customer_key, min(date_key // 10000 * 12 + date_key // 100 % 100 - 1) AS f FROM fact_sales GROUP BY 1)) USING (customer_key)
GROUP BY f, mon
""")
