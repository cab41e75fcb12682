"""Profitability marts by product, region, customer and discount band.

Every mart aggregates the fact on surrogate keys first and attaches dimension attributes after, so
joins see one row per group rather than one per line.  Rankings among products or customers, which grow
with the business, use the distributed numbering of :mod:`margincraft.functions.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions import ranking
from margincraft.functions.calendar import complete_months, key_to_date, month_columns
from margincraft.functions.duckdb_sql import pct_sql, per_sql, with_warehouse
from margincraft.functions.lineage import materialize
from margincraft.functions.money import pct, per
from margincraft.operators.metrics import with_year_month

CATALOG = ("product_key", "product_id", "product_name", "category", "unit_cost", "unit_price")


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast("decimal(24,2)").alias(alias or c)


def _mean_discount():
    return per(F.sum("discount_percent"), F.count(F.lit(1))).alias("avg_discount_pct")


def product_profitability(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Product-by-month totals, margin, revenue rank in category-month, flags and a label.

    Flags: ``is_loss_making`` when profit is negative; ``is_high_revenue_low_margin`` when the
    product is in the top quarter of its category-month by revenue rank and its margin is below 8%.
    The label takes the first of Loss Making, High Revenue Low Margin, High Margin (>= 25%),
    Standard.
    """
    grouped = with_year_month(fact).groupBy("product_key", "year", "month").agg(
        _sum("net_revenue"),
        _sum("gross_revenue"),
        _sum("gross_profit"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        _sum("discount_amount", "total_discount_amount"),
        _mean_discount(),
        F.countDistinct("order_id").cast("long").alias("order_count"),
    )
    joined = grouped.join(dim_product_df.select(*CATALOG), "product_key")
    ranked = ranking.rank(
        joined, -F.col("net_revenue"), "revenue_rank_in_category", within=("category", "year", "month"), size="__products"
    ).withColumn("profit_margin_pct", pct(F.col("gross_profit"), F.col("net_revenue")))
    loss = F.col("gross_profit") < 0
    thin = (F.col("revenue_rank_in_category") <= F.ceil(F.col("__products") * F.lit(0.25))) & (
        F.col("profit_margin_pct") < 8
    )
    thin = F.coalesce(thin, F.lit(False))
    flag = (
        F.when(loss, "Loss Making")
        .when(thin, "High Revenue Low Margin")
        .when(F.col("profit_margin_pct") >= 25, "High Margin")
        .otherwise("Standard")
    )
    return ranked.select(
        *CATALOG,
        *month_columns(with_key=False),
        "net_revenue",
        "gross_revenue",
        "gross_profit",
        "profit_margin_pct",
        "total_quantity_sold",
        "total_discount_amount",
        "avg_discount_pct",
        "order_count",
        F.col("revenue_rank_in_category").cast("int").alias("revenue_rank_in_category"),
        loss.cast("int").alias("is_loss_making"),
        thin.cast("int").alias("is_high_revenue_low_margin"),
        flag.alias("profitability_flag"),
    )


def loss_making_products_monthly(product_month: DataFrame) -> DataFrame:
    """Product-months with negative profit, including products profitable over their lifetime."""
    return product_month.where(F.col("is_loss_making") == 1).select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        *month_columns(with_key=False),
        "net_revenue",
        "gross_profit",
        "profit_margin_pct",
        F.col("total_quantity_sold").alias("units_sold"),
        F.col("total_discount_amount").alias("total_discount_impact"),
        "avg_discount_pct",
        "profitability_flag",
    )


def region_profitability(fact: DataFrame, dim_region_df: DataFrame) -> DataFrame:
    """Region-by-month totals, margin, AOV, mean discount and share of the month's net revenue.

    Lines are read once: the sums and the three distinct counts come from one grouping.
    """
    per_region = with_year_month(fact).groupBy("region_key", "year", "month").agg(
        _sum("net_revenue"),
        _sum("gross_revenue"),
        _sum("gross_profit"),
        _sum("discount_amount", "total_discount_amount"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_id").cast("long").alias("order_count"),
        F.countDistinct("customer_key").cast("long").alias("customer_count"),
        F.countDistinct("product_key").cast("long").alias("products_sold_count"),
        F.sum("discount_percent").alias("discount_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    month_total = F.sum("net_revenue").over(Window.partitionBy("year", "month"))
    return (
        per_region.join(F.broadcast(dim_region_df), "region_key")
        .select(
            "region_key",
            "region_id",
            "region_name",
            "country",
            *month_columns(),
            "net_revenue",
            "gross_revenue",
            "gross_profit",
            "total_discount_amount",
            "units_sold",
            "order_count",
            "customer_count",
            "products_sold_count",
            pct(F.col("gross_profit"), F.col("net_revenue")).alias("profit_margin_pct"),
            per(F.col("net_revenue"), F.col("order_count")).alias("average_order_value"),
            per(F.col("discount_sum"), F.col("lines")).alias("avg_discount_pct"),
            pct(F.col("net_revenue"), month_total).alias("revenue_share_pct"),
        )
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per customer with sales: order dates, distinct orders and months, and exact sums.

    Lines are first grouped per order (an order has one customer and one date), then per customer,
    so the customer-level shuffle carries one row per order and map-side combining absorbs a
    customer with a very large share of orders.
    """
    per_order = fact.groupBy("customer_key", "order_id", "date_key").agg(
        F.sum("net_revenue").alias("spend"),
        F.sum("gross_profit").alias("profit"),
        F.sum("discount_amount").alias("discount"),
        F.sum("quantity").alias("units"),
    )
    return per_order.groupBy("customer_key").agg(
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.sum("spend").cast("decimal(24,2)").alias("total_spend"),
        F.sum("profit").cast("decimal(24,2)").alias("total_profit_contribution"),
        F.sum("discount").cast("decimal(24,2)").alias("total_discount_received"),
        F.sum("units").cast("long").alias("total_units_purchased"),
        F.countDistinct(F.floor(F.col("date_key") / 100)).cast("long").alias("active_months"),
    )


VALUE_SEGMENTS = {1: "High Value", 2: "Medium Value", 3: "Low Value"}


def customer_summary(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Customer totals with the customer's id, name, segment (as ``customer_segment``) and join date."""
    return customer_totals(fact).join(
        dim_customer_df.select(
            "customer_key", "customer_id", "customer_name", F.col("segment").alias("customer_segment"), "join_date"
        ),
        "customer_key",
    )


def customer_profitability(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Lifetime value, tenure, order frequency, margin and spend tertile per customer with sales.

    Tertiles split customers by total spend descending into three equal-count tiles (the first
    ``N mod 3`` one larger); equal spends are ordered by customer id.
    """
    totals = customer_summary(fact, dim_customer_df)
    tiled = ranking.ntile(totals, [-F.col("total_spend"), F.col("customer_id")], 3, "value_tertile")
    first = key_to_date(F.col("first_key"))
    last = key_to_date(F.col("last_key"))
    segment = F.when(F.col("value_tertile") == 1, VALUE_SEGMENTS[1]).when(
        F.col("value_tertile") == 2, VALUE_SEGMENTS[2]
    ).when(F.col("value_tertile") == 3, VALUE_SEGMENTS[3])
    return tiled.select(
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_segment",
        "join_date",
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        F.datediff(last, first).cast("int").alias("customer_tenure_days"),
        "total_orders",
        "total_spend",
        "total_profit_contribution",
        "total_discount_received",
        "total_units_purchased",
        "active_months",
        per(F.col("total_spend"), F.col("total_orders")).alias("average_order_value"),
        F.col("total_spend").alias("customer_lifetime_value_approx"),
        per(F.col("total_profit_contribution"), F.col("total_orders")).alias("avg_profit_per_order"),
        per(F.col("total_orders"), F.greatest(F.lit(1), complete_months(first, last) + 1)).alias(
            "orders_per_month"
        ),
        pct(F.col("total_profit_contribution"), F.col("total_spend")).alias("profit_margin_pct"),
        segment.alias("customer_value_segment"),
        "value_tertile",
    )


DISCOUNT_BANDS = (
    # upper bound (inclusive), label; a line above the last bound falls in the open band
    (5, "0-5%"),
    (10, "5-10%"),
    (20, "10-20%"),
)
OPEN_BAND = "20%+"


def discount_band(percent) -> F.Column:
    """Band of a discount percent; bands include their upper bound."""
    expr = None
    for bound, label in DISCOUNT_BANDS:
        expr = (F.when(percent <= bound, label) if expr is None else expr.when(percent <= bound, label))
    return expr.otherwise(OPEN_BAND)


def discount_impact(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Revenue given up to discounts and the resulting margin by month, discount band and category.

    Lines take their product's category once and are summed per order, so that the final grouping
    counts each order once.
    """
    ym = with_year_month(fact).withColumn("discount_band", discount_band(F.col("discount_percent")))
    keys = ["year", "month", "discount_band", "category"]
    per_order = ym.join(dim_product_df.select("product_key", "category"), "product_key").groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("gross"),
        F.sum("net_revenue").alias("net"),
        F.sum(F.col("gross_revenue") - F.col("net_revenue")).alias("lost"),
        F.sum("gross_profit").alias("profit"),
        F.sum("discount_percent").alias("discount_sum"),
    )
    grouped = per_order.groupBy(*keys).agg(
        F.sum("lines").cast("long").alias("order_line_count"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("gross").cast("decimal(24,2)").alias("gross_revenue"),
        F.sum("net").cast("decimal(24,2)").alias("net_revenue"),
        F.sum("lost").cast("decimal(24,2)").alias("revenue_lost_to_discounts"),
        F.sum("profit").cast("decimal(24,2)").alias("gross_profit"),
        F.sum("discount_sum").alias("discount_sum"),
    )
    return grouped.select(
        *month_columns(with_key=False),
        "discount_band",
        "category",
        "order_line_count",
        "order_count",
        "units_sold",
        "gross_revenue",
        "net_revenue",
        "revenue_lost_to_discounts",
        "gross_profit",
        pct(F.col("gross_profit"), F.col("net_revenue")).alias("profit_margin_pct"),
        per(F.col("discount_sum"), F.col("order_line_count")).alias("avg_discount_pct"),
        pct(F.col("revenue_lost_to_discounts"), F.col("gross_revenue")).alias("discount_penetration_pct"),
        per(F.col("gross_profit"), F.col("order_line_count")).alias("profit_per_line"),
    )


LOSS_BANDS = (
    # margin upper bound (inclusive), label; anything else (a null margin too) is moderate
    (-10, "Critical Loss"),
    (-5, "Severe Loss"),
)
MODERATE_LOSS = "Moderate Loss"


def loss_making_products(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Products with negative lifetime profit, ranked by loss and by revenue, with a severity band.

    Both ranks are taken among loss-making products only.
    """
    totals = fact.groupBy("product_key").agg(
        _sum("net_revenue"),
        _sum("gross_revenue"),
        _sum("gross_profit"),
        _sum("discount_amount", "total_discount_impact"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.countDistinct("order_id").cast("long").alias("order_count"),
        _mean_discount(),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
    )
    losers = totals.where(F.col("gross_profit") < 0).join(dim_product_df.select(*CATALOG), "product_key")
    ranked = ranking.ranks(losers, {"loss_severity_rank": F.col("gross_profit"), "revenue_rank": -F.col("net_revenue")})
    margin = pct(F.col("gross_profit"), F.col("net_revenue"))
    band = None
    for bound, label in LOSS_BANDS:
        band = F.when(margin <= bound, label) if band is None else band.when(margin <= bound, label)
    band = band.otherwise(MODERATE_LOSS)
    return ranked.select(
        *CATALOG,
        "net_revenue",
        "gross_revenue",
        "gross_profit",
        margin.alias("profit_margin_pct"),
        "total_discount_impact",
        "units_sold",
        "order_count",
        "avg_discount_pct",
        key_to_date(F.col("first_key")).alias("first_sale_date"),
        key_to_date(F.col("last_key")).alias("last_sale_date"),
        F.col("loss_severity_rank").cast("int").alias("loss_severity_rank"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        band.alias("loss_severity_band"),
    )


def loss_making_regions(fact: DataFrame, dim_region_df: DataFrame) -> DataFrame:
    """Regions whose lifetime gross profit is negative (possibly none)."""
    totals = fact.groupBy("region_key").agg(_sum("net_revenue"), _sum("gross_profit"))
    return (
        totals.where(F.col("gross_profit") < 0)
        .join(F.broadcast(dim_region_df), "region_key")
        .select(
            "region_id",
            "region_name",
            "country",
            "net_revenue",
            "gross_profit",
            pct(F.col("gross_profit"), F.col("net_revenue")).alias("profit_margin_pct"),
        )
    )


def top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by lifetime profit, all with rank <= k (ties at the boundary kept)."""
    top = ranking.top_k_with_ties(customer_mart, "total_profit_contribution", k, "profit_rank")
    return top.select(
        "customer_id",
        "customer_name",
        "customer_segment",
        "total_profit_contribution",
        "total_spend",
        "total_orders",
        F.col("profit_rank").cast("int").alias("profit_rank"),
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

_FACT_YM = "(SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m FROM fact_sales)"

_PRODUCT_MONTH_CTE = f"""
pm AS (
  SELECT p.product_key, p.product_id, p.product_name, p.category, p.unit_cost, p.unit_price,
         f.y AS year, f.m AS month, strftime(make_date(f.y, f.m, 1), '%B') AS month_name,
         make_date(f.y, f.m, 1) AS month_start_date,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
         CAST(sum(f.gross_revenue) AS DECIMAL(24,2)) AS gross_revenue,
         CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(f.discount_amount) AS DECIMAL(24,2)) AS total_discount_amount,
         sum(f.discount_percent) AS discount_sum, count(*) AS line_count,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
  FROM {_FACT_YM} f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL),
pm2 AS (
  SELECT *, {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct,
         {per_sql('discount_sum', 'line_count')} AS avg_discount_pct,
         CAST(rank() OVER (PARTITION BY category, year, month ORDER BY net_revenue DESC) AS INTEGER) AS rnk,
         count(*) OVER (PARTITION BY category, year, month) AS cnt
  FROM pm),
pp AS (
  SELECT product_key, product_id, product_name, category, unit_cost, unit_price, year, month, month_name,
         month_start_date, net_revenue, gross_revenue, gross_profit, profit_margin_pct, total_quantity_sold,
         total_discount_amount, avg_discount_pct, order_count, rnk AS revenue_rank_in_category,
         CASE WHEN gross_profit < 0 THEN 1 ELSE 0 END AS is_loss_making,
         CASE WHEN rnk <= ceil(0.25 * cnt) AND profit_margin_pct < 8 THEN 1 ELSE 0 END AS is_high_revenue_low_margin,
         CASE WHEN gross_profit < 0 THEN 'Loss Making'
              WHEN rnk <= ceil(0.25 * cnt) AND profit_margin_pct < 8 THEN 'High Revenue Low Margin'
              WHEN profit_margin_pct >= 25 THEN 'High Margin' ELSE 'Standard' END AS profitability_flag
  FROM pm2)
"""

PRODUCT_MONTH_PROFITABILITY_SQL = with_warehouse("SELECT * FROM pp", _PRODUCT_MONTH_CTE)

LOSS_MAKING_PRODUCT_MONTHS_SQL = with_warehouse(
    """
SELECT product_key, product_id, product_name, category, year, month, month_name, month_start_date, net_revenue,
       gross_profit, profit_margin_pct, total_quantity_sold AS units_sold, total_discount_amount AS total_discount_impact,
       avg_discount_pct, profitability_flag
FROM pp WHERE is_loss_making = 1""",
    _PRODUCT_MONTH_CTE,
)

REGION_MONTH_PROFITABILITY_SQL = with_warehouse(
    f"""
SELECT region_key, region_id, region_name, country, year, month, strftime(make_date(year, month, 1), '%B') AS month_name,
       make_date(year, month, 1) AS month_start_date, CAST(year * 100 + month AS INTEGER) AS year_month_key,
       net_revenue, gross_revenue, gross_profit, total_discount_amount, units_sold, order_count, customer_count,
       products_sold_count,
       {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct,
       {per_sql('net_revenue', 'order_count')} AS average_order_value,
       {per_sql('discount_sum', 'line_count')} AS avg_discount_pct,
       {pct_sql('net_revenue', 'sum(net_revenue) OVER (PARTITION BY year, month)')} AS revenue_share_pct
FROM rm""",
    f"""
rm AS (
  SELECT r.region_key, r.region_id, r.region_name, r.country, f.y AS year, f.m AS month,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
         CAST(sum(f.gross_revenue) AS DECIMAL(24,2)) AS gross_revenue,
         CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit,
         CAST(sum(f.discount_amount) AS DECIMAL(24,2)) AS total_discount_amount,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customer_count,
         CAST(count(DISTINCT f.product_key) AS BIGINT) AS products_sold_count,
         sum(f.discount_percent) AS discount_sum, count(*) AS line_count
  FROM {_FACT_YM} f JOIN dim_region r ON f.region_key = r.region_key
  GROUP BY ALL)
""",
)

_CUSTOMER_CTE = """
ct AS (
  SELECT c.customer_key, c.customer_id, c.customer_name, c.segment AS customer_segment, c.join_date,
         min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_orders,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS total_spend,
         CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS total_profit_contribution,
         CAST(sum(f.discount_amount) AS DECIMAL(24,2)) AS total_discount_received,
         CAST(sum(f.quantity) AS BIGINT) AS total_units_purchased,
         CAST(count(DISTINCT strftime(f.order_date, '%Y-%m')) AS BIGINT) AS active_months
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY ALL)
"""

CUSTOMER_LIFETIME_PROFITABILITY_SQL = with_warehouse(
    f"""
SELECT customer_key, customer_id, customer_name, customer_segment, join_date, first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS customer_tenure_days,
       total_orders, total_spend, total_profit_contribution, total_discount_received, total_units_purchased,
       active_months,
       {per_sql('total_spend', 'total_orders')} AS average_order_value,
       total_spend AS customer_lifetime_value_approx,
       {per_sql('total_profit_contribution', 'total_orders')} AS avg_profit_per_order,
       {per_sql('total_orders', 'greatest(1, months + 1)', 0, 0)} AS orders_per_month,
       {pct_sql('total_profit_contribution', 'total_spend')} AS profit_margin_pct,
       CASE tile WHEN 1 THEN 'High Value' WHEN 2 THEN 'Medium Value' ELSE 'Low Value' END AS customer_value_segment,
       CAST(tile AS INTEGER) AS value_tertile
FROM (
  SELECT *,
         (year(last_order_date) - year(first_order_date)) * 12 + month(last_order_date) - month(first_order_date)
           - CASE WHEN day(last_order_date) < day(first_order_date) THEN 1 ELSE 0 END AS months,
         ntile(3) OVER (ORDER BY total_spend DESC, customer_id) AS tile
  FROM ct)""",
    _CUSTOMER_CTE,
)

TOP_PROFIT_CUSTOMERS_SQL = with_warehouse(
    """
SELECT customer_id, customer_name, customer_segment, total_profit_contribution, total_spend, total_orders, profit_rank
FROM (SELECT *, CAST(rank() OVER (ORDER BY total_profit_contribution DESC) AS INTEGER) AS profit_rank FROM ct)
WHERE profit_rank <= 10""",
    _CUSTOMER_CTE,
)

DISCOUNT_BAND_IMPACT_SQL = with_warehouse(
    f"""
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, make_date(year, month, 1) AS month_start_date,
       discount_band, category, order_line_count, order_count, units_sold, gross_revenue, net_revenue,
       revenue_lost_to_discounts, gross_profit,
       {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct,
       {per_sql('discount_sum', 'order_line_count')} AS avg_discount_pct,
       {pct_sql('revenue_lost_to_discounts', 'gross_revenue')} AS discount_penetration_pct,
       {per_sql('gross_profit', 'order_line_count')} AS profit_per_line
FROM (
  SELECT f.y AS year, f.m AS month,
         CASE WHEN f.discount_percent <= 5 THEN '0-5%' WHEN f.discount_percent <= 10 THEN '5-10%'
              WHEN f.discount_percent <= 20 THEN '10-20%' ELSE '20%+' END AS discount_band,
         p.category,
         CAST(count(*) AS BIGINT) AS order_line_count, CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         CAST(sum(f.gross_revenue) AS DECIMAL(24,2)) AS gross_revenue,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
         CAST(sum(f.gross_revenue - f.net_revenue) AS DECIMAL(24,2)) AS revenue_lost_to_discounts,
         CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit,
         sum(f.discount_percent) AS discount_sum
  FROM {_FACT_YM} f JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL)"""
)

LOSS_MAKING_PRODUCTS_SQL = with_warehouse(
    f"""
SELECT product_key, product_id, product_name, category, unit_cost, unit_price, net_revenue, gross_revenue,
       gross_profit, profit_margin_pct, total_discount_impact, units_sold, order_count, avg_discount_pct,
       first_sale_date, last_sale_date,
       CAST(rank() OVER (ORDER BY gross_profit) AS INTEGER) AS loss_severity_rank,
       CAST(rank() OVER (ORDER BY net_revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN profit_margin_pct <= -10 THEN 'Critical Loss' WHEN profit_margin_pct <= -5 THEN 'Severe Loss'
            ELSE 'Moderate Loss' END AS loss_severity_band
FROM (
  SELECT *, {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct,
         {per_sql('discount_sum', 'line_count')} AS avg_discount_pct
  FROM (
    SELECT p.product_key, p.product_id, p.product_name, p.category, p.unit_cost, p.unit_price,
           CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
           CAST(sum(f.gross_revenue) AS DECIMAL(24,2)) AS gross_revenue,
           CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit,
           CAST(sum(f.discount_amount) AS DECIMAL(24,2)) AS total_discount_impact,
           CAST(sum(f.quantity) AS BIGINT) AS units_sold,
           CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
           sum(f.discount_percent) AS discount_sum, count(*) AS line_count,
           min(f.order_date) AS first_sale_date, max(f.order_date) AS last_sale_date
    FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY ALL)
  WHERE gross_profit < 0)"""
)

LOSS_MAKING_REGIONS_SQL = with_warehouse(
    f"""
SELECT region_id, region_name, country, net_revenue, gross_profit,
       {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct
FROM (
  SELECT r.region_id, r.region_name, r.country,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit
  FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
  GROUP BY ALL)
WHERE gross_profit < 0"""
)


def product_investment_candidates(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Per sold product: lifetime totals, margin, revenue of the last 12 months against the 12
    before (relative to the last month with any sale), and a recommendation.

    ``Review`` when lifetime profit is negative, ``Invest`` when the margin is at least 25% and
    recent revenue grew, else ``Maintain``.  The fact is summed per product and month once; the last
    month with sales and the totals both come from these sums.
    """
    month_index = (F.col("year") * 12 + F.col("month") - 1).alias("month_index")
    monthly = materialize(
        with_year_month(fact).groupBy("product_key", month_index).agg(_sum("net_revenue"), _sum("gross_profit"))
    )
    year_ago = monthly.agg(F.max("month_index") - 12).scalar()
    monthly = monthly.withColumn("age", F.col("month_index") - year_ago)
    recent = F.col("age") > 0
    prior = (F.col("age") <= 0) & (F.col("age") > -12)
    totals = monthly.groupBy("product_key").agg(
        _sum("net_revenue"),
        _sum("gross_profit"),
        F.coalesce(F.sum(F.when(recent, F.col("net_revenue"))), F.lit(0)).cast("decimal(24,2)").alias("recent_12m_revenue"),
        F.coalesce(F.sum(F.when(prior, F.col("net_revenue"))), F.lit(0)).cast("decimal(24,2)").alias("prior_12m_revenue"),
    )
    margin = pct(F.col("gross_profit"), F.col("net_revenue"))
    growth_pct = pct(F.col("recent_12m_revenue") - F.col("prior_12m_revenue"), F.col("prior_12m_revenue"))
    recommendation = (
        F.when(F.col("gross_profit") < 0, "Review")
        .when((margin >= 25) & (F.col("recent_12m_revenue") > F.col("prior_12m_revenue")), "Invest")
        .otherwise("Maintain")
    )
    return totals.join(dim_product_df.select("product_key", "product_id", "product_name", "category"), "product_key").select(
        "product_id",
        "product_name",
        "category",
        "net_revenue",
        "gross_profit",
        margin.alias("profit_margin_pct"),
        "recent_12m_revenue",
        "prior_12m_revenue",
        growth_pct.alias("revenue_growth_pct"),
        recommendation.alias("recommendation"),
    )


PRODUCT_INVESTMENT_CANDIDATES_SQL = with_warehouse(
    f"""
SELECT product_id, product_name, category, net_revenue, gross_profit,
       {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct, recent_12m_revenue, prior_12m_revenue,
       {pct_sql('recent_12m_revenue - prior_12m_revenue', 'prior_12m_revenue')} AS revenue_growth_pct,
       CASE WHEN gross_profit < 0 THEN 'Review'
            WHEN {pct_sql('gross_profit', 'net_revenue')} >= 25 AND recent_12m_revenue > prior_12m_revenue THEN 'Invest'
            ELSE 'Maintain' END AS recommendation
FROM (
  SELECT p.product_id, p.product_name, p.category,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit,
         CAST(coalesce(sum(f.net_revenue) FILTER (WHERE f.mi > l.last_mi - 12), 0) AS DECIMAL(24,2)) AS recent_12m_revenue,
         CAST(coalesce(sum(f.net_revenue) FILTER (WHERE f.mi <= l.last_mi - 12 AND f.mi > l.last_mi - 24), 0) AS DECIMAL(24,2)) AS prior_12m_revenue
  FROM (SELECT *, year(order_date) * 12 + month(order_date) - 1 AS mi FROM fact_sales) f
  JOIN dim_product p ON f.product_key = p.product_key,
       (SELECT max(year(order_date) * 12 + month(order_date) - 1) AS last_mi FROM fact_sales) l
  GROUP BY p.product_id, p.product_name, p.category)"""
)
