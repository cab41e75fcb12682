"""Company summary analytics over enriched order lines.

These work on staged tables with exact, unrounded line measures (totals are rounded once at the
end), rather than on the fact's stored cent-rounded measures, so they can differ from the marts by
rounding.  Top-five reports use Spark's distributed top-k (``orderBy().limit()`` plans as a
per-partition take followed by a merge of k rows per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions.frames import one_row
from margincraft.functions.duckdb_sql import pct_sql, per_sql, with_warehouse
from margincraft.functions.money import line_measure_exprs, pct, per, round_money

ENRICHED_COLUMNS = (
    "order_line_id", "order_id", "product_id", "product_name", "category", "customer_id", "segment",
    "order_date", "order_month", "region_id", "region_name", "country", "quantity", "unit_price",
    "discount_percent", "unit_cost", "gross_revenue", "discount_amount", "net_revenue", "cogs",
    "gross_profit",
)


def enriched_order_lines(
    stg_order_lines: DataFrame,
    stg_products: DataFrame,
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_regions: DataFrame,
) -> DataFrame:
    """Staged lines with product, order, customer segment, optional region and exact measures.

    Lines need a staged product, order and the order's customer; an unknown region leaves the
    region columns null.  The region list is fixed and small, so it is broadcast.
    """
    orders = (
        stg_orders.join(stg_customers.select("customer_id", "segment"), "customer_id")
        .join(F.broadcast(stg_regions), "region_id", "left")
        .select("order_id", "customer_id", "segment", "order_date", "region_id", "region_name", "country")
    )
    m = line_measure_exprs(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"), F.col("unit_cost"))
    types = {
        "gross_revenue": "decimal(24,2)",
        "discount_amount": "decimal(24,6)",
        "net_revenue": "decimal(24,6)",
        "cogs": "decimal(24,2)",
        "gross_profit": "decimal(24,6)",
    }
    return (
        stg_order_lines.join(orders, "order_id")
        .join(stg_products.select("product_id", "product_name", "category"), "product_id")
        .select(
            "order_line_id",
            "order_id",
            "product_id",
            "product_name",
            "category",
            "customer_id",
            "segment",
            "order_date",
            F.date_format("order_date", "yyyy-MM").alias("order_month"),
            "region_id",
            "region_name",
            "country",
            "quantity",
            "unit_price",
            "discount_percent",
            "unit_cost",
            *[m[k].cast(t).alias(k) for k, t in types.items()],
        )
    )


def dataset_profile(
    stg_regions: DataFrame,
    stg_products: DataFrame,
    stg_customers: DataFrame,
    stg_orders: DataFrame,
    stg_order_lines: DataFrame,
    enriched: DataFrame,
) -> DataFrame:
    """Staged row counts of the five sources and the first, last and inclusive span of sale dates."""
    counts = [
        df.agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        for name, df in (
            ("regions", stg_regions),
            ("products", stg_products),
            ("customers", stg_customers),
            ("orders", stg_orders),
            ("order_lines", stg_order_lines),
        )
    ]
    dates = enriched.agg(F.min("order_date").alias("first_sale_date"), F.max("order_date").alias("last_sale_date"))
    return one_row(counts + [dates]).select(
        *[F.col(f"{n}_rows").cast("long").alias(f"{n}_rows") for n in ("regions", "products", "customers", "orders", "order_lines")],
        "first_sale_date",
        "last_sale_date",
        (F.datediff("last_sale_date", "first_sale_date") + 1).cast("int").alias("day_span"),
    )


def overall_summary(stg_order_lines: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Company totals over all staged lines, overall margin, mean discount and lines per order."""
    m = line_measure_exprs(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"), F.col("unit_cost"))
    lines = stg_order_lines.agg(
        F.sum(m["gross_revenue"]).alias("g"),
        F.sum(m["net_revenue"]).alias("n"),
        F.sum(m["cogs"]).alias("c"),
        F.sum(m["gross_profit"]).alias("p"),
        F.sum("discount_percent").alias("d"),
        F.count(F.lit(1)).alias("lines"),
    )
    orders = stg_orders.agg(F.count(F.lit(1)).alias("orders"))
    return one_row([lines, orders]).select(
        round_money(F.col("g")).alias("total_gross_revenue"),
        round_money(F.col("n")).alias("total_net_revenue"),
        round_money(F.col("c")).alias("total_cogs"),
        round_money(F.col("p")).alias("total_gross_profit"),
        pct(F.col("p"), F.col("n")).alias("overall_margin_pct"),
        per(F.col("d"), F.col("lines")).alias("avg_discount_pct"),
        per(F.col("lines"), F.col("orders")).alias("avg_lines_per_order"),
    )


def repeat_customer_rate(stg_orders: DataFrame) -> DataFrame:
    """Distinct ordering customers, those with two or more orders, and their share in percent."""
    per_customer = stg_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.agg(
        F.count(F.lit(1)).cast("long").alias("ordering_customers"),
        F.count_if(F.col("n") >= 2).cast("long").alias("repeat_customers"),
    ).select(
        "ordering_customers",
        "repeat_customers",
        pct(F.col("repeat_customers"), F.col("ordering_customers")).alias("repeat_customer_rate_pct"),
    )


def _revenue_profit(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("net_revenue").alias("n"), F.sum("gross_profit").alias("p"))


def category_profitability(enriched: DataFrame) -> DataFrame:
    """Net revenue, profit and margin per category, with a revenue rank (largest first).

    Categories are a handful of labels, so the final ranking window is bounded.
    """
    g = _revenue_profit(enriched, ["category"])
    return g.select(
        "category",
        round_money(F.col("n")).alias("net_revenue"),
        round_money(F.col("p")).alias("gross_profit"),
        pct(F.col("p"), F.col("n")).alias("margin_pct"),
        F.rank().over(Window.orderBy(F.col("n").desc())).cast("int").alias("revenue_rank"),
    )


def top_regions(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k region names with most net revenue (nulls left out), with profit and margin."""
    g = _revenue_profit(enriched.where(F.col("region_name").isNotNull()), ["region_name"])
    top = g.orderBy(F.col("n").desc(), F.col("region_name")).limit(k)
    return top.select(
        "region_name",
        round_money(F.col("n")).alias("net_revenue"),
        round_money(F.col("p")).alias("gross_profit"),
        pct(F.col("p"), F.col("n")).alias("margin_pct"),
        F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("region_name"))).cast("int").alias("revenue_rank"),
    )


def peak_and_low_month(enriched: DataFrame) -> DataFrame:
    """The months with the highest and the lowest net revenue (earliest month on a tie)."""
    g = enriched.groupBy("order_month").agg(F.sum("net_revenue").alias("n"))
    # ties resolve to the earliest month: order by (revenue, reversed month) inside the struct
    best = g.agg(
        F.max_by("order_month", F.struct(F.col("n"), -F.unix_date(F.to_date(F.concat("order_month", F.lit("-01")))))).alias("peak_month"),
        F.min_by("order_month", F.struct(F.col("n"), F.col("order_month"))).alias("low_month"),
        F.max("n").alias("peak"),
        F.min("n").alias("low"),
    )
    return best.select(
        "peak_month",
        round_money(F.col("peak")).alias("peak_net_revenue"),
        "low_month",
        round_money(F.col("low")).alias("low_net_revenue"),
    )


def worst_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """How many products lose money overall, and the k with the lowest profit."""
    g = enriched.groupBy("product_id", "product_name").agg(
        F.sum("gross_profit").alias("p"), F.sum("net_revenue").alias("n"), F.sum("quantity").alias("u")
    )
    # the k lowest and the count of each of 256 groups of products give those of all
    group = Window.partitionBy(F.pmod(F.xxhash64("product_id"), F.lit(256)))
    losers = g.where(F.col("p") < 0).withColumns(
        {"place": F.row_number().over(group.orderBy("p", "product_id")), "in_group": F.count(F.lit(1)).over(group)}
    )
    lowest = losers.where(F.col("place") <= k)
    total = F.sum(F.when(F.col("place") == 1, F.col("in_group"))).over(Window.partitionBy())
    top = lowest.withColumn("loss_product_count", total).orderBy("p", "product_id").limit(k)
    return top.select(
        "product_id",
        "product_name",
        round_money(F.col("p")).alias("gross_profit"),
        round_money(F.col("n")).alias("net_revenue"),
        F.col("u").cast("long").alias("units"),
        F.row_number().over(Window.orderBy(F.col("p"), F.col("product_id"))).cast("int").alias("loss_rank"),
        "loss_product_count",
    )


def high_volume_products(enriched: DataFrame, stg_products: DataFrame, k: int = 5) -> DataFrame:
    """The k products selling the most units, with revenue, profit and catalog margin."""
    g = enriched.groupBy("product_id", "product_name").agg(
        F.sum("quantity").alias("u"), F.sum("net_revenue").alias("n"), F.sum("gross_profit").alias("p")
    )
    top = g.orderBy(F.col("u").desc(), F.col("product_id")).limit(k)
    catalog = stg_products.select(
        "product_id",
        pct(F.col("unit_price") - F.col("unit_cost"), F.col("unit_price")).alias("catalog_margin_pct"),
    )
    return top.join(catalog, "product_id", "left").select(
        "product_id",
        "product_name",
        F.col("u").cast("long").alias("units"),
        round_money(F.col("n")).alias("net_revenue"),
        round_money(F.col("p")).alias("gross_profit"),
        "catalog_margin_pct",
        F.row_number().over(Window.orderBy(F.col("u").desc(), F.col("product_id"))).cast("int").alias("volume_rank"),
    )


def segment_performance(enriched: DataFrame) -> DataFrame:
    """Distinct orders, net revenue and profit per customer segment (labels as stored)."""
    per_order = enriched.groupBy("segment", "order_id").agg(
        F.sum("net_revenue").alias("n"), F.sum("gross_profit").alias("p")
    )
    g = per_order.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("n").alias("n"), F.sum("p").alias("p")
    )
    return g.select(
        "segment",
        "orders",
        round_money(F.col("n")).alias("net_revenue"),
        round_money(F.col("p")).alias("gross_profit"),
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

ENRICHED_ORDER_LINES_SQL = with_warehouse("SELECT * FROM enriched")

DATASET_PROFILE_SQL = with_warehouse(
    """
SELECT (SELECT count(*) FROM stg_regions) AS regions_rows, (SELECT count(*) FROM stg_products) AS products_rows,
       (SELECT count(*) FROM stg_customers) AS customers_rows, (SELECT count(*) FROM stg_orders) AS orders_rows,
       (SELECT count(*) FROM stg_order_lines) AS order_lines_rows,
       (SELECT min(order_date) FROM enriched) AS first_sale_date, (SELECT max(order_date) FROM enriched) AS last_sale_date,
       CAST((SELECT max(order_date) - min(order_date) + 1 FROM enriched) AS INTEGER) AS day_span"""
)

COMPANY_TOTALS_SQL = with_warehouse(
    f"""
SELECT CAST(round(g, 2) AS DECIMAL(24,2)) AS total_gross_revenue, CAST(round(n, 2) AS DECIMAL(24,2)) AS total_net_revenue,
       CAST(round(c, 2) AS DECIMAL(24,2)) AS total_cogs, CAST(round(p, 2) AS DECIMAL(24,2)) AS total_gross_profit,
       {pct_sql('p', 'n', 6, 6)} AS overall_margin_pct,
       {per_sql('d', 'lines', 2, 0)} AS avg_discount_pct,
       {per_sql('lines', '(SELECT count(*) FROM stg_orders)', 0, 0)} AS avg_lines_per_order
FROM (
  SELECT sum(quantity * unit_price) AS g,
         sum(quantity * unit_price - quantity * unit_price * discount_percent * 0.01) AS n,
         sum(quantity * unit_cost) AS c,
         sum(quantity * unit_price - quantity * unit_price * discount_percent * 0.01 - quantity * unit_cost) AS p,
         sum(discount_percent) AS d, count(*) AS lines
  FROM stg_order_lines)"""
)

REPEAT_CUSTOMER_RATE_SQL = with_warehouse(
    f"""
SELECT ordering_customers, repeat_customers,
       {pct_sql('repeat_customers', 'ordering_customers', 0, 0)} AS repeat_customer_rate_pct
FROM (SELECT CAST(count(*) AS BIGINT) AS ordering_customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers
      FROM (SELECT customer_id, count(*) AS n FROM stg_orders GROUP BY customer_id))"""
)

CATEGORY_PROFITABILITY_SQL = with_warehouse(
    f"""
SELECT category, CAST(round(n, 2) AS DECIMAL(24,2)) AS net_revenue, CAST(round(p, 2) AS DECIMAL(24,2)) AS gross_profit,
       {pct_sql('p', 'n', 6, 6)} AS margin_pct, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS revenue_rank
FROM (SELECT category, sum(net_revenue) AS n, sum(gross_profit) AS p FROM enriched GROUP BY category)"""
)

TOP_REGIONS_SQL = with_warehouse(
    f"""
SELECT region_name, CAST(round(n, 2) AS DECIMAL(24,2)) AS net_revenue, CAST(round(p, 2) AS DECIMAL(24,2)) AS gross_profit,
       {pct_sql('p', 'n', 6, 6)} AS margin_pct,
       CAST(row_number() OVER (ORDER BY n DESC, region_name) AS INTEGER) AS revenue_rank
FROM (SELECT region_name, sum(net_revenue) AS n, sum(gross_profit) AS p FROM enriched
      WHERE region_name IS NOT NULL GROUP BY region_name)
ORDER BY n DESC, region_name LIMIT 5"""
)

PEAK_AND_LOW_MONTH_SQL = with_warehouse(
    """
SELECT (SELECT order_month FROM m ORDER BY n DESC, order_month LIMIT 1) AS peak_month,
       (SELECT CAST(round(max(n), 2) AS DECIMAL(24,2)) FROM m) AS peak_net_revenue,
       (SELECT order_month FROM m ORDER BY n, order_month LIMIT 1) AS low_month,
       (SELECT CAST(round(min(n), 2) AS DECIMAL(24,2)) FROM m) AS low_net_revenue""",
    "m AS (SELECT order_month, sum(net_revenue) AS n FROM enriched GROUP BY order_month)",
)

WORST_PRODUCTS_SQL = with_warehouse(
    """
SELECT product_id, product_name, CAST(round(p, 2) AS DECIMAL(24,2)) AS gross_profit,
       CAST(round(n, 2) AS DECIMAL(24,2)) AS net_revenue, CAST(u AS BIGINT) AS units,
       CAST(row_number() OVER (ORDER BY p, product_id) AS INTEGER) AS loss_rank,
       (SELECT CAST(count(*) AS BIGINT) FROM g WHERE p < 0) AS loss_product_count
FROM g WHERE p < 0 ORDER BY p, product_id LIMIT 5""",
    """g AS (SELECT product_id, product_name, sum(gross_profit) AS p, sum(net_revenue) AS n, sum(quantity) AS u
            FROM enriched GROUP BY product_id, product_name)""",
)

HIGH_VOLUME_PRODUCTS_SQL = with_warehouse(
    f"""
SELECT g.product_id, g.product_name, CAST(g.u AS BIGINT) AS units, CAST(round(g.n, 2) AS DECIMAL(24,2)) AS net_revenue,
       CAST(round(g.p, 2) AS DECIMAL(24,2)) AS gross_profit,
       {pct_sql('s.unit_price - s.unit_cost', 's.unit_price')} AS catalog_margin_pct,
       CAST(row_number() OVER (ORDER BY g.u DESC, g.product_id) AS INTEGER) AS volume_rank
FROM g LEFT JOIN stg_products s ON s.product_id = g.product_id
ORDER BY g.u DESC, g.product_id LIMIT 5""",
    """g AS (SELECT product_id, product_name, sum(quantity) AS u, sum(net_revenue) AS n, sum(gross_profit) AS p
            FROM enriched GROUP BY product_id, product_name)""",
)

SEGMENT_PERFORMANCE_SQL = with_warehouse(
    """
SELECT segment, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(round(sum(net_revenue), 2) AS DECIMAL(24,2)) AS net_revenue,
       CAST(round(sum(gross_profit), 2) AS DECIMAL(24,2)) AS gross_profit
FROM enriched GROUP BY segment"""
)
