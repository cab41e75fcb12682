"""The five dashboard measures for any slice of the sales fact.

Total Revenue (net revenue), Total Profit (gross profit), Profit Margin (profit / revenue as a
fraction, 0 when revenue is 0), Total Orders (a plain count of order ids, so on line-grain data it
counts lines) and Average Order Value (revenue / orders, 0 when there are none).  Distinct orders
are reported beside the literal count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margincraft.functions.calendar import key_month, key_year
from margincraft.functions.duckdb_sql import with_warehouse


def _ratio_or_zero(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def measures(sales: DataFrame, *dims: str, distinct_orders: bool = False) -> DataFrame:
    """The five measures grouped by ``dims`` (none for the overall slice).

    Average order value divides by the literal count of order ids by default; with
    ``distinct_orders`` it divides by distinct orders, which agrees with the monthly order averages.
    """
    g = sales.groupBy(*dims).agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("total_profit"),
        F.count("order_id").cast("long").alias("total_orders"),
        F.countDistinct("order_id").cast("long").alias("distinct_orders"),
    )
    return _with_ratios(g, dims, distinct_orders)


def _with_ratios(totals: DataFrame, dims: tuple[str, ...], distinct_orders: bool) -> DataFrame:
    return totals.select(
        *dims,
        "total_revenue",
        "total_profit",
        _ratio_or_zero(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin"),
        "total_orders",
        "distinct_orders",
        _ratio_or_zero(
            F.col("total_revenue"), F.col("distinct_orders") if distinct_orders else F.col("total_orders")
        ).alias("average_order_value"),
    )


def sales_with_slices(
    fact: DataFrame, dim_product_df: DataFrame, dim_region_df: DataFrame, dim_customer_df: DataFrame | None = None
) -> DataFrame:
    """Fact lines with the slice labels: month (yyyy-MM), category, region name and segment.

    Without customers the lines keep ``customer_key`` in place of the segment.
    """
    month = F.format_string("%04d-%02d", key_year(F.col("date_key")), key_month(F.col("date_key")))
    sales = (
        fact.select("order_id", "net_revenue", "gross_profit", "product_key", "region_key", "customer_key",
                    month.alias("month"))
        .join(dim_product_df.select("product_key", "category"), "product_key")
        .join(F.broadcast(dim_region_df.select("region_key", "region_name")), "region_key")
    )
    return sales if dim_customer_df is None else sales.join(dim_customer_df.select("customer_key", "segment"), "customer_key")


SLICES = (
    # slice_type, label column
    ("month", "month"),
    ("category", "category"),
    ("region", "region_name"),
    ("segment", "segment"),
)


def dashboard_measures(sales: DataFrame, distinct_orders: bool = False, dim_customer_df: DataFrame | None = None) -> DataFrame:
    """Measures for the overall, month, category, region and segment slices in one table.

    Lines are first summed per order and category.  An order lies in one month, region and segment, so
    it then adds one row to each slice that it belongs to, and counting rows counts orders.

    If ``dim_customer_df`` is given, ``sales`` need no segment: each customer's totals take it instead, so lines
    are not shuffled by customer.
    """
    segment = "segment" if dim_customer_df is None else "customer_key"
    of_order = ["order_id", "month", "region_name", segment]
    amounts = ("net_revenue", "gross_profit", "lines")
    parts = sales.groupBy(*of_order, "category").agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("gross_profit").alias("gross_profit"), F.count("order_id").alias("lines")
    )
    orders = parts.groupBy(*of_order).agg(
        *[F.sum(c).alias(c) for c in amounts], F.collect_list(F.struct("category", *amounts)).alias("parts")
    )

    def in_slice(kind: str, value: Column, source) -> Column:
        names = {"net_revenue": "decimal(38,2)", "gross_profit": "decimal(38,2)", "lines": "long"}
        sums = [source[c].cast(t).alias(c) for c, t in names.items()]
        return F.struct(F.lit(kind).alias("slice_type"), value.cast("string").alias("slice_value"), *sums)

    whole = {c: F.col(c) for c in amounts}
    slices = [in_slice("overall", F.lit("all"), whole)]
    slices += [in_slice(t, F.col(segment if c == "segment" else c), whole) for t, c in SLICES if c != "category"]
    by_category = F.transform("parts", lambda part: in_slice("category", part["category"], part))
    sliced = orders.select("order_id", F.inline(F.concat(F.array(*slices), by_category)))
    totals = sliced.groupBy("slice_type", "slice_value").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("total_revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("total_profit"),
        F.sum("lines").cast("long").alias("total_orders"),
        F.count("order_id").cast("long").alias("distinct_orders"),
    )
    if dim_customer_df is not None:
        of_customer = F.lit("segment").alias("slice_type"), F.col("customer_key").cast("string").alias("slice_value"), "segment"
        totals = totals.join(dim_customer_df.select(*of_customer), ["slice_type", "slice_value"], "left")
        value = F.when(F.col("slice_type") == "segment", F.col("segment")).otherwise(F.col("slice_value"))
        sums = [F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in ("total_revenue", "total_profit", "total_orders", "distinct_orders")]
        totals = totals.groupBy("slice_type", value.alias("slice_value")).agg(*sums)
    return _with_ratios(totals, ("slice_type", "slice_value"), distinct_orders)


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

DASHBOARD_MEASURES_SQL = with_warehouse(
    """
SELECT slice_type, slice_value, CAST(sum(net_revenue) AS DECIMAL(24,2)) AS total_revenue,
       CAST(sum(gross_profit) AS DECIMAL(24,2)) AS total_profit,
       coalesce(CAST(sum(gross_profit) AS DOUBLE) / nullif(CAST(sum(net_revenue) AS DOUBLE), 0), 0.0) AS profit_margin,
       CAST(count(order_id) AS BIGINT) AS total_orders, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       coalesce(CAST(sum(net_revenue) AS DOUBLE) / nullif(count(order_id), 0), 0.0) AS average_order_value
FROM (
  SELECT 'overall' AS slice_type, 'all' AS slice_value, order_id, net_revenue, gross_profit FROM s
  UNION ALL SELECT 'month', month, order_id, net_revenue, gross_profit FROM s
  UNION ALL SELECT 'category', category, order_id, net_revenue, gross_profit FROM s
  UNION ALL SELECT 'region', region_name, order_id, net_revenue, gross_profit FROM s
  UNION ALL SELECT 'segment', segment, order_id, net_revenue, gross_profit FROM s)
GROUP BY slice_type, slice_value""",
    """
s AS (
  SELECT f.order_id, f.net_revenue, f.gross_profit, strftime(f.order_date, '%Y-%m') AS month, p.category,
         r.region_name, c.segment
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_region r ON f.region_key = r.region_key JOIN dim_customer c ON f.customer_key = c.customer_key)
""",
)
