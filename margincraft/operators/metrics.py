"""Company-wide monthly metrics built from the sales fact.

``sales_monthly`` is the base: one row per calendar month with sales.  The margin, order-value and
growth views, and the executive trend table, all derive from that one small aggregate, so the fact
is scanned once however many of them a job needs.

Distinct counts are computed by nested grouping instead of several ``countDistinct`` in one
aggregate (which would make Spark expand every row once per distinct column): lines are grouped
per (month, customer) first, counting that customer's distinct orders (an order belongs to exactly
one customer), then per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions.calendar import MONTH5, key_month, key_year, month_columns
from margincraft.functions.duckdb_sql import growth_sql, pct_sql, per_sql, with_warehouse
from margincraft.functions.money import growth, pct, per

_MONEY = {
    "gross_revenue": "gross_revenue",
    "total_discount_amount": "discount_amount",
    "net_revenue": "net_revenue",
    "total_cogs": "cogs",
    "gross_profit": "gross_profit",
}

SALES_MONTHLY_COLUMNS = MONTH5 + (
    "gross_revenue",
    "total_discount_amount",
    "net_revenue",
    "total_cogs",
    "gross_profit",
    "order_count",
    "customer_count",
    "order_line_count",
    "units_sold",
)


def with_year_month(fact: DataFrame) -> DataFrame:
    """Add the order's year and month, derived from the integer date key."""
    return fact.withColumns({"year": key_year(F.col("date_key")), "month": key_month(F.col("date_key"))})


def sales_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sums of the five measures and units, with distinct orders, customers and lines."""
    per_customer = (
        with_year_month(fact)
        .groupBy("year", "month", "customer_key")
        .agg(
            *[F.sum(src).alias(dst) for dst, src in _MONEY.items()],
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
        )
    )
    monthly = per_customer.groupBy("year", "month").agg(
        *[F.sum(c).cast("decimal(24,2)").alias(c) for c in _MONEY],
        F.sum("orders").cast("long").alias("order_count"),
        F.count(F.lit(1)).cast("long").alias("customer_count"),
        # order_line_id is unique in the fact, so counting lines counts distinct ids
        F.sum("lines").cast("long").alias("order_line_count"),
        F.sum("units").cast("long").alias("units_sold"),
    )
    return monthly.select(*month_columns(), *SALES_MONTHLY_COLUMNS[5:])


def revenue_monthly(monthly: DataFrame) -> DataFrame:
    """The public monthly revenue view: the same rows and columns as ``sales_monthly``."""
    return monthly.select(*SALES_MONTHLY_COLUMNS)


def profit_margin_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly profit margin, discount rate and cost share of net revenue, in percent."""
    return monthly.select(
        *MONTH5,
        "net_revenue",
        "gross_profit",
        "gross_revenue",
        "total_cogs",
        "total_discount_amount",
        pct(F.col("gross_profit"), F.col("net_revenue")).alias("profit_margin_pct"),
        pct(F.col("total_discount_amount"), F.col("gross_revenue")).alias("discount_rate_pct"),
        pct(F.col("total_cogs"), F.col("net_revenue")).alias("cogs_pct_of_revenue"),
        "order_count",
        "customer_count",
    )


def _aov_columns() -> list:
    return [
        per(F.col("net_revenue"), F.col("order_count")).alias("average_order_value"),
        per(F.col("gross_profit"), F.col("order_count")).alias("average_profit_per_order"),
        per(F.col("units_sold"), F.col("order_count")).alias("average_units_per_order"),
    ]


def aov_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly average order value, profit per order and units per order."""
    return monthly.select(*MONTH5, "net_revenue", "order_count", *_aov_columns())


_GROWTH_BASE = {
    "revenue": ("net_revenue", "decimal(24,2)"),
    "profit": ("gross_profit", "decimal(24,2)"),
    "orders": ("order_count", "bigint"),
    "aov": ("average_order_value", "decimal(38,2)"),
}


def _growth_input(monthly: DataFrame) -> DataFrame:
    return monthly.select(
        *MONTH5,
        "net_revenue",
        "gross_profit",
        "order_count",
        per(F.col("net_revenue"), F.col("order_count")).alias("average_order_value"),
    )


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Growth of revenue, profit, orders and AOV against the previous month with sales.

    Months are few (one row each), so one ordered window over them is bounded.
    """
    base = _growth_input(monthly)
    w = Window.orderBy("year", "month")
    with_prior = base.withColumns(
        {f"prior_month_{k}": F.lag(src).over(w) for k, (src, _) in _GROWTH_BASE.items()}
    )
    return with_prior.select(
        *MONTH5,
        "net_revenue",
        "prior_month_revenue",
        "gross_profit",
        "prior_month_profit",
        "order_count",
        "prior_month_orders",
        "average_order_value",
        "prior_month_aov",
        *[
            growth(F.col(src), F.col(f"prior_month_{k}")).alias(f"{k}_mom_growth_pct")
            for k, (src, _) in _GROWTH_BASE.items()
        ],
    )


def _prior_year(col: str, *partition: str):
    """The value of ``col`` in the same calendar month one year earlier, or null.

    A lag within the calendar month ordered by year finds the previous year with data; it counts
    only when that year is exactly one earlier.  No join: one small window over monthly rows.
    """
    w = Window.partitionBy(*partition, "month").orderBy("year")
    return F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(col).over(w))


def yoy_growth(monthly: DataFrame) -> DataFrame:
    """Growth of revenue, profit, orders and AOV against the same month one calendar year earlier.

    A month with no sales a year earlier gets nulls.
    """
    base = _growth_input(monthly)
    with_prior = base.withColumns({f"prior_year_{k}": _prior_year(src) for k, (src, _) in _GROWTH_BASE.items()})
    return with_prior.select(
        *MONTH5,
        "net_revenue",
        "prior_year_revenue",
        "gross_profit",
        "prior_year_profit",
        "order_count",
        "prior_year_orders",
        "average_order_value",
        "prior_year_aov",
        *[
            growth(F.col(src), F.col(f"prior_year_{k}")).alias(f"{k}_yoy_growth_pct")
            for k, (src, _) in _GROWTH_BASE.items()
        ],
    )


MONTHLY_TRENDS_COLUMNS = (
    "year", "month", "month_name", "month_start_date", "year_month_key",
    "gross_revenue", "total_discount_amount", "net_revenue", "gross_profit",
    "profit_margin_pct", "discount_rate_pct",
    "order_count", "customer_count", "order_line_count", "units_sold",
    "average_order_value", "average_profit_per_order", "average_units_per_order",
    "revenue_mom_growth_pct", "profit_mom_growth_pct", "orders_mom_growth_pct", "aov_mom_growth_pct",
    "revenue_yoy_growth_pct", "profit_yoy_growth_pct", "orders_yoy_growth_pct", "aov_yoy_growth_pct",
)


def monthly_trends(monthly: DataFrame, *within: str) -> DataFrame:
    """Executive trend table: totals, margins, order averages and both growth families per month.

    One pass over the monthly rows: ratios are columns, month-over-month growth is a lag over all
    months and year-over-year growth a lag within each calendar month.  With columns ``within``, rows
    equal in them form a table of their own, and the columns are kept.
    """
    base = monthly.select(
        "*",
        pct(F.col("gross_profit"), F.col("net_revenue")).alias("profit_margin_pct"),
        pct(F.col("total_discount_amount"), F.col("gross_revenue")).alias("discount_rate_pct"),
        *_aov_columns(),
    )
    w = Window.partitionBy(*within).orderBy("year", "month")
    mom = {f"__mom_{k}": F.lag(src).over(w) for k, (src, _) in _GROWTH_BASE.items()}
    yoy = {f"__yoy_{k}": _prior_year(src, *within) for k, (src, _) in _GROWTH_BASE.items()}
    with_prior = base.withColumns(mom).withColumns(yoy)
    growths = {}
    for k, (src, _) in _GROWTH_BASE.items():
        growths[f"{k}_mom_growth_pct"] = growth(F.col(src), F.col(f"__mom_{k}"))
        growths[f"{k}_yoy_growth_pct"] = growth(F.col(src), F.col(f"__yoy_{k}"))
    return with_prior.withColumns(growths).select(*MONTHLY_TRENDS_COLUMNS, *within)


def sales_daily(fact: DataFrame, dim_region_df: DataFrame) -> DataFrame:
    """Net revenue, profit and distinct orders per order date and region."""
    daily = fact.groupBy("date_key", "region_key").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
        F.countDistinct("order_id").alias("order_count"),
    )
    return daily.join(F.broadcast(dim_region_df.select("region_key", "region_id")), "region_key").select(
        F.make_date(key_year(F.col("date_key")), key_month(F.col("date_key")), (F.col("date_key") % 100).cast("int")).alias("order_date"),
        "region_id",
        "net_revenue",
        "gross_profit",
        F.col("order_count").cast("long").alias("order_count"),
    )


def category_yoy_growth(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Year-over-year revenue and profit growth per product category and month.

    The fact is summed per (product, month) before the product join, so the join sees one row per
    product-month instead of one per line.
    """
    per_product = with_year_month(fact).groupBy("product_key", "year", "month").agg(
        F.sum("net_revenue").alias("net_revenue"), F.sum("gross_profit").alias("gross_profit")
    )
    per_category = (
        per_product.join(dim_product_df.select("product_key", "category"), "product_key")
        .groupBy("category", "year", "month")
        .agg(
            F.sum("net_revenue").cast("decimal(24,2)").alias("net_revenue"),
            F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
        )
    )
    with_prior = per_category.withColumns(
        {
            "prior_year_revenue": _prior_year("net_revenue", "category"),
            "prior_year_profit": _prior_year("gross_profit", "category"),
        }
    )
    return with_prior.select(
        "category",
        "year",
        "month",
        "net_revenue",
        "prior_year_revenue",
        growth(F.col("net_revenue"), F.col("prior_year_revenue")).alias("revenue_yoy_growth_pct"),
        "gross_profit",
        "prior_year_profit",
        growth(F.col("gross_profit"), F.col("prior_year_profit")).alias("profit_yoy_growth_pct"),
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

_MONTHLY_CTE = """
monthly AS (
  SELECT y AS year, m AS month, strftime(make_date(y, m, 1), '%B') AS month_name,
         make_date(y, m, 1) AS month_start_date, CAST(y * 100 + m AS INTEGER) AS year_month_key,
         CAST(sum(gross_revenue) AS DECIMAL(24,2)) AS gross_revenue,
         CAST(sum(discount_amount) AS DECIMAL(24,2)) AS total_discount_amount,
         CAST(sum(net_revenue) AS DECIMAL(24,2)) AS net_revenue,
         CAST(sum(cogs) AS DECIMAL(24,2)) AS total_cogs,
         CAST(sum(gross_profit) AS DECIMAL(24,2)) AS gross_profit,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
         CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count,
         CAST(count(DISTINCT order_line_id) AS BIGINT) AS order_line_count,
         CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m FROM fact_sales)
  GROUP BY y, m)
"""

_AOV = f"""
  {per_sql('net_revenue', 'order_count')} AS average_order_value,
  {per_sql('gross_profit', 'order_count')} AS average_profit_per_order,
  {per_sql('units_sold', 'order_count', 0, 0)} AS average_units_per_order"""

_GROWTH_INPUT_CTE = f"""
growth_input AS (
  SELECT year, month, month_name, month_start_date, year_month_key, net_revenue, gross_profit, order_count,
         {per_sql('net_revenue', 'order_count')} AS average_order_value
  FROM monthly)
"""

_MOM_CTE = f"""
mom AS (
  SELECT *,
    {growth_sql('net_revenue', 'prior_month_revenue')} AS revenue_mom_growth_pct,
    {growth_sql('gross_profit', 'prior_month_profit')} AS profit_mom_growth_pct,
    {growth_sql('order_count', 'prior_month_orders', 0)} AS orders_mom_growth_pct,
    {growth_sql('average_order_value', 'prior_month_aov')} AS aov_mom_growth_pct
  FROM (
    SELECT *, lag(net_revenue) OVER w AS prior_month_revenue, lag(gross_profit) OVER w AS prior_month_profit,
           lag(order_count) OVER w AS prior_month_orders, lag(average_order_value) OVER w AS prior_month_aov
    FROM growth_input WINDOW w AS (ORDER BY year, month)))
"""

_YOY_CTE = f"""
yoy AS (
  SELECT c.*, p.net_revenue AS prior_year_revenue, p.gross_profit AS prior_year_profit,
         p.order_count AS prior_year_orders, p.average_order_value AS prior_year_aov,
    {growth_sql('c.net_revenue', 'p.net_revenue')} AS revenue_yoy_growth_pct,
    {growth_sql('c.gross_profit', 'p.gross_profit')} AS profit_yoy_growth_pct,
    {growth_sql('c.order_count', 'p.order_count', 0)} AS orders_yoy_growth_pct,
    {growth_sql('c.average_order_value', 'p.average_order_value')} AS aov_yoy_growth_pct
  FROM growth_input c LEFT JOIN growth_input p ON p.year = c.year - 1 AND p.month = c.month)
"""

MONTHLY_SALES_TOTALS_SQL = with_warehouse("SELECT * FROM monthly", _MONTHLY_CTE)

MONTHLY_REVENUE_VIEW_SQL = MONTHLY_SALES_TOTALS_SQL

MONTHLY_PROFIT_MARGIN_SQL = with_warehouse(
    f"""
SELECT year, month, month_name, month_start_date, year_month_key, net_revenue, gross_profit, gross_revenue,
       total_cogs, total_discount_amount,
       {pct_sql('gross_profit', 'net_revenue')} AS profit_margin_pct,
       {pct_sql('total_discount_amount', 'gross_revenue')} AS discount_rate_pct,
       {pct_sql('total_cogs', 'net_revenue')} AS cogs_pct_of_revenue,
       order_count, customer_count
FROM monthly""",
    _MONTHLY_CTE,
)

MONTHLY_ORDER_AVERAGES_SQL = with_warehouse(
    f"SELECT year, month, month_name, month_start_date, year_month_key, net_revenue, order_count, {_AOV} FROM monthly",
    _MONTHLY_CTE,
)

MONTH_OVER_MONTH_GROWTH_SQL = with_warehouse(
    """
SELECT year, month, month_name, month_start_date, year_month_key, net_revenue, prior_month_revenue, gross_profit,
       prior_month_profit, order_count, prior_month_orders, average_order_value, prior_month_aov,
       revenue_mom_growth_pct, profit_mom_growth_pct, orders_mom_growth_pct, aov_mom_growth_pct
FROM mom""",
    _MONTHLY_CTE + "," + _GROWTH_INPUT_CTE + "," + _MOM_CTE,
)

YEAR_OVER_YEAR_GROWTH_SQL = with_warehouse(
    """
SELECT year, month, month_name, month_start_date, year_month_key, net_revenue, prior_year_revenue, gross_profit,
       prior_year_profit, order_count, prior_year_orders, average_order_value, prior_year_aov,
       revenue_yoy_growth_pct, profit_yoy_growth_pct, orders_yoy_growth_pct, aov_yoy_growth_pct
FROM yoy""",
    _MONTHLY_CTE + "," + _GROWTH_INPUT_CTE + "," + _YOY_CTE,
)

MONTHLY_TRENDS_SQL = with_warehouse(
    f"""
SELECT m.year, m.month, m.month_name, m.month_start_date, m.year_month_key, m.gross_revenue,
       m.total_discount_amount, m.net_revenue, m.gross_profit,
       {pct_sql('m.gross_profit', 'm.net_revenue')} AS profit_margin_pct,
       {pct_sql('m.total_discount_amount', 'm.gross_revenue')} AS discount_rate_pct,
       m.order_count, m.customer_count, m.order_line_count, m.units_sold,
       {per_sql('m.net_revenue', 'm.order_count')} AS average_order_value,
       {per_sql('m.gross_profit', 'm.order_count')} AS average_profit_per_order,
       {per_sql('m.units_sold', 'm.order_count', 0, 0)} AS average_units_per_order,
       mom.revenue_mom_growth_pct, mom.profit_mom_growth_pct, mom.orders_mom_growth_pct, mom.aov_mom_growth_pct,
       yoy.revenue_yoy_growth_pct, yoy.profit_yoy_growth_pct, yoy.orders_yoy_growth_pct, yoy.aov_yoy_growth_pct
FROM monthly m
JOIN mom ON mom.year = m.year AND mom.month = m.month
JOIN yoy ON yoy.year = m.year AND yoy.month = m.month""",
    _MONTHLY_CTE + "," + _GROWTH_INPUT_CTE + "," + _MOM_CTE + "," + _YOY_CTE,
)

DAILY_REGION_SALES_SQL = with_warehouse(
    """
SELECT f.order_date, r.region_id, CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue,
       CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit, CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count
FROM fact_sales f JOIN dim_region r ON f.region_key = r.region_key
GROUP BY f.order_date, r.region_id"""
)

CATEGORY_YEAR_OVER_YEAR_SQL = with_warehouse(
    f"""
SELECT c.category, c.year, c.month, c.net_revenue, p.net_revenue AS prior_year_revenue,
       {growth_sql('c.net_revenue', 'p.net_revenue')} AS revenue_yoy_growth_pct,
       c.gross_profit, p.gross_profit AS prior_year_profit,
       {growth_sql('c.gross_profit', 'p.gross_profit')} AS profit_yoy_growth_pct
FROM cat c LEFT JOIN cat p ON p.category = c.category AND p.year = c.year - 1 AND p.month = c.month""",
    """
cat AS (
  SELECT d.category, CAST(year(f.order_date) AS INTEGER) AS year, CAST(month(f.order_date) AS INTEGER) AS month,
         CAST(sum(f.net_revenue) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(f.gross_profit) AS DECIMAL(24,2)) AS gross_profit
  FROM fact_sales f JOIN dim_product d ON f.product_key = d.product_key
  GROUP BY 1, 2, 3)
""",
)
