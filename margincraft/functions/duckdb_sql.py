"""Building blocks for the independent DuckDB reference SQL of each query.

The reference SQL states what a query returns without Spark: DuckDB runs it over the same raw
tables, registered as views under their table names, and tests compare the two results.  DuckDB
divides decimals in floating point, so ratios here use HUGEINT arithmetic on unscaled values and
round half away from zero exactly, like :func:`margincraft.functions.money.ratio`.
"""

from __future__ import annotations


def ratio_sql(num: str, den: str, num_scale: int = 2, den_scale: int = 2, times: int = 1, places: int = 2) -> str:
    """``times * num / den`` rounded half away from zero to ``places``; NULL when den is 0 or NULL."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    p = f"({n} * {times * 10**places * 10**den_scale})"
    q = f"({d} * {10**num_scale})"
    r = f"(sign({p}) * sign({q}) * ((2 * abs({p}) + abs({q})) // (2 * abs({q}))))"
    return (
        f"(CASE WHEN {q} = 0 OR {q} IS NULL THEN NULL "
        f"ELSE CAST(CAST({r} AS DECIMAL(18,0)) * CAST(0.{'0' * (places - 1)}1 AS DECIMAL({places + 1},{places})) "
        f"AS DECIMAL(38,{places})) END)"
    )


def pct_sql(num: str, den: str, num_scale: int = 2, den_scale: int = 2) -> str:
    return ratio_sql(num, den, num_scale, den_scale, times=100)


def per_sql(num: str, den: str, num_scale: int = 2, den_scale: int = 0) -> str:
    return ratio_sql(num, den, num_scale, den_scale)


def growth_sql(cur: str, prior: str, scale: int = 2) -> str:
    return ratio_sql(f"({cur}) - ({prior})", prior, scale, scale, times=100)


# The warehouse as common table expressions over the raw tables.  Surrogate keys are numbered within
# the hash groups that the Spark build uses.
WAREHOUSE_CTES = """
stg_regions AS (
  SELECT DISTINCT region_id, region_name, country FROM retail_regions
  WHERE region_id IS NOT NULL AND region_name IS NOT NULL AND country IS NOT NULL),
stg_products AS (
  SELECT DISTINCT product_id, product_name, category, unit_cost, unit_price FROM retail_products
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND unit_cost IS NOT NULL AND unit_price IS NOT NULL),
stg_customers AS (
  SELECT DISTINCT customer_id, customer_name, segment, join_date FROM retail_customers
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL AND join_date IS NOT NULL),
cur_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM retail_orders)
  WHERE rn = 1),
stg_orders AS (
  SELECT order_id, customer_id, order_date, region_id FROM cur_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND region_id IS NOT NULL),
cur_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY extracted_at DESC) AS rn FROM retail_order_lines)
  WHERE rn = 1),
stg_order_lines AS (
  SELECT order_line_id, order_id, product_id, quantity, unit_price,
         CAST(coalesce(discount_percent, 0) AS DECIMAL(5,2)) AS discount_percent, unit_cost
  FROM cur_lines
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL),
dim_region AS (SELECT CAST(row_number() OVER (ORDER BY region_id) AS BIGINT) AS region_key, * FROM stg_regions),
dim_product AS (SELECT CAST((row_number() OVER (PARTITION BY md5(product_id)[1:3] ORDER BY product_id) - 1) * 4096
                                 + CAST('0x' || md5(product_id)[1:3] AS INTEGER) + 1 AS BIGINT) AS product_key, * FROM stg_products),
dim_customer AS (SELECT CAST((row_number() OVER (PARTITION BY md5(customer_id)[1:3] ORDER BY customer_id) - 1) * 4096
                                 + CAST('0x' || md5(customer_id)[1:3] AS INTEGER) + 1 AS BIGINT) AS customer_key, * FROM stg_customers),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT DISTINCT order_date AS d FROM stg_orders)),
fact_sales AS (
  SELECT l.order_line_id, l.order_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         c.customer_key, p.product_key, r.region_key, l.quantity, l.unit_price, l.unit_cost, l.discount_percent,
         CAST(round(l.quantity * l.unit_price, 2) AS DECIMAL(14,2)) AS gross_revenue,
         CAST(round(l.quantity * l.unit_price * l.discount_percent * 0.01, 2) AS DECIMAL(14,2)) AS discount_amount,
         CAST(round(l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount_percent * 0.01, 2) AS DECIMAL(14,2)) AS net_revenue,
         CAST(round(l.quantity * l.unit_cost, 2) AS DECIMAL(14,2)) AS cogs,
         CAST(round(l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount_percent * 0.01
                    - l.quantity * l.unit_cost, 2) AS DECIMAL(14,2)) AS gross_profit,
         o.order_date
  FROM stg_order_lines l
  JOIN stg_orders o ON l.order_id = o.order_id
  JOIN dim_customer c ON o.customer_id = c.customer_id
  JOIN dim_region r ON o.region_id = r.region_id
  JOIN dim_product p ON l.product_id = p.product_id),
enriched AS (
  SELECT l.order_line_id, l.order_id, l.product_id, p.product_name, p.category, o.customer_id, c.segment,
         o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.region_id, r.region_name, r.country,
         l.quantity, l.unit_price, l.discount_percent, l.unit_cost,
         CAST(l.quantity * l.unit_price AS DECIMAL(24,2)) AS gross_revenue,
         CAST(l.quantity * l.unit_price * l.discount_percent * 0.01 AS DECIMAL(24,6)) AS discount_amount,
         CAST(l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount_percent * 0.01 AS DECIMAL(24,6)) AS net_revenue,
         CAST(l.quantity * l.unit_cost AS DECIMAL(24,2)) AS cogs,
         CAST(l.quantity * l.unit_price - l.quantity * l.unit_price * l.discount_percent * 0.01
              - l.quantity * l.unit_cost AS DECIMAL(24,6)) AS gross_profit
  FROM stg_order_lines l
  JOIN stg_orders o ON l.order_id = o.order_id
  JOIN stg_customers c ON o.customer_id = c.customer_id
  JOIN stg_products p ON l.product_id = p.product_id
  LEFT JOIN stg_regions r ON o.region_id = r.region_id)
"""


def with_warehouse(body: str, extra_ctes: str = "") -> str:
    """A query over the warehouse CTEs (plus optional extra CTEs) ending in ``body``."""
    ctes = WAREHOUSE_CTES.strip()
    if extra_ctes.strip():
        ctes = ctes + ",\n" + extra_ctes.strip()
    return f"WITH {ctes}\n{body.strip()}\n"
