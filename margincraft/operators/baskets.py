"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.functions.lineage import materialize

_AMOUNTS = ("net_revenue", "gross_profit")


def products_bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each pair of products that share an order, how often, and what the two earn in those orders.

    ``lift`` compares the shared orders with those expected if the two were ordered independently; above 1
    they go together.  ``product_id_a`` is the smaller id.  Every pair is kept, however rare.

    Lines shrink to a row per order and product, which are stored once for the pairs and the single counts.
    Pairs are formed within an order, so they grow with the orders' sizes and not with a product's sales.
    """
    products = dim_product.select("product_key", "product_id")
    baskets = fact.groupBy("order_id", "product_key").agg(*[F.sum(c).alias(c) for c in _AMOUNTS])
    baskets = materialize(baskets.join(products, "product_key").drop("product_key"))
    orders = baskets.select("order_id").distinct().count()
    singles = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))

    side = lambda name: baskets.select("order_id", F.col("product_id").alias(f"product_id_{name}"), *[F.col(c).alias(f"{c}_{name}") for c in _AMOUNTS])
    pairs = side("a").join(side("b"), "order_id").where("product_id_a < product_id_b").groupBy("product_id_a", "product_id_b").agg(
        F.count("*").alias("orders_together"), *[F.sum(F.col(f"{c}_a") + F.col(f"{c}_b")).cast("decimal(24,2)").alias(c) for c in _AMOUNTS]
    )
    for name in "ab":
        pairs = pairs.join(singles.toDF(f"product_id_{name}", f"orders_{name}"), f"product_id_{name}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * F.lit(orders) / expected
    return pairs.select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"), *_AMOUNTS)


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

PRODUCT_PAIRS_SQL = with_warehouse(
    """
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together,
       any_value(sa.n) AS orders_a, any_value(sb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM fact_sales) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift,
       CAST(sum(a.r + b.r) AS DECIMAL(24,2)) AS net_revenue, CAST(sum(a.p + b.p) AS DECIMAL(24,2)) AS gross_profit
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN singles sa ON sa.product_id = a.product_id JOIN singles sb ON sb.product_id = b.product_id
GROUP BY 1, 2""",
    """
baskets AS (SELECT order_id, product_id, sum(net_revenue) AS r, sum(gross_profit) AS p
            FROM fact_sales JOIN dim_product USING (product_key) GROUP BY 1, 2),
singles AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)""",
)
