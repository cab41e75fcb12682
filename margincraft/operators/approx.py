"""Approximate monthly distinct counts, best-selling products and spend tertiles.

These trade exactness for a bounded cost at scale: sketches instead of exact distinct sets, and
quantile cut points instead of a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.functions import ranking
from margincraft.functions.lineage import materialize
from margincraft.operators.metrics import with_year_month

# HyperLogLog++ relative standard deviation; 5 standard deviations stay inside a 5% error.
DISTINCT_RSD = 0.01


def approx_monthly_distinct_counts(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month with sales: HyperLogLog estimates of distinct orders and distinct customers.

    Each task keeps one small sketch per month, so the shuffle carries sketches, not ids.
    """
    return (
        with_year_month(fact)
        .groupBy("year", "month")
        .agg(
            F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_order_count"),
            F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customer_count"),
        )
    )


def approx_top_products(fact: DataFrame, dim_product_df: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most units.

    Units per product are summed with map-side combining, so a product holding a large share of
    all lines costs one partial row per task; the top k then come from a distributed top-k.  The
    units are exact, well inside the allowed error.
    """
    units = fact.groupBy("product_key").agg(F.sum("quantity").alias("units"))
    top = units.orderBy(F.col("units").desc(), F.col("product_key")).limit(k)
    return top.join(dim_product_df.select("product_key", "product_id"), "product_key").select(
        "product_id", F.col("units").cast("double").alias("approx_units")
    )


def approx_customer_value_tertiles(fact: DataFrame, dim_customer_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Spend tertiles from approximate quantile cut points, without a global sort.

    Customers above the upper cut are tile 1, above the lower cut tile 2, the rest tile 3.
    Customers whose spend equals a cut value are split between the neighbouring tiles in the order of
    their ids, so that the tiles come out equal; equal spends straddle only a boundary.
    """
    spend = materialize(
        fact.groupBy("customer_key")
        .agg(F.sum("net_revenue").cast("decimal(24,2)").alias("total_spend"))
        .join(dim_customer_df.select("customer_key", "customer_id"), "customer_key")
        .select("customer_id", "total_spend")
    )
    cuts = spend.agg(
        F.percentile_approx("total_spend", [1 / 3, 2 / 3], accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    n = cuts["n"]
    if n == 0:
        return spend.withColumn("value_tertile", F.lit(None).cast("int"))
    low_cut, high_cut = cuts["q"][0], cuts["q"][1]
    s = F.col("total_spend")
    counts = spend.agg(
        F.count_if(s > high_cut).alias("above_high"), F.count_if(s > low_cut).alias("above_low")
    ).collect()[0]
    first_end = math.ceil(n / 3)
    second_end = first_end + math.ceil((n - first_end) / 2)
    # customers that share a cut value are numbered, and as many as still fit go to the higher tile
    at_high = ranking.row_number(spend.where(s == high_cut), [F.col("customer_id")], "place")
    place = F.col("place") + F.lit(counts["above_high"])
    tiles = at_high.withColumn("value_tertile", F.when(place <= first_end, 1).when(place <= second_end, 2).otherwise(3))
    if low_cut != high_cut:
        tiles = tiles.withColumn("value_tertile", F.least("value_tertile", F.lit(2)))
        at_low = ranking.row_number(spend.where(s == low_cut), [F.col("customer_id")], "place")
        place = F.col("place") + F.lit(counts["above_low"])
        tiles = tiles.unionByName(at_low.withColumn("value_tertile", F.when(place <= second_end, 2).otherwise(3)))
    others = spend.where((s != high_cut) & (s != low_cut))
    others = others.withColumn("value_tertile", F.when(s > high_cut, 1).when(s > low_cut, 2).otherwise(3))
    columns = ["customer_id", "total_spend", F.col("value_tertile").cast("int").alias("value_tertile")]
    return others.select(*columns).unionByName(tiles.select(*columns))
