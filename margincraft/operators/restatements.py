"""Why the figures of closed months differ from those reported earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margincraft.functions.duckdb_sql import WAREHOUSE_CTES
from margincraft.operators import upsert
from margincraft.operators.metrics import with_year_month
from margincraft.sources.specs import ORDER_LINES, ORDERS

_GROUP = ("year", "month", "region_key")
_AMOUNTS = ("net_revenue", "gross_profit")


def restated_months(
    lines: DataFrame, orders: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, dim_region: DataFrame, reported_at: Column
) -> DataFrame:
    """What extracts after ``reported_at`` changed in the months closed by then, by month, region and reason.

    ``lines`` and ``orders`` are the raw versioned extracts.  A sale is ``late`` (new since the report),
    ``removed`` (gone since), ``moved`` (now in another month or region, so it counts in both) or ``corrected``
    (other revenue or profit).  The changes of a month and region add up to the difference of its totals.

    The fact is built once, with the report before and after it as two batches; only sales that hold in one of
    them alone go on from there.
    """
    batch = F.when(F.col("extracted_at") <= reported_at, 1).otherwise(2).cast("long").alias("since")
    lines = upsert.versions_over_time(lines.select("*", batch), ORDER_LINES)
    orders = upsert.versions_over_time(orders.select("*", batch), ORDERS)
    sales = upsert.sales_over_time(lines, orders, dim_product, dim_customer, dim_region)
    changed = with_year_month(sales.where("since = 2 or until = 2"))
    place, amounts = F.struct(*_GROUP).alias("place"), F.struct(*_AMOUNTS).alias("amounts")
    version = F.struct(place, amounts)
    pairs = changed.groupBy("order_line_id").agg(
        F.max(F.when(F.col("until") == 2, version)).alias("old"), F.max(F.when(F.col("since") == 2, version)).alias("new")
    )
    same_place = F.col("old.place") == F.col("new.place")
    reason = (
        F.when(F.col("old").isNull(), "late").when(F.col("new").isNull(), "removed").when(~same_place, "moved")
        .when(F.col("old.amounts") != F.col("new.amounts"), "corrected")
    )
    # one entry takes the old amounts out, one brings the new ones in; within one place they are one line
    entry = lambda side, sign, line: F.struct(
        F.col(f"{side}.place").alias("place"), line.alias("line"),
        *[(F.col(f"{side}.amounts.{c}") * sign).cast("decimal(24,2)").alias(c) for c in _AMOUNTS],
    )
    entries = F.array(entry("old", -1, F.lit(1)), entry("new", 1, F.when(F.col("reason") == "corrected", 0).otherwise(1)))
    entries = pairs.withColumn("reason", reason).where("reason is not null").select("reason", F.inline(entries)).where("place is not null")
    next_month = F.add_months(F.make_date("place.year", "place.month", F.lit(1)), 1)
    # in whole days since 1970, so that the session's time zone does not matter
    closed = F.unix_date(next_month) * F.lit(86_400_000_000) <= F.unix_micros(reported_at)
    totals = entries.where(closed).groupBy("place", "reason").agg(F.sum("line").alias("line_count"), *[F.sum(c).cast("decimal(24,2)").alias(c) for c in _AMOUNTS])
    # the region list is fixed and small
    return totals.select("place.*", "*").join(F.broadcast(dim_region.select("region_key", "region_id")), "region_key").select(
        "year", "month", "region_id", "reason", "line_count", F.col("net_revenue").alias("revenue_change"), F.col("gross_profit").alias("profit_change")
    )


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

_SALES = "SELECT f.*, year(order_date) AS y, month(order_date) AS m, region_id AS r FROM fact_sales f JOIN dim_region USING (region_key)"
_NOW = f"(WITH {WAREHOUSE_CTES} {_SALES})"
_REPORTED = _NOW.replace("FROM retail_orders)", "FROM retail_orders WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')").replace(
    "FROM retail_order_lines)", "FROM retail_order_lines WHERE extracted_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')"
)

#: For a report of 1 January 2025.
RESTATED_MONTHS_SQL = f"""
WITH both_sides AS (
  SELECT b.y AS by_, b.m AS bm, b.r AS br, b.net_revenue AS bn, b.gross_profit AS bp, n.y AS ny, n.m AS nm, n.r AS nr, n.net_revenue AS nn, n.gross_profit AS np,
    CASE WHEN b.order_line_id IS NULL THEN 'late' WHEN n.order_line_id IS NULL THEN 'removed'
         WHEN b.y <> n.y OR b.m <> n.m OR b.r <> n.r THEN 'moved'
         WHEN b.net_revenue <> n.net_revenue OR b.gross_profit <> n.gross_profit THEN 'corrected' END AS reason
  FROM {_REPORTED} b FULL JOIN {_NOW} n ON b.order_line_id = n.order_line_id),
entries AS (
  SELECT by_ AS y, bm AS m, br AS r, reason, -bn AS dn, -bp AS dp FROM both_sides WHERE reason IN ('removed', 'moved')
  UNION ALL SELECT ny, nm, nr, reason, nn, np FROM both_sides WHERE reason IN ('late', 'moved')
  UNION ALL SELECT ny, nm, nr, reason, nn - bn, np - bp FROM both_sides WHERE reason = 'corrected')
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, r AS region_id, reason, count(*) AS line_count,
       CAST(sum(dn) AS DECIMAL(24,2)) AS revenue_change, CAST(sum(dp) AS DECIMAL(24,2)) AS profit_change
FROM entries WHERE y < 2025 GROUP BY ALL
"""
