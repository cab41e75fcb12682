"""Monthly net revenue and profit forecast for budget and variance planning.

Method: seasonal naive with year-over-year growth.  A future month is forecast from the same
calendar month one year earlier (or the latest year that has it), scaled by the growth of the last
twelve months over the twelve before.  Profit keeps the base month's margin.  When fewer than two
years of history exist the growth factor is 1; a calendar month without history falls back to the
mean month of the last year.

All steps are DataFrame operations on the monthly totals (one row per month); the heavy work is
the fact aggregation that produces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_COLUMNS = (
    "year", "month", "month_start_date", "months_ahead", "forecast_net_revenue", "forecast_gross_profit",
    "base_year", "base_net_revenue", "base_gross_profit", "growth_factor",
)


def _t(year, month):
    return year * 12 + (month - 1)


def revenue_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the ``horizon`` months after the last month with sales.

    ``monthly`` needs year, month, net_revenue and gross_profit, one row per month.
    """
    series = monthly.select(
        _t(F.col("year"), F.col("month")).alias("t"),
        F.col("net_revenue").cast("double").alias("rev"),
        F.col("gross_profit").cast("double").alias("prof"),
    )
    # one row per month: a window over all of them is bounded
    with_last = series.withColumn("last_t", F.max("t").over(Window.partitionBy(F.lit(1))))
    recent = F.col("t") > F.col("last_t") - 12
    prior = (F.col("t") <= F.col("last_t") - 12) & (F.col("t") > F.col("last_t") - 24)
    stats = with_last.groupBy("last_t").agg(
        F.sum(F.when(recent, F.col("rev"))).alias("recent_rev"),
        F.sum(F.when(prior, F.col("rev"))).alias("prior_rev"),
        F.count(F.when(prior, 1)).alias("prior_months"),
        F.avg(F.when(recent, F.col("rev"))).alias("recent_mean_rev"),
        F.avg(F.when(recent, F.col("prof"))).alias("recent_mean_prof"),
    )
    growth = F.when(
        (F.col("prior_months") == 12) & (F.col("prior_rev") > 0), F.col("recent_rev") / F.col("prior_rev")
    ).otherwise(F.lit(1.0))
    future = stats.select(
        "*", growth.alias("growth_factor"), F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    ).select(
        "months_ahead",
        "growth_factor",
        "recent_mean_rev",
        "recent_mean_prof",
        (F.col("last_t") + F.col("months_ahead")).alias("t"),
        (F.col("last_t") + F.col("months_ahead") - 12 * F.ceil(F.col("months_ahead") / 12)).alias("base_t"),
    )
    base = series.select(F.col("t").alias("base_t"), F.col("rev").alias("base_rev"), F.col("prof").alias("base_prof"))
    years_ahead = F.ceil(F.col("months_ahead") / 12)
    scale = F.pow(F.col("growth_factor"), years_ahead)
    rev_base = F.coalesce(F.col("base_rev"), F.col("recent_mean_rev"))
    prof_base = F.coalesce(F.col("base_prof"), F.col("recent_mean_prof"))
    out = future.join(base, "base_t", "left").select(
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        ((F.col("t") % 12) + 1).cast("int").alias("month"),
        "months_ahead",
        (rev_base * scale).alias("fr"),
        (F.when(rev_base != 0, prof_base / rev_base).otherwise(F.lit(0.0)) * rev_base * scale).alias("fp"),
        F.floor(F.col("base_t") / 12).cast("int").alias("base_year"),
        rev_base.alias("base_net_revenue"),
        prof_base.alias("base_gross_profit"),
        "growth_factor",
    )
    return out.select(
        "year",
        "month",
        F.make_date("year", "month", F.lit(1)).alias("month_start_date"),
        "months_ahead",
        F.round("fr", 2).alias("forecast_net_revenue"),
        F.round("fp", 2).alias("forecast_gross_profit"),
        "base_year",
        F.round("base_net_revenue", 2).alias("base_net_revenue"),
        F.round("base_gross_profit", 2).alias("base_gross_profit"),
        F.round("growth_factor", 6).alias("growth_factor"),
    ).orderBy("months_ahead")

