"""How likely each customer is to buy again soon, learned from what customers did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from margincraft.functions.calendar import key_to_date
from margincraft.functions.lineage import materialize

_FEATURES = ("log_orders", "log_days_since_last", "log_days_since_first")


def _histories(fact: DataFrame, days_seen: dict[str, dt.date], days: int) -> DataFrame:
    """A row per customer and date in ``days_seen``: the features known then and whether an order followed within ``days``.

    All dates are looked at in one grouping by customer.  Customers without an order by a date have no row for it.
    """
    orders = fact.groupBy("customer_key", "order_id").agg(key_to_date(F.min("date_key")).alias("day"))

    def history(name: str, seen: dt.date) -> Column:
        past = F.when(F.col("day") <= F.lit(seen), F.col("day"))
        followed = (F.col("day") > F.lit(seen)) & (F.col("day") <= F.lit(seen + dt.timedelta(days)))
        since = lambda day: F.log1p(F.date_diff(F.lit(seen), day).cast("double"))
        values = (F.log(F.count(past).cast("double")), since(F.max(past)), since(F.min(past)))
        return F.struct(
            F.lit(name).alias("seen"), F.count(past).alias("orders"), F.max(followed.cast("double")).alias("bought_again"),
            *[value.alias(feature) for value, feature in zip(values, _FEATURES)],
        )

    histories = F.array(*[history(name, seen) for name, seen in days_seen.items()])
    return orders.groupBy("customer_key").agg(histories.alias("histories")).select("customer_key", F.inline("histories")).where("orders > 0")


def repurchase_scores(fact: DataFrame, dim_customer: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """The chance that each customer with an order by ``as_of`` orders again in the ``days`` after it.

    A logistic regression on the number of orders and the days since the last and the first one learns from two
    earlier dates: the latest one whose following days are over by ``as_of``, and the same day a year earlier, for
    the season.  Orders after ``as_of`` are not read.  Where no customer or every customer bought again, or nothing
    is there to learn from, all get one chance: that share with one customer of each kind added.
    """
    seen = {"now": as_of, "latest": as_of - dt.timedelta(days), "year_before": as_of - dt.timedelta(max(365, days))}
    if days >= 365:
        del seen["year_before"]  # the same date as the latest
    known = fact.where(F.col("date_key") <= int(f"{as_of:%Y%m%d}"))
    histories = materialize(_histories(known, seen, days))
    past = histories.where("seen <> 'now'")
    n, again = past.agg(F.count("*"), F.coalesce(F.sum("bought_again"), F.lit(0.0))).first()
    if 0 < again < n:
        rows = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(past)
        model = LogisticRegression(labelCol="bought_again").fit(rows)
        log_odds = sum((F.col(f) * float(w) for f, w in zip(_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-log_odds))
    else:
        chance = F.lit((again + 1) / (n + 2))
    scored = histories.where("seen = 'now'").select("customer_key", chance.alias("repurchase_probability"))
    return dim_customer.select("customer_key", "customer_id").join(scored, "customer_key").drop("customer_key")
