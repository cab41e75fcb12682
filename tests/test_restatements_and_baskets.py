"""Restated months, product pairs and repurchase scores on hand-computed rows and against plain computations."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import pytest

from margincraft.functions.calendar import utc_instant
from margincraft.operators import baskets, repurchase, restatements
from margincraft.operators.star import Warehouse
from margincraft.plans import queries as Q
from tests.compare import diff_report
from tests.fixtures import LINES, ORDERS, T0, raw_tables

LATER = T0 + dt.timedelta(days=40)


def restated(spark, lines, orders, as_of="2024-03-15"):
    w = Warehouse(raw=raw_tables(spark, order_lines=lines, orders=orders))
    rows = restatements.restated_months(w.raw.order_lines, w.raw.orders, w.dim_product, w.dim_customer, w.dim_region, utc_instant(as_of))
    return {tuple(r)[:4]: tuple(r)[4:] for r in rows.collect()}


def test_each_reason_by_hand(spark):
    lines = [
        *LINES,
        ("L2", "O1", "B", 1, D("100.00"), D("0"), D("60.00"), LATER),  # corrected: one lamp, not two
        ("L4", "O3", "B", None, D("100.00"), D("5"), D("60.00"), LATER),  # incomplete now, so removed
        ("L7", "O2", "A", 1, D("2.00"), None, D("1.00"), LATER),  # late
        ("L6", "O4", "B", 1, D("100.00"), D("100"), D("60.00"), LATER),  # sent again, unchanged
    ]
    orders = [*ORDERS, ("O4", "C3", dt.date(2024, 1, 7), "R1", LATER)]  # moved to another region with both lines
    found = restated(spark, lines, orders)
    assert found == {
        (2023, 1, "R1", "corrected"): (1, D("-100.00"), D("-40.00")),
        (2023, 4, "R2", "removed"): (1, D("-285.00"), D("-105.00")),
        (2023, 2, "R1", "late"): (1, D("2.00"), D("1.00")),
        (2024, 1, "R2", "moved"): (2, D("-319.96"), D("120.04")),
        (2024, 1, "R1", "moved"): (2, D("319.96"), D("-120.04")),
    }
    assert restated(spark, LINES, ORDERS) == {}


def test_months_close_at_their_end_in_utc(spark):
    late = [(*line[:7], LATER) for line in LINES]
    early = dt.datetime(2024, 1, 31, 23, 59, 59).isoformat()
    assert {key[:2] for key in restated(spark, late, ORDERS, early)} == {(2023, 1), (2023, 2), (2023, 4)}
    assert (2024, 1) in {key[:2] for key in restated(spark, late, ORDERS, "2024-02-01")}


def test_changes_add_up_to_the_difference_of_the_facts(spark, sf_small):
    assert diff_report(Q.restated_months(spark, sf_small), sf_small, restatements.RESTATED_MONTHS_SQL) == ""


FACT = "order_id string, product_key long, net_revenue decimal(14,2), gross_profit decimal(14,2)"


def test_product_pairs_by_hand(spark):
    rows = [("O1", 1, D(10), D(1)), ("O1", 1, D(5), D(1)), ("O1", 2, D(7), D(-2)), ("O2", 1, D(1), D(0)), ("O2", 3, D(1), D(0)), ("O3", 2, D(9), D(9))]
    products = spark.createDataFrame([(1, "P-b"), (2, "P-a"), (3, "P-C")], "product_key long, product_id string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.products_bought_together(spark.createDataFrame(rows, FACT), products).collect()}
    assert found == {("P-a", "P-b"): (1, 2, 2, 0.75, D("22.00"), D("0.00")), ("P-C", "P-b"): (1, 1, 2, 1.5, D("2.00"), D("0.00"))}
    assert baskets.products_bought_together(spark.createDataFrame([], FACT), products).collect() == []


def test_product_pairs_match_their_sql(spark, odd):
    assert diff_report(Q.products_bought_together(spark, odd), odd, baskets.PRODUCT_PAIRS_SQL) == ""


def test_repurchase_scores_rank_and_are_calibrated(spark, sf_medium):
    scores = {r[0]: r[1] for r in Q.repurchase_scores(spark, sf_medium).select("customer_id", "repurchase_probability").collect()}
    w = Q.warehouse(spark, sf_medium)
    sold = w.fact_sales.join(w.dim_customer, "customer_key").select("customer_id", "date_key").distinct().collect()
    days = defaultdict(set)
    for customer, day in sold:
        days[customer].add(day)
    assert set(scores) == {c for c, seen in days.items() if min(seen) <= 20250331}
    again = {c: any(20250331 < day <= 20250629 for day in days[c]) for c in scores}
    yes, no = ([scores[c] for c in scores if again[c] is side] for side in (True, False))
    assert len(scores) >= 2000 and all(0 <= s <= 1 for s in scores.values())
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.6 * len(yes) * len(no)
    assert abs(sum(scores.values()) / len(scores) - len(yes) / len(scores)) <= 0.1


@pytest.mark.parametrize("days_bought, chance", [((1,), 0.5), ((1, 95), 2 / 3)])
def test_repurchase_without_both_outcomes(spark, days_bought, chance):
    as_of = dt.date(2024, 4, 10)  # the day 101 days after 1 January 2024
    key = lambda day: int((dt.date(2024, 1, 1) + dt.timedelta(day)).strftime("%Y%m%d"))
    start = 0 if len(days_bought) == 2 else 60
    rows = [(1, f"O{day}", key(day + start)) for day in days_bought] + [(1, "late", 20240411), (2, "first", 20240411)]
    fact = spark.createDataFrame(rows, "customer_key long, order_id string, date_key int")
    customers = spark.createDataFrame([(1, "C1"), (2, "C2")], "customer_key long, customer_id string")
    assert [tuple(r) for r in repurchase.repurchase_scores(fact, customers, as_of).collect()] == [("C1", pytest.approx(chance))]
