"""Exact ratios round half away from zero exactly like Python's Decimal, for any sign."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from margincraft.functions.money import growth, pct, per, rounded_line_measures

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2, allow_nan=False, allow_infinity=False)


def _expected(num: Decimal, den: Decimal, times: int = 1):
    if den == 0:
        return None
    return (Decimal(times) * num / den).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=200, max_size=200))
def test_per_and_pct_match_decimal(spark, pairs):
    pairs = pairs + [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
                     (Decimal("280.95"), Decimal("2")), (Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(pairs, "a decimal(24,2), b decimal(24,2)")
    rows = df.select("a", "b", per(F.col("a"), F.col("b")).alias("per"), pct(F.col("a"), F.col("b")).alias("pct"),
                     growth(F.col("a"), F.col("b")).alias("g")).collect()
    for r in rows:
        assert r["per"] == _expected(r["a"], r["b"])
        assert r["pct"] == _expected(r["a"], r["b"], 100)
        assert r["g"] == _expected(r["a"] - r["b"], r["b"], 100)


def test_half_cent_line_measures_round_away_from_zero(spark):
    df = spark.createDataFrame([(1, Decimal("1.05"), Decimal("10.00"), Decimal("1.00")),
                                (3, Decimal("0.15"), Decimal("50.00"), Decimal("0.50"))],
                               "q int, p decimal(12,2), d decimal(5,2), c decimal(12,2)")
    m = rounded_line_measures(F.col("q"), F.col("p"), F.col("d"), F.col("c"))
    rows = df.select(*[v.alias(k) for k, v in m.items()]).collect()
    assert (rows[0]["discount_amount"], rows[0]["net_revenue"], rows[0]["gross_profit"]) == (Decimal("0.11"), Decimal("0.95"), Decimal("-0.06"))
    # 0.45 gross at 50% off: 0.225 both ways rounds to 0.23; profit 0.225 - 1.50 = -1.275 -> -1.28
    assert (rows[1]["discount_amount"], rows[1]["net_revenue"], rows[1]["gross_profit"]) == (Decimal("0.23"), Decimal("0.23"), Decimal("-1.28"))
