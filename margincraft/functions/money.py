"""Cent-exact money arithmetic as Spark column expressions.

All money stays in decimals.  Ratios are computed as an exact quotient and rounded once, half away
from zero, with integer arithmetic on unscaled values, so no intermediate rounding inside Spark's
decimal division can move a result by a cent.  Everything here is a built-in expression and runs
inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact inputs to ratio() have at most this many decimal places.
_INPUT_SCALE = 6


def _unscaled(c: Column) -> Column:
    """The value times 10**6 as an exact whole-number decimal."""
    return (c.cast("decimal(38,6)") * F.lit(10**_INPUT_SCALE)).cast("decimal(38,0)")


def ratio(num: Column, den: Column, places: int = 2, times: int = 1) -> Column:
    """``times * num / den``, exact, rounded half away from zero to ``places`` decimals.

    Null when ``den`` is 0 or null.  Inputs must be exact: integers, or decimals with at most six
    places.  The result is ``decimal(38, places)``.
    """
    n = _unscaled(num) * F.lit(times * 10**places)
    d = _unscaled(den)
    abs_n = F.abs(n).cast("decimal(38,0)")
    abs_d = F.abs(d).cast("decimal(38,0)")
    # round(|n| / |d|) half up == floor((2|n| + |d|) / (2|d|)); `div` is exact integral division.
    q = F.call_function(
        "div",
        (abs_n * F.lit(2) + abs_d).cast("decimal(38,0)"),
        (abs_d * F.lit(2)).cast("decimal(38,0)"),
    )
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, value.cast(f"decimal(38,{places})"))


def per(num: Column, den: Column) -> Column:
    """``num / den`` rounded to cents; null on a zero or null denominator."""
    return ratio(num, den)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded to 2 places; null on a zero or null denominator."""
    return ratio(num, den, times=100)


def growth(current: Column, prior: Column) -> Column:
    """Percentage change against the signed prior value, rounded to 2 places.

    Null when the prior value is null or 0.  A prior of -15 and a current of 105 give -800.00.
    """
    return ratio(current - prior, prior, times=100)


def round_money(c: Column, precision: int = 24) -> Column:
    """Round an exact decimal once, half away from zero, to cents."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


# Line measures ---------------------------------------------------------------------------------


def line_measure_exprs(
    quantity: Column, unit_price: Column, discount_percent: Column, unit_cost: Column
) -> dict[str, Column]:
    """The five exact, unrounded line measures.

    gross = quantity * price; discount = gross * percent / 100; net = gross - discount;
    cogs = quantity * cost; profit = net - cogs.
    """
    gross = quantity.cast("decimal(10,0)") * unit_price
    discount = gross * discount_percent / F.lit(100)
    net = gross - discount
    cogs = quantity.cast("decimal(10,0)") * unit_cost
    return {
        "gross_revenue": gross,
        "discount_amount": discount,
        "net_revenue": net,
        "cogs": cogs,
        "gross_profit": net - cogs,
    }


def rounded_line_measures(
    quantity: Column, unit_price: Column, discount_percent: Column, unit_cost: Column
) -> dict[str, Column]:
    """The five stored line measures, each rounded on its own from the unrounded values."""
    exact = line_measure_exprs(quantity, unit_price, discount_percent, unit_cost)
    return {name: F.round(value, 2).cast("decimal(14,2)") for name, value in exact.items()}
