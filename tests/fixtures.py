"""A small hand-checked retail data set (all names and values are made up for the tests).

Six lines cover the rounding rules: an exact half-cent discount, a 100% discount, a discount just
above a band edge, a month gap, a prior-year month, a weekend order and an order without lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from margincraft.sources.raw import RawTables
from margincraft.sources.specs import SOURCES

T0 = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

REGIONS = [("R1", "North", "Land"), ("R2", "South", "Land")]
PRODUCTS = [
    ("A", "Widget", "Tools", D("1.00"), D("1.05")),
    ("B", "Lamp", "Home", D("50.00"), D("110.00")),
    ("C", "Chair", "Home", D("95.00"), D("100.00")),
]
CUSTOMERS = [
    ("C1", "Ann", "Consumer", dt.date(2022, 1, 1)),
    ("C2", "Bob", "Corporate", dt.date(2022, 1, 1)),
    ("C3", "Cy", "Consumer", dt.date(2022, 1, 1)),
    ("C4", "Di", "Consumer", dt.date(2022, 1, 1)),
]
ORDERS = [
    ("O1", "C1", dt.date(2023, 1, 31), "R1", T0),
    ("O2", "C1", dt.date(2023, 2, 28), "R1", T0),
    ("O3", "C2", dt.date(2023, 4, 15), "R2", T0),
    ("O4", "C3", dt.date(2024, 1, 7), "R2", T0),
    ("O5", "C2", dt.date(2024, 2, 10), "R1", T0),
]
LINES = [
    ("L1", "O1", "A", 1, D("1.05"), D("10"), D("1.00"), T0),
    ("L2", "O1", "B", 2, D("100.00"), D("0"), D("60.00"), T0),
    ("L3", "O2", "C", 1, D("100.00"), D("20"), D("95.00"), T0),
    ("L4", "O3", "B", 3, D("100.00"), D("5"), D("60.00"), T0),
    ("L5", "O4", "C", 4, D("100.00"), D("20.01"), D("95.00"), T0),
    ("L6", "O4", "B", 1, D("100.00"), D("100"), D("60.00"), T0),
]


def raw_tables(spark: SparkSession, **overrides) -> RawTables:
    rows = {
        "regions": REGIONS,
        "products": PRODUCTS,
        "customers": CUSTOMERS,
        "orders": ORDERS,
        "order_lines": LINES,
        **overrides,
    }
    return RawTables(**{name: spark.createDataFrame(rows[name], SOURCES[name].schema) for name in SOURCES})
