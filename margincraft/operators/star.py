"""Star schema: four dimensions, the line measures and the sales fact.

Products and customers get surrogate keys that are numbered within hash groups of their ids, so that no
task sees them all; the same rows get the same keys each time.  The fact joins staged lines to their current order header and to the three
dimensions; lines whose order, product, customer or region is unknown drop out (the quality checks
count them).

Join order is chosen for scale: order headers (fewer rows than lines) are first resolved to their
customer and region keys, then lines join orders on ``order_id``, which spreads evenly; the
skewed product key is joined last so adaptive execution can split or broadcast it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions import ranking
from margincraft.functions.calendar import date_key
from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.functions.money import rounded_line_measures
from margincraft.operators import staging
from margincraft.sources.raw import RawTables
from margincraft.sources.specs import FACT_COLUMNS


def _with_surrogate_key(staged: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    return staged.select(ranking.surrogate_key(natural_key).alias(key_name), *staged.columns)


def dim_region(stg_regions: DataFrame) -> DataFrame:
    """Every staged region with a surrogate ``region_key``.

    The region list is a fixed, small reference table, so one ordered window is bounded.
    """
    w = Window.orderBy("region_id")
    return stg_regions.select(F.row_number().over(w).cast("long").alias("region_key"), *stg_regions.columns)


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Every staged product, sold or not, with a surrogate ``product_key`` and catalog values."""
    return _with_surrogate_key(stg_products, "product_id", "product_key")


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    """Every staged customer, ordering or not, with a surrogate ``customer_key``."""
    return _with_surrogate_key(stg_customers, "customer_id", "customer_key")


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """One row per distinct order date among staged orders (the calendar has gaps)."""
    d = F.col("full_date")
    dow = F.dayofweek(d)
    return (
        stg_orders.select(F.col("order_date").alias("full_date"))
        .distinct()
        .select(
            date_key(d).alias("date_key"),
            d.alias("full_date"),
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).alias("day_of_month"),
            dow.alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        )
    )


def line_measures(stg_order_lines: DataFrame) -> DataFrame:
    """The five stored measures of every staged line, each rounded to cents on its own."""
    m = rounded_line_measures(
        F.col("quantity"), F.col("unit_price"), F.col("discount_percent"), F.col("unit_cost")
    )
    return stg_order_lines.select("order_line_id", *[v.alias(k) for k, v in m.items()])


def order_keys(
    stg_orders: DataFrame, dim_customer_df: DataFrame, dim_region_df: DataFrame, *carried: str, how: str = "inner"
) -> DataFrame:
    """Orders with their date, customer and region keys; those of unknown customers or regions drop out.

    With ``how="left"`` they stay, without a key.
    """
    return (
        stg_orders.join(dim_customer_df.select("customer_id", "customer_key"), "customer_id", how)
        # The region list is fixed and small: a broadcast has a proven bound.
        .join(F.broadcast(dim_region_df.select("region_id", "region_key")), "region_id", how)
        .select("order_id", date_key(F.col("order_date")).alias("date_key"), "customer_key", "region_key", *carried)
    )


def sales_of(lines_with_keys: DataFrame, dim_product_df: DataFrame, *carried: str, how: str = "inner") -> DataFrame:
    """Staged lines that have their order's keys, with the product key and the five stored measures.

    Lines of unknown products drop out, or with ``how="left"`` stay without a key.
    """
    m = rounded_line_measures(F.col("quantity"), F.col("unit_price"), F.col("discount_percent"), F.col("unit_cost"))
    lines = lines_with_keys.join(dim_product_df.select("product_id", "product_key"), "product_id", how)
    return lines.withColumns(m).select(*FACT_COLUMNS, *carried)


def fact_sales(
    stg_order_lines: DataFrame,
    stg_orders: DataFrame,
    dim_product_df: DataFrame,
    dim_customer_df: DataFrame,
    dim_region_df: DataFrame,
) -> DataFrame:
    """Sales fact at order-line grain with keys and the five stored measures."""
    return sales_of(stg_order_lines.join(order_keys(stg_orders, dim_customer_df, dim_region_df), "order_id"), dim_product_df)


@dataclass
class Warehouse:
    """The ten warehouse tables derived lazily from the raw extracts.

    Each table is built once per instance and reused, so a job that needs several marts plans the
    dimension numbering and fact joins once.  Tables can be swapped for stored copies with
    :meth:`from_tables`.
    """

    raw: RawTables | None
    _tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], raw: RawTables | None = None) -> "Warehouse":
        return cls(raw=raw, _tables=dict(tables))

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = build()
        return self._tables[name]

    @property
    def stg_regions(self) -> DataFrame:
        return self._get("stg_regions", lambda: staging.stage_regions(self.raw.regions))

    @property
    def stg_products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stage_products(self.raw.products))

    @property
    def stg_customers(self) -> DataFrame:
        return self._get("stg_customers", lambda: staging.stage_customers(self.raw.customers))

    @property
    def stg_orders(self) -> DataFrame:
        return self._get("stg_orders", lambda: staging.stage_orders(self.raw.orders))

    @property
    def stg_order_lines(self) -> DataFrame:
        return self._get("stg_order_lines", lambda: staging.stage_order_lines(self.raw.order_lines))

    @property
    def dim_region(self) -> DataFrame:
        return self._get("dim_region", lambda: dim_region(self.stg_regions))

    @property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dim_product(self.stg_products))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get("dim_customer", lambda: dim_customer(self.stg_customers))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.stg_orders))

    @property
    def fact_sales(self) -> DataFrame:
        return self._get(
            "fact_sales",
            lambda: fact_sales(
                self.stg_order_lines, self.stg_orders, self.dim_product, self.dim_customer, self.dim_region
            ).select(*FACT_COLUMNS),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

REGION_DIMENSION_SQL = with_warehouse("SELECT * FROM dim_region")
PRODUCT_DIMENSION_SQL = with_warehouse("SELECT * FROM dim_product")
CUSTOMER_DIMENSION_SQL = with_warehouse("SELECT * FROM dim_customer")
DATE_DIMENSION_SQL = with_warehouse("SELECT * FROM dim_date")
LINE_MEASURES_SQL = with_warehouse(
    """
SELECT order_line_id,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(14,2)) AS gross_revenue,
       CAST(round(quantity * unit_price * discount_percent * 0.01, 2) AS DECIMAL(14,2)) AS discount_amount,
       CAST(round(quantity * unit_price - quantity * unit_price * discount_percent * 0.01, 2) AS DECIMAL(14,2)) AS net_revenue,
       CAST(round(quantity * unit_cost, 2) AS DECIMAL(14,2)) AS cogs,
       CAST(round(quantity * unit_price - quantity * unit_price * discount_percent * 0.01 - quantity * unit_cost, 2)
            AS DECIMAL(14,2)) AS gross_profit
FROM stg_order_lines"""
)
SALES_FACT_SQL = with_warehouse("SELECT * EXCLUDE (order_date) FROM fact_sales")
