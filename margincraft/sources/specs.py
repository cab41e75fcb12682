"""Declared schemas of the five raw retail sources and of the warehouse tables.

One place holds, per source: the table name on disk, the declared columns and types, the key, the
version column (for extracts that carry several versions of a row), and which columns must be
filled for a row to be staged.  Every reader, cleaner and check works from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
MEASURE = T.DecimalType(14, 2)


@dataclass(frozen=True)
class SourceSpec:
    """Declared shape of one raw source."""

    name: str
    table: str
    schema: T.StructType
    key: str
    version: str | None = None
    date_column: str | None = None
    quantity_column: str | None = None
    defaults: dict = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def staged_columns(self) -> list[str]:
        """Columns of the staging table: the declared ones without the version column."""
        return [c for c in self.columns if c != self.version]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


REGIONS = SourceSpec(
    name="regions",
    table="retail_regions",
    schema=_schema(("region_id", T.StringType()), ("region_name", T.StringType()), ("country", T.StringType())),
    key="region_id",
    required=("region_id", "region_name", "country"),
)

PRODUCTS = SourceSpec(
    name="products",
    table="retail_products",
    schema=_schema(
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("unit_cost", MONEY),
        ("unit_price", MONEY),
    ),
    key="product_id",
    required=("product_id", "product_name", "category", "unit_cost", "unit_price"),
)

CUSTOMERS = SourceSpec(
    name="customers",
    table="retail_customers",
    schema=_schema(
        ("customer_id", T.StringType()),
        ("customer_name", T.StringType()),
        ("segment", T.StringType()),
        ("join_date", T.DateType()),
    ),
    key="customer_id",
    date_column="join_date",
    required=("customer_id", "customer_name", "segment", "join_date"),
)

ORDERS = SourceSpec(
    name="orders",
    table="retail_orders",
    schema=_schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", T.DateType()),
        ("region_id", T.StringType()),
        ("extracted_at", T.TimestampType()),
    ),
    key="order_id",
    version="extracted_at",
    date_column="order_date",
    required=("order_id", "customer_id", "order_date", "region_id"),
)

ORDER_LINES = SourceSpec(
    name="order_lines",
    table="retail_order_lines",
    schema=_schema(
        ("order_line_id", T.StringType()),
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount_percent", PERCENT),
        ("unit_cost", MONEY),
        ("extracted_at", T.TimestampType()),
    ),
    key="order_line_id",
    version="extracted_at",
    quantity_column="quantity",
    defaults={"discount_percent": "0.00"},
    required=("order_line_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost"),
)

# Load order of the sources: parents before children.
SOURCES: dict[str, SourceSpec] = {s.name: s for s in (REGIONS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_LINES)}

# Staging and warehouse table names, in the order a full reload writes them.
STAGING_TABLES = ("stg_regions", "stg_products", "stg_customers", "stg_orders", "stg_order_lines")
DIMENSION_TABLES = ("dim_region", "dim_product", "dim_customer", "dim_date")
WAREHOUSE_TABLES = STAGING_TABLES + DIMENSION_TABLES + ("fact_sales",)

FACT_COLUMNS = (
    "order_line_id",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "region_key",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_percent",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cogs",
    "gross_profit",
)


def spec(name: str) -> SourceSpec:
    """The spec of a source by its short name; an unknown name raises."""
    try:
        return SOURCES[name]
    except KeyError:
        raise KeyError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}") from None
