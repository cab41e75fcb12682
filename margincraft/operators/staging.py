"""Cleaning the raw extracts into staging tables.

Orders and order lines arrive as versioned extracts: the same id can appear again with a later
``extracted_at`` (a correction) or as an exact re-sent copy.  The current version of a row is the
one extracted last.  The other sources hold exact copies only.  Staging keeps one row per id, takes
the current version as it is (nulls included), defaults a missing discount to zero, and then drops
rows that still lack a required value.  Nothing is trimmed, case-folded or range-checked.

Every function here is a lazy DataFrame transformation; the only shuffle per source is the one on
its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.sources.raw import RawTables
from margincraft.sources.specs import SOURCES, SourceSpec

_RN = "__version_rank"


def latest_versions(df: DataFrame, key: str, version: str = "extracted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``; exact copies collapse.

    All columns are returned unchanged.  A ``row_number() = 1`` filter lets Spark run a partial
    per-key top-1 before the shuffle, so re-sent copies are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of every order line, one row per order_line_id, nulls kept as they are."""
    return latest_versions(order_lines, "order_line_id")


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Current version of every order header, one row per order_id, nulls kept as they are."""
    return latest_versions(orders, "order_id")


def _complete(spec: SourceSpec) -> Column:
    """True when every required column is filled (a defaulted column is never required)."""
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def _apply_defaults(df: DataFrame, spec: SourceSpec) -> DataFrame:
    if not spec.defaults:
        return df
    return df.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
            for c, v in spec.defaults.items()
        }
    )


def complete_rows(current: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows that have every required value, missing defaulted ones filled."""
    return _apply_defaults(current, spec).where(_complete(spec))


def marked_rows(current: DataFrame, spec: SourceSpec, name: str) -> DataFrame:
    """All rows, missing defaulted values filled, with a flag for those that have every required value."""
    return _apply_defaults(current, spec).withColumn(name, _complete(spec))


def stage_source(raw: DataFrame, name: str) -> DataFrame:
    """Staging copy of one source: one current row per id, defaults applied, incomplete rows dropped."""
    spec = SOURCES[name]
    if spec.version:
        current = latest_versions(raw, spec.key, spec.version)
    else:
        # Rows sharing an id are exact copies, so a whole-row distinct collapses them with a hash
        # aggregate (partial aggregation removes copies before the shuffle).
        current = raw.distinct()
    return complete_rows(current, spec).select(*spec.staged_columns)


def stage_regions(regions: DataFrame) -> DataFrame:
    """Regions with no missing value, one row per region_id, kept exactly as stored."""
    return stage_source(regions, "regions")


def stage_products(products: DataFrame) -> DataFrame:
    """Products with name, category, cost and price filled, one row per product_id."""
    return stage_source(products, "products")


def stage_customers(customers: DataFrame) -> DataFrame:
    """Customers with name, segment and join date filled, one row per customer_id."""
    return stage_source(customers, "customers")


def stage_orders(orders: DataFrame) -> DataFrame:
    """Current version of each order whose customer, date and region are filled."""
    return stage_source(orders, "orders")


def stage_order_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of each line, a missing discount as 0.00, lines lacking quantity, price or cost dropped."""
    return stage_source(order_lines, "order_lines")


# Quarantine ------------------------------------------------------------------------------------


def removed_rows(raw: DataFrame, name: str) -> DataFrame:
    """The raw rows that staging removes, with their reason and how many raw copies each stands for.

    ``duplicate``: every row but the kept one per id (exact copies and superseded versions).
    ``incomplete``: the kept row when the staging rules then drop it.  Each removed row is kept
    whole as JSON in ``row_json``; identical copies are written once with their count in
    ``copies``.  Rows are first collapsed to distinct rows with a copy count (combined map-side)
    and versions are compared per id on those, so an id with very many copies costs no more than
    one with a few.
    """
    spec = SOURCES[name]
    original = raw.columns
    distinct_rows = raw.groupBy(*original).agg(F.count(F.lit(1)).alias("__n"))
    if spec.version:
        latest = distinct_rows.groupBy(spec.key).agg(F.max(spec.version).alias("__latest"))
        rows = distinct_rows.join(latest, spec.key)
        is_current = F.col(spec.version) == F.col("__latest")
    else:
        rows = distinct_rows
        is_current = F.lit(True)
    duplicates = F.when(is_current, F.col("__n") - 1).otherwise(F.col("__n"))
    incomplete = F.when(is_current & ~_complete(spec), 1).otherwise(0)
    payload = [
        F.lit(name).alias("source"),
        F.col(spec.key).alias("record_key"),
        F.to_json(F.struct(*[F.col(c) for c in original])).alias("row_json"),
    ]
    dup = rows.where(duplicates > 0).select(*payload, F.lit("duplicate").alias("reason"), duplicates.cast("long").alias("copies"))
    inc = rows.where(incomplete > 0).select(*payload, F.lit("incomplete").alias("reason"), F.lit(1).cast("long").alias("copies"))
    return dup.unionByName(inc).select("source", "reason", "record_key", "row_json", "copies")


def quarantine_counts(raw: DataFrame, name: str) -> DataFrame:
    """Two rows for one source: how many raw rows are removed as duplicate and as incomplete.

    One aggregation per id (with map-side combining) finds the number of rows and whether the
    current row is incomplete; a global sum then gives the counts.
    """
    spec = SOURCES[name]
    version = F.col(spec.version) if spec.version else F.lit(0)
    per_key = raw.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by((~_complete(spec)).cast("int"), version).alias("bad"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("incomplete"),
    )
    return totals.select(
        F.lit(name).alias("source"),
        F.inline(
            F.array(
                F.struct(F.lit("duplicate").alias("reason"), F.col("duplicate").alias("row_count")),
                F.struct(F.lit("incomplete").alias("reason"), F.col("incomplete").alias("row_count")),
            )
        ),
    )


def quarantine_report(raw: RawTables) -> DataFrame:
    """Ten rows: for each source, raw rows removed as ``duplicate`` and as ``incomplete``.

    For every source, raw rows minus both counts equals its staged rows.
    """
    frames = [quarantine_counts(df, name) for name, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quarantined_rows(raw: RawTables) -> DataFrame:
    """All removed raw rows of the five sources: source, reason, key, the row as JSON and its copies."""
    frames = [removed_rows(df, name) for name, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------

CURRENT_ORDER_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY extracted_at DESC) AS rn FROM retail_order_lines)
WHERE rn = 1
"""

CURRENT_ORDERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM retail_orders)
WHERE rn = 1
"""

STAGED_REGIONS_SQL = with_warehouse("SELECT * FROM stg_regions")
STAGED_PRODUCTS_SQL = with_warehouse("SELECT * FROM stg_products")
STAGED_CUSTOMERS_SQL = with_warehouse("SELECT * FROM stg_customers")
STAGED_ORDERS_SQL = with_warehouse("SELECT * FROM stg_orders")
STAGED_ORDER_LINES_SQL = with_warehouse("SELECT * FROM stg_order_lines")

_QUARANTINE_PARTS = [
    ("regions", "retail_regions", "region_id", "stg_regions"),
    ("products", "retail_products", "product_id", "stg_products"),
    ("customers", "retail_customers", "customer_id", "stg_customers"),
    ("orders", "retail_orders", "order_id", "stg_orders"),
    ("order_lines", "retail_order_lines", "order_line_id", "stg_order_lines"),
]

REMOVED_ROW_COUNTS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS source, 'duplicate' AS reason, "
        f"CAST((SELECT count(*) FROM {raw}) - (SELECT count(DISTINCT {key}) FROM {raw}) AS BIGINT) AS row_count\n"
        f"UNION ALL\n"
        f"SELECT '{name}', 'incomplete', "
        f"CAST((SELECT count(DISTINCT {key}) FROM {raw}) - (SELECT count(*) FROM {stg}) AS BIGINT)"
        for name, raw, key, stg in _QUARANTINE_PARTS
    )
)
