"""Data-quality checks over the raw sources, staging tables, dimensions and fact.

Every check returns rows of ``(check_name, observed, passed)``.  ``observed`` is a count of issues
(0 passes) except for row counts and the informational count of orders without lines.  Counts are
one aggregate per table (null counts are several ``count_if`` in one pass) or an anti join; only
the few report rows reach Spark's driver.
"""

from __future__ import annotations

import os
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margincraft.functions.duckdb_sql import with_warehouse
from margincraft.functions.frames import one_row
from margincraft.sources.specs import SOURCES, WAREHOUSE_TABLES

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("observed", T.LongType(), True),
        T.StructField("passed", T.BooleanType(), True),
    ]
)


#: What reading a missing or damaged table raises.
READ_ERRORS = (PySparkException, Py4JJavaError)


def _rows(df: DataFrame, names_and_counts: list[tuple[str, str]]) -> DataFrame:
    """Unpivot one aggregate row holding counts into (check_name, observed, passed) rows."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        F.col(col).cast("long").alias("observed"),
                        (F.col(col) == 0).alias("passed"),
                    )
                    for name, col in names_and_counts
                ]
            )
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Files -----------------------------------------------------------------------------------------


def source_file_status(spark: SparkSession, path: str) -> int:
    """1 when ``path`` is missing or all its files are empty, else 0 (never raises)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    try:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return 1
        return 0 if fs.getContentSummary(p).getLength() > 0 else 1
    except Exception:
        return 1


def check_sources(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per source: ``source_exists:<name>`` fails when its files are missing or empty.

    Only file metadata is read (through the cluster's file system API), never the data.
    """
    rows = []
    for name in SOURCES:
        observed = source_file_status(spark, paths[name])
        rows.append((f"source_exists:{name}", observed, observed == 0))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


# Counts ----------------------------------------------------------------------------------------


def table_row_counts(tables: dict[str, DataFrame], minimum: int = 1) -> DataFrame:
    """``row_count:<table>`` for the ten warehouse tables; fails under ``minimum`` rows.

    The tables are counted together.  If one cannot be read, each is counted by itself, and the
    unreadable ones give observed 0 and a failure instead of an error.
    """
    try:
        return _stored_rows(union_all([row_count(tables[name], name, minimum) for name in WAREHOUSE_TABLES]))
    except (KeyError, AttributeError, *READ_ERRORS):
        pass
    rows = []
    for name in WAREHOUSE_TABLES:
        try:
            rows += row_count(tables[name], name, minimum).collect()
        except (KeyError, AttributeError, *READ_ERRORS):
            rows.append((f"row_count:{name}", 0, False))
    spark = SparkSession.active()
    return spark.createDataFrame([tuple(r) for r in rows], CHECK_SCHEMA)


def _stored_rows(checks: DataFrame) -> DataFrame:
    """The check rows, worked out now."""
    return checks.sparkSession.createDataFrame([tuple(r) for r in checks.collect()], CHECK_SCHEMA)


def row_count(df: DataFrame, name: str, minimum: int = 1) -> DataFrame:
    """``row_count:<name>``, which fails under ``minimum`` rows."""
    n = F.count(F.lit(1)).cast("long")
    return df.agg(n.alias("observed")).select(F.lit(f"row_count:{name}").alias("check_name"), "observed", (F.col("observed") >= minimum).alias("passed"))


def counted(counts: DataFrame, checks: dict[str, str]) -> DataFrame:
    """A one-row frame of counts as check rows, each passed when its count is 0."""
    return _rows(counts, list(checks.items()))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Number of distinct ``key`` values present in more than one row (copies count)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("dups"))
    )


def check_duplicate_keys(raw_order_lines: DataFrame, stg_order_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Order-line ids occurring more than once in the raw extract, the staged lines and the fact."""
    return union_all(
        [
            _rows(duplicate_key_count(df, "order_line_id"), [(f"duplicate_keys:{name}", "dups")])
            for name, df in (
                ("raw_order_lines", raw_order_lines),
                ("stg_order_lines", stg_order_lines),
                ("fact_sales", fact),
            )
        ]
    )


NULL_CHECKS = {
    # table: key and date columns checked for nulls
    "customers": ("customer_id",),
    "products": ("product_id",),
    "regions": ("region_id",),
    "orders": ("order_id", "customer_id", "order_date", "region_id"),
    "order_lines": ("order_line_id", "order_id", "product_id"),
    "fact_sales": ("order_line_id", "order_id", "date_key", "customer_key", "product_key", "region_key"),
}


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _rows(agg, [(f"null:{table}.{c}", c) for c in columns])


def check_null_keys(raw: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Nulls in the sixteen key and date columns of the raw sources and the fact."""
    frames = [null_counts(raw[t], t, cols) for t, cols in NULL_CHECKS.items() if t != "fact_sales"]
    frames.append(null_counts(fact, "fact_sales", NULL_CHECKS["fact_sales"]))
    return union_all(frames)


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` has no parent; a null reference counts as an orphan."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key))
    return child.select(key).join(parents, key, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))


LINKS = (
    # check, child table, key, parent table
    ("fk:orders.customer_id", "stg_orders", "customer_id", "stg_customers"),
    ("fk:orders.region_id", "stg_orders", "region_id", "stg_regions"),
    ("fk:order_lines.order_id", "stg_order_lines", "order_id", "stg_orders"),
    ("fk:order_lines.product_id", "stg_order_lines", "product_id", "stg_products"),
    ("fk:fact.date_key", "fact_sales", "date_key", "dim_date"),
    ("fk:fact.customer_key", "fact_sales", "customer_key", "dim_customer"),
    ("fk:fact.product_key", "fact_sales", "product_key", "dim_product"),
    ("fk:fact.region_key", "fact_sales", "region_key", "dim_region"),
)


def check_foreign_keys(
    stg_orders: DataFrame,
    stg_order_lines: DataFrame,
    stg_customers: DataFrame,
    stg_regions: DataFrame,
    stg_products: DataFrame,
    fact: DataFrame,
    dim_date_df: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    dim_region_df: DataFrame,
) -> DataFrame:
    """Orphans on the eight parent links among staged tables and between fact and dimensions."""
    tables = {
        "stg_orders": stg_orders, "stg_order_lines": stg_order_lines, "stg_customers": stg_customers,
        "stg_regions": stg_regions, "stg_products": stg_products, "fact_sales": fact, "dim_date": dim_date_df,
        "dim_customer": dim_customer_df, "dim_product": dim_product_df, "dim_region": dim_region_df,
    }
    return union_all([_rows(orphan_count(tables[c], k, tables[p]), [(name, "orphans")]) for name, c, k, p in LINKS])


FORMULAS = {
    # check: (stored column, expected value from stored columns)
    "gross_revenue": lambda: F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"),
    "discount_amount": lambda: F.col("gross_revenue") * F.col("discount_percent") / F.lit(100),
    "net_revenue": lambda: F.col("gross_revenue") - F.col("discount_amount"),
    "cogs": lambda: F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost"),
    "gross_profit": lambda: F.col("net_revenue") - F.col("cogs"),
}


def check_profit_formulas(fact: DataFrame, tolerance: Decimal | str = "0.02") -> DataFrame:
    """Rows where a stored measure differs from its identity by more than ``tolerance``."""
    tol = F.lit(Decimal(str(tolerance)))
    agg = fact.agg(
        *[F.count_if(F.abs(F.col(name) - expected()) > tol).alias(name) for name, expected in FORMULAS.items()]
    )
    return _rows(agg, [(f"formula:{name}", name) for name in FORMULAS])


def check_fact_vs_staging(stg_order_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged line count, fact row count and their difference (lines lost to unknown references)."""
    s = stg_order_lines.agg(F.count(F.lit(1)).cast("long").alias("staging_count"))
    f = fact.agg(F.count(F.lit(1)).cast("long").alias("fact_count"))
    both = one_row([s, f])
    diff = F.col("staging_count") - F.col("fact_count")
    return both.select(
        F.lit("fact_vs_staging").alias("check_name"),
        diff.alias("observed"),
        (diff == 0).alias("passed"),
        "staging_count",
        "fact_count",
    )


def check_dimension_coverage(
    stg_customers: DataFrame,
    stg_products: DataFrame,
    stg_regions: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    dim_region_df: DataFrame,
) -> DataFrame:
    """Staged customers, products and regions missing from their dimension."""
    links = [
        ("coverage:customers", stg_customers, "customer_id", dim_customer_df),
        ("coverage:products", stg_products, "product_id", dim_product_df),
        ("coverage:regions", stg_regions, "region_id", dim_region_df),
    ]
    return union_all([_rows(orphan_count(s, k, d), [(name, "orphans")]) for name, s, k, d in links])


def orders_without_lines(stg_orders: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """Informational: staged orders with no staged line.  Never fails."""
    n = orphan_count(stg_orders.select("order_id"), "order_id", stg_order_lines.select("order_id"))
    return n.select(
        F.lit("orders_without_lines").alias("check_name"),
        F.col("orphans").cast("long").alias("observed"),
        F.lit(True).alias("passed"),
    )


#: The check names of each family, in the order of its rows.
CHECK_NAMES = {
    "check_sources": [f"source_exists:{name}" for name in SOURCES],
    "table_row_counts": [f"row_count:{name}" for name in WAREHOUSE_TABLES],
    "check_duplicate_keys": [f"duplicate_keys:{name}" for name in ("raw_order_lines", "stg_order_lines", "fact_sales")],
    "check_null_keys": [f"null:{table}.{column}" for table, columns in NULL_CHECKS.items() for column in columns],
    "check_foreign_keys": [name for name, *_ in LINKS],
    "check_profit_formulas": [f"formula:{name}" for name in FORMULAS],
    "check_fact_vs_staging": ["fact_vs_staging"],
    "check_dimension_coverage": [f"coverage:{name}" for name in ("customers", "products", "regions")],
    "orders_without_lines": ["orders_without_lines"],
}


def check_margin_bounds(fact: DataFrame, low: Decimal | str | int = -100, high: Decimal | str | int = 100) -> DataFrame:
    """Lines whose exact margin 100 * profit / net lies outside [low, high], plus lines with net 0.

    Compared without division: margin < low  <=>  100 * profit < low * net when net > 0 (the
    inequality flips when net < 0).
    """
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    p100 = F.col("gross_profit") * F.lit(100)
    net = F.col("net_revenue")
    below = F.when(net > 0, p100 < lo * net).otherwise(p100 > lo * net)
    above = F.when(net > 0, p100 > hi * net).otherwise(p100 < hi * net)
    bad = (net == 0) | ((net != 0) & (below | above))
    agg = fact.agg(F.count_if(bad).alias("n"))
    return _rows(agg, [("margin_bounds", "n")])


def source_paths(source_dir: str) -> dict[str, str]:
    return {name: os.path.join(source_dir, f"{spec.table}.parquet") for name, spec in SOURCES.items()}


# Reference SQL (DuckDB, over the raw tables) ---------------------------------------------------


def _check_sql(name: str, count_sql: str) -> str:
    return f"SELECT '{name}' AS check_name, CAST(({count_sql}) AS BIGINT) AS observed, ({count_sql}) = 0 AS passed"


WAREHOUSE_ROW_COUNTS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        f"SELECT 'row_count:{t}' AS check_name, CAST(count(*) AS BIGINT) AS observed, count(*) >= 1 AS passed FROM {t}"
        for t in WAREHOUSE_TABLES
    )
)

DUPLICATE_LINE_KEYS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        _check_sql(
            f"duplicate_keys:{name}",
            f"SELECT count(*) FROM (SELECT order_line_id FROM {table} GROUP BY order_line_id HAVING count(*) > 1)",
        )
        for name, table in (
            ("raw_order_lines", "retail_order_lines"),
            ("stg_order_lines", "stg_order_lines"),
            ("fact_sales", "fact_sales"),
        )
    )
)

_RAW_TABLE = {
    "customers": "retail_customers",
    "products": "retail_products",
    "regions": "retail_regions",
    "orders": "retail_orders",
    "order_lines": "retail_order_lines",
    "fact_sales": "fact_sales",
}

NULL_KEY_COUNTS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        _check_sql(f"null:{t}.{c}", f"SELECT count(*) FROM {_RAW_TABLE[t]} WHERE {c} IS NULL")
        for t, cols in NULL_CHECKS.items()
        for c in cols
    )
)

ORPHAN_COUNTS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        _check_sql(
            name,
            f"SELECT count(*) FROM {child} c WHERE c.{key} IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{key})",
        )
        for name, child, key, parent in (
            ("fk:orders.customer_id", "stg_orders", "customer_id", "stg_customers"),
            ("fk:orders.region_id", "stg_orders", "region_id", "stg_regions"),
            ("fk:order_lines.order_id", "stg_order_lines", "order_id", "stg_orders"),
            ("fk:order_lines.product_id", "stg_order_lines", "product_id", "stg_products"),
            ("fk:fact.date_key", "fact_sales", "date_key", "dim_date"),
            ("fk:fact.customer_key", "fact_sales", "customer_key", "dim_customer"),
            ("fk:fact.product_key", "fact_sales", "product_key", "dim_product"),
            ("fk:fact.region_key", "fact_sales", "region_key", "dim_region"),
        )
    )
)

PROFIT_FORMULA_CHECKS_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        _check_sql(f"formula:{name}", f"SELECT count(*) FROM fact_sales WHERE abs({name} - ({expected})) > 0.02")
        for name, expected in (
            ("gross_revenue", "quantity * unit_price"),
            ("discount_amount", "gross_revenue * discount_percent * 0.01"),
            ("net_revenue", "gross_revenue - discount_amount"),
            ("cogs", "quantity * unit_cost"),
            ("gross_profit", "net_revenue - cogs"),
        )
    )
)

FACT_VS_STAGING_SQL = with_warehouse(
    """
SELECT 'fact_vs_staging' AS check_name, s - f AS observed, s = f AS passed, s AS staging_count, f AS fact_count
FROM (SELECT CAST((SELECT count(*) FROM stg_order_lines) AS BIGINT) AS s, CAST((SELECT count(*) FROM fact_sales) AS BIGINT) AS f)"""
)

DIMENSION_COVERAGE_SQL = with_warehouse(
    "\nUNION ALL\n".join(
        _check_sql(name, f"SELECT count(*) FROM {stg} s WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = s.{key})")
        for name, stg, key, dim in (
            ("coverage:customers", "stg_customers", "customer_id", "dim_customer"),
            ("coverage:products", "stg_products", "product_id", "dim_product"),
            ("coverage:regions", "stg_regions", "region_id", "dim_region"),
        )
    )
)

ORDERS_WITHOUT_LINES_SQL = with_warehouse(
    """
SELECT 'orders_without_lines' AS check_name,
       CAST((SELECT count(*) FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_order_lines l WHERE l.order_id = o.order_id)) AS BIGINT) AS observed,
       true AS passed"""
)

MARGIN_BOUNDS_SQL = with_warehouse(
    _check_sql(
        "margin_bounds",
        "SELECT count(*) FROM fact_sales WHERE net_revenue = 0 "
        "OR 100 * gross_profit < -100 * net_revenue AND net_revenue > 0 "
        "OR 100 * gross_profit > 100 * net_revenue AND net_revenue > 0 "
        "OR 100 * gross_profit > -100 * net_revenue AND net_revenue < 0 "
        "OR 100 * gross_profit < 100 * net_revenue AND net_revenue < 0",
    )
)
