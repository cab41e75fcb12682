"""Checks of the warehouse tables as they are stored, whatever has happened to them since the load."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from margincraft.functions.frames import one_row
from margincraft.operators import quality
from margincraft.sources import storage
from margincraft.sources.specs import WAREHOUSE_TABLES

#: The checks that decide whether a new warehouse may be released: none within staging but its row counts.
RELEASE_CHECKS = (
    *quality.CHECK_NAMES["table_row_counts"], *quality.CHECK_NAMES["check_profit_formulas"], "duplicate_keys:fact_sales",
    *(f"null:fact_sales.{column}" for column in quality.NULL_CHECKS["fact_sales"]),
    *(check for check, child, *_ in quality.LINKS if child == "fact_sales"),
)

#: Tables whose ids must not repeat.
UNIQUE_KEYS = {"stg_order_lines": "order_line_id", "fact_sales": "order_line_id"}


def _null_columns(name: str) -> tuple[str, ...]:
    return quality.NULL_CHECKS.get(name.removeprefix("stg_"), ()) if not name.startswith("dim_") else ()


def table_counts(
    spark: SparkSession, folder: str, name: str, parents: list[tuple[str, str, str]], wanted: Collection[str] | None = None
) -> tuple[list[str], DataFrame]:
    """The names of all ``wanted`` checks of one table, and a row with their counts in that order.

    ``parents`` are the links to check, as (check, key, parent table).  Rows are judged where they are read; for
    links and repeated ids only the ids and their numbers of rows are moved.
    """
    table = spark.read.parquet(f"{folder}/{name}")
    nulls = {f"null:{name}.{c}": F.col(c).isNull() for c in _null_columns(name)}
    bad: dict[str, Column] = {check: condition for check, condition in nulls.items() if wanted is None or check in wanted}
    if name == "fact_sales":
        tolerance = F.lit("0.02").cast("decimal(4,2)")
        bad |= {f"formula:{c}": F.abs(F.col(c) - expected()) > tolerance for c, expected in quality.FORMULAS.items()}
    names = [f"row_count:{name}", *bad]
    counts = [F.count(F.lit(1)), *(F.count_if(condition) for condition in bad.values())]
    frames = [table.agg(*[count.alias(f"c{i}") for i, count in enumerate(counts)])]
    for check, key, parent in parents:
        children = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = children.join(spark.read.parquet(f"{folder}/{parent}").select(key), key, "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(f"c{len(names)}")))
        names.append(check)
    if name in UNIQUE_KEYS and (wanted is None or f"duplicate_keys:{name}" in wanted):
        ids = table.groupBy(UNIQUE_KEYS[name]).agg(F.count(F.lit(1)).alias("n"))
        frames.append(ids.agg(F.count_if(F.col("n") > 1).alias(f"c{len(names)}")))
        names.append(f"duplicate_keys:{name}")
    return names, one_row(frames)


def _measured(
    spark: SparkSession, folder: str, name: str, parents: list[tuple[str, str, str]], wanted: Collection[str] | None
) -> dict[str, int]:
    """Check name to observed number, from one job."""
    names, counts = table_counts(spark, folder, name, parents, wanted)
    return dict(zip(names, counts.first()))


def _observed(spark: SparkSession, folder: str, name: str, wanted: Collection[str] | None) -> dict[str, int]:
    """The counts of one table.  Links to tables that cannot be read are left out, or all if it cannot itself."""
    links = [(check, key, parent) for check, child, key, parent in quality.LINKS if child == name]
    links = [link for link in links if wanted is None or link[0] in wanted]
    try:
        return _measured(spark, folder, name, links, wanted)
    except quality.READ_ERRORS:
        pass
    found: dict[str, int] = {}
    for some in ([], *([link] for link in links)):
        try:
            found |= _measured(spark, folder, name, some, wanted)
        except quality.READ_ERRORS:
            continue  # reported as failed below
    return found


def check_stored_warehouse(spark: SparkSession, folder: str, checks: Collection[str] | None = None) -> DataFrame:
    """Row counts, links, profit formulas, repeated and null keys of the tables stored in ``folder``.

    Nothing is rebuilt and no extract is read; each table's counts come from one job.  A check whose
    table is missing or damaged fails with a null ``observed`` (a row count with 0), and the others go on;
    the ``overall`` row counts the failures.  ``checks`` names those to make, by default all.
    """
    found: dict[str, int] = {}
    for name in WAREHOUSE_TABLES:
        found |= _observed(spark, folder, name, checks)
    staged, sold = (found.get(f"row_count:{name}") for name in ("stg_order_lines", "fact_sales"))
    if staged is not None and sold is not None:
        found["fact_vs_staging"] = staged - sold
    rows = [(f"row_count:{t}", found.get(f"row_count:{t}", 0), found.get(f"row_count:{t}", 0) >= 1) for t in WAREHOUSE_TABLES]
    names = [check for check, *_ in quality.LINKS]
    names += [*quality.CHECK_NAMES["check_profit_formulas"], "fact_vs_staging", *(f"duplicate_keys:{t}" for t in UNIQUE_KEYS)]
    names += [f"null:{t}.{c}" for t in WAREHOUSE_TABLES for c in _null_columns(t)]
    rows += [(check, found.get(check), found.get(check) == 0) for check in names]
    rows = [row for row in rows if checks is None or row[0] in checks]
    failed = sum(not passed for _, _, passed in rows)
    return spark.createDataFrame([*rows, ("overall", failed, failed == 0)], quality.CHECK_SCHEMA)


def validate_stored_warehouse(spark: SparkSession, root: str, report_path: str) -> int:
    """Check the current warehouse under ``root``, write the report and return 1 when any check failed."""
    folder = storage.current_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    report = check_stored_warehouse(spark, folder)
    report.write.mode("overwrite").parquet(report_path)
    return 0 if report.where("check_name = 'overall'").first()["passed"] else 1
