"""Loading staging behind a gate: all five sources are judged before any of them is written.

Each source is first brought to its current rows: exact copies count once, and of each id only the newest
extraction stays.  Every current row then has one destination, staging or the set-aside rows, with the
reason; the gate's counts are sums over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margincraft.functions.lineage import materialize
from margincraft.operators import quality, staging
from margincraft.sources import storage
from margincraft.sources.raw import RawTables, read_raw_tables
from margincraft.sources.specs import SOURCES, STAGING_TABLES, SourceSpec

GATE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("missing_dates", T.LongType()),
        T.StructField("missing_quantity", T.LongType()),
        T.StructField("incomplete_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def current_rows(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """The newest extraction's rows of each id, exact copies once; rows that differ all stay."""
    if spec.version:
        age = F.rank().over(Window.partitionBy(spec.key).orderBy(F.desc(spec.version)))
        raw = raw.withColumn("age", age).where("age = 1").drop("age")
    return raw.distinct()


def _is_null(column: str | None) -> Column:
    return F.col(column).isNull() if column else F.lit(False)


def _incomplete(spec: SourceSpec) -> Column:
    """Whether a value is missing that has neither a default nor a count of its own."""
    counted = {spec.date_column, spec.quantity_column, *spec.defaults}
    missing = F.lit(False)
    for column in spec.columns:
        if column not in counted:
            missing = missing | F.col(column).isNull()
    return missing


def destined_rows(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Current rows with ``reason``: why a row does not go to staging, or null if it does."""
    reason = F.when(_is_null(spec.date_column), "missing date").when(_is_null(spec.quantity_column), "missing quantity")
    return current_rows(raw, spec).withColumn("reason", reason.when(_incomplete(spec), "incomplete"))


def gate_source(rows_read: int, rows: DataFrame, name: str, set_aside: bool = False) -> DataFrame:
    """The gate's row for one source, from the number of its raw rows and its current rows.

    A source is refused for ids whose rows differ, and for rows without their date or quantity unless
    those are set aside.
    """
    spec = SOURCES[name]
    counts = {"missing_dates": _is_null(spec.date_column), "missing_quantity": _is_null(spec.quantity_column), "incomplete_rows": _incomplete(spec)}
    by_key = rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(n) for n, c in counts.items()])
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]
    found = by_key.agg(F.count_if(F.col("n") > 1).alias("duplicate_keys"), *totals)
    accepted = (F.col("duplicate_keys") == 0) & (F.lit(set_aside) | ((F.col("missing_dates") == 0) & (F.col("missing_quantity") == 0)))
    return found.select(F.lit(name).alias("source"), F.lit(rows_read).cast("long").alias("rows_read"), "duplicate_keys", *counts, accepted.alias("accepted"))


def load_staging_to(spark: SparkSession, raw: RawTables, target: str, set_aside: bool = False) -> DataFrame:
    """Gate all five sources; write the staging tables only when every source is accepted.

    ``set_aside`` lets rows without their date or quantity pass the gate; they are kept out of staging
    either way.  The accepted tables become a new committed snapshot under ``target``; when any source is
    refused, the earlier one stays current.  Rows that do not go to staging are written under
    ``target``/removed in both cases, each as JSON with its source and reason.  Returns the gate's report.
    """
    rows = {name: materialize(destined_rows(df, SOURCES[name])) for name, df in raw.items()}
    gates = [gate_source(df.count(), rows[name], name, set_aside) for name, df in raw.items()]
    report = [tuple(r) for r in quality.union_all(gates).collect()]
    removed = [
        df.where("reason is not null").select(F.lit(name).alias("source"), "reason", F.to_json(F.struct(*SOURCES[name].columns)).alias("row_json"))
        for name, df in rows.items()
    ]
    folder = f"{target}/removed/{storage.new_snapshot_name()}"
    quality.union_all(removed).write.partitionBy("source", "reason").parquet(folder)
    storage.commit(spark, folder)
    if all(r[-1] for r in report):
        folder = f"{target}/{storage.new_snapshot_name()}"
        for (name, df), table in zip(rows.items(), STAGING_TABLES):
            staged = staging.complete_rows(df.where("reason is null"), SOURCES[name]).select(*SOURCES[name].staged_columns)
            staged.write.mode("error").parquet(f"{folder}/{table}")
        storage.commit(spark, folder)
    return spark.createDataFrame(report, GATE_SCHEMA)


def load_staging(spark: SparkSession, source_dir: str, set_aside: bool = False) -> DataFrame:
    """Gate report of the staging load of the extracts in ``source_dir`` (see :func:`load_staging_to`)."""
    return load_staging_to(spark, read_raw_tables(spark, source_dir), storage.job_folder(spark, "staging"), set_aside)


def _gate_sql(name: str, spec: SourceSpec) -> str:
    missing = [f"{c} IS NULL" for c in spec.columns if c not in (spec.date_column, spec.quantity_column, *spec.defaults)]
    is_null = lambda column: f"{column} IS NULL" if column else "false"
    newest = f"WHERE {spec.version} = (SELECT max({spec.version}) FROM {spec.table} v WHERE v.{spec.key} = r.{spec.key})" if spec.version else ""
    return f"""
SELECT '{name}' AS source, (SELECT count(*) FROM {spec.table}) AS rows_read, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       CAST(sum(md) AS BIGINT) AS missing_dates, CAST(sum(mq) AS BIGINT) AS missing_quantity, CAST(sum(inc) AS BIGINT) AS incomplete_rows
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {is_null(spec.date_column)}) AS md, count(*) FILTER (WHERE {is_null(spec.quantity_column)}) AS mq,
             count(*) FILTER (WHERE {" OR ".join(missing)}) AS inc
      FROM (SELECT DISTINCT * FROM {spec.table} r {newest}) GROUP BY {spec.key})"""


# Reference SQL (DuckDB, over the raw tables)
STAGING_GATE_SQL = f"""
SELECT *, duplicate_keys = 0 AND missing_dates = 0 AND missing_quantity = 0 AS accepted
FROM ({" UNION ALL ".join(_gate_sql(name, spec) for name, spec in SOURCES.items())})"""
