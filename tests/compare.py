"""Helpers to compare a Spark result with the rows of a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("retail_regions", "retail_products", "retail_customers", "retail_orders", "retail_order_lines")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff_report(spark_df, source_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> str:
    """An empty string when the Spark rows equal the DuckDB rows as multisets, else a summary."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    if [c for c in s_cols if c not in ignore] != [c for c in d_cols if c not in ignore]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    order = [c for c in s_cols if c not in ignore]
    a, b = multiset(s_cols, s_rows, order), multiset(d_cols, d_rows, order)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in duckdb; e.g. {only_s} vs {only_d}"
