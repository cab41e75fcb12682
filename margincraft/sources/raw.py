"""Readers for the raw retail extracts.

Each source is read by column name and cast to its declared type, so extra columns are ignored, a
different column order does not matter and a missing declared column fails at read time.  The
reads stay lazy: Catalyst prunes unused columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from margincraft.sources.specs import SOURCES, SourceSpec


def source_path(source_dir: str, spec: SourceSpec) -> str:
    return os.path.join(source_dir, f"{spec.table}.parquet")


def conform(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"source {spec.name!r} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source by its short name (regions, products, customers, orders, order_lines)."""
    spec = SOURCES[name] if name in SOURCES else None
    if spec is None:
        raise KeyError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}")
    if fmt == "parquet":
        df = spark.read.parquet(source_path(source_dir, spec))
    else:
        df = spark.read.format(fmt).load(os.path.join(source_dir, spec.table))
    return conform(df, spec)


@dataclass(frozen=True)
class RawTables:
    """The five raw extracts as lazy DataFrames, typed as declared."""

    regions: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_lines: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.get(name)) for name in SOURCES]

    def replace(self, **frames: DataFrame) -> "RawTables":
        values = {name: frames.get(name, self.get(name)) for name in SOURCES}
        return RawTables(**values)


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read all five raw sources from a folder holding one Parquet table per source."""
    return RawTables(**{name: read_source(spark, source_dir, name) for name in SOURCES})


def read_available_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Like :func:`read_raw_tables`, with an empty table for each source that cannot be read.

    For checks, which report what is missing instead of stopping at it.
    """
    tables = {}
    for name, spec in SOURCES.items():
        try:
            tables[name] = read_source(spark, source_dir, name)
        except PySparkException:
            tables[name] = spark.createDataFrame([], spec.schema)
    return RawTables(**tables)
