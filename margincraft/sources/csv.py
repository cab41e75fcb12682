"""CSV exchange of the raw sources: write with a header, read back by header name.

Values survive the round trip: leading and trailing spaces are kept (Spark trims them on write by
default), quotes are doubled as in RFC 4180, multi-line values are allowed, timestamps keep
microseconds and an empty field reads as null.  Reading selects the declared columns by header
name, so column order and extra columns do not matter, and a missing declared column raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from margincraft.sources.raw import conform
from margincraft.sources.specs import SOURCES

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write all rows as CSV files with a header row into the folder ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _one_record_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files is one record, so that tasks may share a file.

    A line in which a quoted value goes on has an odd number of quotes.  Carriage returns and blank lines
    mean different things to the two ways of reading, so files with them count as having longer records.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    unclear = (quotes % 2 == 1) | F.contains(line, F.lit("\r")) | ~line.rlike("[^\\x00-\\x20]")
    return not spark.read.text(path, lineSep="\n").agg(F.bool_or(unclear)).first()[0]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header as text columns named by the header.

    Large files are split among tasks unless a value in them goes over several lines.
    """
    lines = {"lineSep": "\n"} if _one_record_a_line(spark, path) else {"multiLine": "true"}
    return spark.read.options(**CSV_OPTIONS, **lines, inferSchema="false").csv(path)


def read_source_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source's CSV folder by header name and apply the declared types.

    Text is cast with the same rules as any Spark cast; a value that cannot be cast fails the read
    under ANSI mode rather than becoming null.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}")
    return conform(read_csv_text(spark, path), SOURCES[name])


class SourceLoadError(ValueError):
    """A CSV extract holds values the declared schema cannot take; nothing was loaded."""


def typed_with_problems(text: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Cast a text extract to its declared types and count the values that do not fit.

    Returns the typed frame (unparseable values as null) and a one-row frame counting, per
    declared column, filled text that failed to cast: a date that does not exist, or a quantity
    with a fraction.  Quantities go through a decimal first, so ``2.0`` is accepted as 2 and
    ``2.5`` is counted.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}")
    spec = SOURCES[name]
    missing = [c for c in spec.columns if c not in text.columns]
    if missing:
        raise ValueError(f"source {name!r} lacks declared columns {missing}")
    typed_cols, problems = [], []
    for f in spec.schema.fields:
        raw = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            as_dec = raw.try_cast("decimal(38,10)")
            value = F.when(as_dec == F.floor(as_dec), as_dec.try_cast("int"))
        else:
            value = raw.try_cast(f.dataType)
        typed_cols.append(value.alias(f.name))
        problems.append(F.count_if(raw.isNotNull() & value.isNull()).alias(f.name))
    return text.select(*typed_cols), text.agg(*problems)


def load_source_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source's CSV folder by header name; refuse it when any value does not fit its type.

    Missing values stay null (the staging rules and the load gate decide about them); a filled
    value that cannot be read as its declared type aborts the load with the count per column.
    """
    typed, problems = typed_with_problems(read_csv_text(spark, path), name)
    counts = {k: v for k, v in problems.collect()[0].asDict().items() if v}
    if counts:
        raise SourceLoadError(f"source {name!r} has values that do not fit their types: {counts}")
    return typed
