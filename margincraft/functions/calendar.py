"""Calendar expressions: date keys, month columns and UTC extraction days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column lists shared by the monthly outputs.
MONTH4 = ("year", "month", "month_name", "month_start_date")
MONTH5 = MONTH4 + ("year_month_key",)


def date_key(d: Column) -> Column:
    """yyyyMMdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(key: Column) -> Column:
    """Year of a yyyyMMdd date key, by integer arithmetic."""
    return F.floor(key / 10000).cast("int")


def key_month(key: Column) -> Column:
    """Month of a yyyyMMdd date key, by integer arithmetic."""
    return (F.floor(key / 100) % 100).cast("int")


def key_to_date(key: Column) -> Column:
    """The date of a yyyyMMdd key."""
    return F.make_date(key_year(key), key_month(key), (key % 100).cast("int"))


def month_name(year: Column, month: Column) -> Column:
    """Full English month name."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMMM")


def month_columns(year: str = "year", month: str = "month", with_key: bool = True) -> list[Column]:
    """year, month, month_name, month_start_date and optionally year_month_key."""
    y, m = F.col(year).cast("int"), F.col(month).cast("int")
    cols = [
        y.alias("year"),
        m.alias("month"),
        month_name(y, m).alias("month_name"),
        F.make_date(y, m, F.lit(1)).alias("month_start_date"),
    ]
    if with_key:
        cols.append((y * 100 + m).cast("int").alias("year_month_key"))
    return cols


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp written as ISO text, in UTC unless it names an offset, as a literal that scans can filter by."""
    instant = dt.datetime.fromisoformat(text)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(instant.timestamp()) * 1_000_000 + instant.microsecond))


def complete_months(start: Column, end: Column) -> Column:
    """Whole calendar months from start to end; 31 January to 28 February is 0."""
    raw = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (raw - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")
