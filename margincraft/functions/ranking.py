"""Global numbering, ranking and n-tiles that spread over all tasks.

A plain ``Window.orderBy`` with no partition moves every row into one task.  Ranks and tiles follow from how
many rows have each value instead.  The values fall into a few thousand fixed ranges, so only the ranges'
counts are added up in one place, and all of it stays one lazy plan.  Rows with equal values are counted
before they are shuffled and never have to meet.

Numbering every row needs the sorted rows themselves: they are written once, each with its partition and its
place there, and the rows of the partitions before are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from margincraft.functions.lineage import materialize

_PART, _AT, _BEFORE, _TOTAL, _ROW, _BY = "__part", "__at", "__before", "__total", "__row", "__by"

# Hash groups that surrogate keys are numbered in; a key's group is given by three digits of its MD5 sum.
KEY_GROUPS = 4096


def surrogate_key(natural_key: str) -> Column:
    """Positive whole numbers, distinct for distinct keys, from one shuffle and without any extra job.

    Each group of keys takes every 4096th number, so no group needs to know how large the others are.
    """
    group = F.conv(F.substring(F.md5(F.col(natural_key).cast("binary")), 1, 3), 16, 10).cast("long")
    place = F.row_number().over(Window.partitionBy(group).orderBy(natural_key))
    return (place - 1) * F.lit(KEY_GROUPS).cast("long") + group + 1


def _numbered(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """``df`` with each row's number from 1 and the number of all rows."""
    # rows equal in ``order_by`` are spread by their other columns
    ordered = df.orderBy(*order_by, F.xxhash64(*df.columns))
    rows = materialize(ordered.withColumns({_PART: F.spark_partition_id(), _AT: F.monotonically_increasing_id()}))
    # one row per sorted partition
    parts = rows.groupBy(_PART).agg(F.min(_AT).alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        _PART,
        (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias(_BEFORE),
        F.sum("__n").over(Window.partitionBy()).alias(_TOTAL),
    )
    return rows.join(F.broadcast(parts), _PART).withColumn(_ROW, F.col(_AT) + F.col(_BEFORE)).drop(_PART, _AT, _BEFORE)


def row_number(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Add 1..N in ``order_by`` order; ties get distinct numbers in no particular order."""
    return _numbered(df, order_by).withColumnRenamed(_ROW, name).drop(_TOTAL)


def _range_of(value: Column) -> Column:
    """A range's number, which never falls as ``value`` rises: 64 ranges each time the value doubles."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value.cast("double")) + 1) * 64)).cast("int")


def _value_places(df: DataFrame, values: dict[str, Column], within: tuple[str, ...] = ()) -> DataFrame:
    """For each distinct value of each of ``values``, the rows before it, those with it and all rows.

    Columns: the names in ``within``, __of (the value's name), __by, __before, __n and __total.
    """
    each = [F.struct(F.lit(name).alias("__of"), value.alias(_BY)) for name, value in values.items()]
    counts = df.select(*within, F.inline(F.array(*each))).groupBy(*within, "__of", _BY).agg(F.count(F.lit(1)).alias("__n"))
    group = [*within, "__of"]
    counts = counts.withColumn("__range", _range_of(F.col(_BY)))
    ranges = counts.groupBy(*group, "__range").agg(F.sum("__n").alias("__rows"))
    earlier = Window.unboundedPreceding, -1
    of_group = Window.partitionBy(*group)
    before = F.coalesce(F.sum("__rows").over(of_group.orderBy("__range").rowsBetween(*earlier)), F.lit(0))
    ranges = ranges.select(*group, "__range", before.alias("__start"), F.sum("__rows").over(of_group).alias(_TOTAL))
    in_range = Window.partitionBy(*group, "__range").orderBy(_BY).rowsBetween(*earlier)
    counts = counts.withColumn("__in_range", F.coalesce(F.sum("__n").over(in_range), F.lit(0)))
    places = counts.join(ranges, [*group, "__range"])
    return places.select(*group, _BY, (F.col("__start") + F.col("__in_range")).alias(_BEFORE), "__n", _TOTAL)


def rank(df: DataFrame, by: Column, name: str, within: tuple[str, ...] = (), size: str | None = None) -> DataFrame:
    """Add the rank with gaps by ``by``, smallest first, among the rows equal in ``within``.

    ``size`` names a column for the number of those rows.  Neither ``by`` nor ``within`` may be null.
    """
    return ranks(df, {name: by}, within, size)


def ranks(df: DataFrame, by: dict[str, Column], within: tuple[str, ...] = (), size: str | None = None) -> DataFrame:
    """Add several ranks at once, each under its name, like :func:`rank`."""
    places, ranked, columns = _value_places(df, by, within), df, df.columns
    for name, value in by.items():
        own = places.where(F.col("__of") == name).select(*within, _BY, (F.col(_BEFORE) + 1).alias(name), *([F.col(_TOTAL).alias(size)] if size else []))
        ranked = ranked.withColumn(_BY, value).join(own, [*within, _BY])
        columns = [*columns, name, *([size] if size else [])]
    return ranked.select(*columns)


def ntile(df: DataFrame, order_by: list[Column], tiles: int, name: str) -> DataFrame:
    """Split rows in ``order_by`` order into ``tiles`` equal-count tiles, numbered from 1.

    With N rows the first ``N mod tiles`` tiles hold one extra row, like SQL ``NTILE``.  The first of
    ``order_by`` is a number.  Rows equal in it that lie across the border of two tiles are sorted together
    by the others; there are fewer such values than tiles.
    """
    value, *others = order_by
    places = _value_places(df, {name: value}).drop("__of")
    rows = df.withColumn(_BY, value).join(places, _BY)
    small, larger = F.floor(F.col(_TOTAL) / tiles), F.col(_TOTAL) % tiles

    def tile(row: Column) -> Column:
        in_larger = larger * (small + 1)
        return F.when(row < in_larger, F.floor(row / (small + 1))).otherwise(larger + F.floor((row - in_larger) / small))

    first, last = tile(F.col(_BEFORE)), tile(F.col(_BEFORE) + F.col("__n") - 1)
    # rows of values within one tile are spread, as their order does not matter
    together = Window.partitionBy(_BY, F.when(first != last, 0).otherwise(F.xxhash64(*others))).orderBy(*others)
    place = F.row_number().over(together) - 1
    row = F.col(_BEFORE) + F.when(first != last, place).otherwise(0)
    return rows.withColumn(name, (tile(row) + 1).cast("int")).select(*df.columns, name)


def top_k_with_ties(df: DataFrame, value: str, k: int, name: str, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k`` (ties at the boundary all kept), with the rank.

    The k-th value is found with a distributed top-k; the survivors' ranks come from counts per
    distinct value, of which there are at most k, so the lookup joined back is bounded by k rows.
    """
    v = F.col(value)
    ordered = v.desc() if descending else v.asc()
    df = materialize(df)  # read twice: for the cut value and for the survivors
    top = df.where(v.isNotNull()).orderBy(ordered).limit(k)
    cut = top.agg(F.min(value) if descending else F.max(value)).scalar()
    kept = df.where(v >= cut if descending else v <= cut)
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) + 1).cast("int").alias(name))
    return kept.join(F.broadcast(ranks), on=value, how="inner")
