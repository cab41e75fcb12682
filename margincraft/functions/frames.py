"""Combining small result frames without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(frames: list[DataFrame]) -> DataFrame:
    """Side by side: the columns of several one-row aggregates as a single row.

    The frames are stacked (each row filling only its own columns) and collapsed by one global
    aggregate, so no join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
