"""Compressing vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds that assign every part to its nearest entry and then move each entry to
the mean of its parts.  Few parts change their entry after the first rounds, so each part keeps, for
every group of entries, a lower bound of its distance to them and the round in which the bound was
measured.  The driver keeps all rounds' codebooks.  An entry that wandered forth and back since then has
moved by the distance between its two places, not by the length of its way, so a bound loses only the
largest such net displacement of its group.  Only groups whose bound allows a nearer entry are measured
again.  All values are whole numbers, so results do not depend on how Spark divides the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from margincraft.llm.batches import as_batch
from margincraft.llm.shared_tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vector components are counted in units of 1/1024.
UNITS = 1024
GROUP = 16

_STATE = ("codes", "bounds", "stamps")


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part, (parts, entries, length of a part), after each round."""

    history: tuple[np.ndarray, ...]

    @property
    def entries(self) -> np.ndarray:
        return self.history[-1]

    def after(self, entries: np.ndarray) -> Codebooks:
        return Codebooks((*self.history, entries))

    def displacements(self) -> np.ndarray:
        """(rounds, parts, groups): how far a group's entries are from where they were in each round, at most."""
        moved = np.sqrt(((np.stack(self.history) - self.entries) ** 2).sum(axis=3).astype(np.float64))
        groups = range(0, self.entries.shape[1], GROUP)
        return np.stack([moved[:, :, g : g + GROUP].max(axis=2) for g in groups], axis=2) if groups else moved


def whole_units(vector: Column) -> Column:
    """Components as whole numbers of units, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * UNITS))


def _usable(vector: Column) -> Column:
    """Whether a vector and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~odd


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> np.ndarray:
    """Assign one part of many vectors; returns their squared distances to the nearest entry.

    ``parts`` is (vectors, length), ``entries`` (entries, length) and ``moved`` (rounds, groups).
    ``codes`` (vectors) and, for each vector and group, ``bounds`` and ``stamps`` are brought up to date.
    A bound holds for the group's entries other than the assigned one.  Ties go to the lower number.
    """
    now, before = len(moved) - 1, codes.copy()
    own = ((parts - entries[before]) ** 2).sum(axis=1)
    best = own.copy()
    lower = bounds - moved[stamps, np.arange(bounds.shape[1])]
    squares, lengths = (parts**2).sum(axis=1), (entries**2).sum(axis=1)
    measured = []
    for g in range(bounds.shape[1]):
        # bounds are exact to a unit, and roots far better
        near = np.flatnonzero(lower[:, g] <= np.sqrt(best) + 1)
        if not len(near):
            continue
        group = slice(g * GROUP, (g + 1) * GROUP)
        distances = squares[near, None] + lengths[group] - 2 * (parts[near] @ entries[group].T)
        first, every = distances.argmin(axis=1), np.arange(len(near))
        smallest = distances[every, first]
        distances[every, first] = np.inf
        found = first + g * GROUP
        measured.append((g, near, found, smallest, distances.min(axis=1)))
        nearer = (smallest < best[near]) | ((smallest == best[near]) & (found < codes[near]))
        best[near[nearer]], codes[near[nearer]] = smallest[nearer], found[nearer]
    left = np.flatnonzero(codes != before)
    # the group of an entry that was left has one entry more to keep off
    home = before[left] // GROUP
    bounds[left, home], stamps[left, home] = np.minimum(lower[left, home], np.sqrt(own[left])) - 1, now
    for g, near, found, smallest, second in measured:
        others = np.sqrt(np.minimum(np.where(found == codes[near], second, smallest), 2.0**60))
        bounds[near, g], stamps[near, g] = others - 1, now
    return best


def _assigned(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``rows`` (row, units and the state of the round before, if any) with codes, error and new state."""
    schema = T.StructType(
        [rows.schema["row"], T.StructField("units", T.ArrayType(T.LongType()))]
        + [T.StructField(name, T.ArrayType(T.IntegerType())) for name in _STATE]
        + [T.StructField("error", T.LongType())]
    )
    arrow = to_arrow_schema(schema)
    entries, moved = codebooks.entries.astype(np.float64), codebooks.displacements()
    length, groups = entries.shape[2], moved.shape[2]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            parts = _matrix(batch.column("units"), n).reshape(n, PARTS, length).astype(np.float64)
            if n and length * (2 * np.abs(parts).max()) ** 2 >= 2**53:
                raise ValueError("vector components are too large for exact distances")
            if "codes" in batch.schema.names:
                codes, bounds, stamps = (_matrix(batch.column(name), n).copy() for name in _STATE)
            else:
                codes, bounds, stamps = (np.zeros((n, PARTS * g), np.int32) for g in (1, groups, groups))
            bounds, stamps = bounds.reshape(n, PARTS, groups), stamps.reshape(n, PARTS, groups)
            error = sum(
                nearest_entries(parts[:, p], entries[p], moved[:, p], codes[:, p], bounds[:, p], stamps[:, p]) for p in range(PARTS)
            )
            state = {name: _lists(values) for name, values in zip(_STATE, (codes, bounds, stamps))}
            yield as_batch({"row": batch.column("row"), "units": batch.column("units"), "error": error.astype(np.int64), **state}, arrow)

    return rows.mapInArrow(assign, schema)


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    """A column of lists of one length as an array of ``n`` rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _lists(values: np.ndarray) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())


def _moved(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    length = entries.shape[2]
    pieces = [F.struct(F.lit(p).alias("part"), F.col("codes")[p].alias("code"), F.slice("units", p * length + 1, length).alias("v")) for p in range(PARTS)]
    means = [F.expr(f"(sum(v[{i}]) - pmod(sum(v[{i}]), count(*))) div count(*)") for i in range(length)]
    moved = entries.copy()
    # one row for each entry at most
    for part, code, mean in rows.select(F.inline(F.array(*pieces))).groupBy("part", "code").agg(F.array(*means)).collect():
        moved[part, code] = mean
    return moved


def compress_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors of ``df`` and encode each by them.

    Returns the rows without ``vector`` but with ``codes`` (array<int>, the entry's number for each of
    four equal parts) and ``error`` (long, the squared distance to those entries in units), and the
    codebooks.  The first codebooks are the vectors with the 256 smallest keys, or all if there are fewer.

    Rows are left out whose vector is null, holds a null or non-finite component, or cannot be cut into
    four parts of the same length as the vector with the smallest key.  Repeated rows count each time;
    null keys come last, and equal keys are ordered by their vectors.  An empty table gives no rows and
    empty codebooks.  Columns of the input named ``codes`` or ``error`` are replaced.  A vector with
    components so large (about 10,000 for parts of 16) that distances would not be exact stops the job.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in (vector, "codes", "error")]
    rows = df.where(_usable(F.col(vector))).select(F.struct(*others).alias("row"), whole_units(F.col(vector)).alias("units"))
    rows = rows.where((F.size("units") > 0) & (F.size("units") % PARTS == 0))
    ordered = rows.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "units")
    size = (ordered.select(F.size("units")).first() or [0])[0]
    first = [r.units for r in ordered.where(F.size("units") == size).select("units").limit(ENTRIES).collect()]
    start = np.array(first, np.int64).reshape(len(first), PARTS, size // PARTS)
    rows, codebooks = rows.where(F.size("units") == size), Codebooks((start.transpose(1, 0, 2),))
    for _ in range(rounds):
        rows = stored(_assigned(rows, codebooks), "vector-codes")
        codebooks = codebooks.after(_moved(rows, codebooks.entries))
    return _assigned(rows, codebooks).select("row.*", "codes", "error"), codebooks
