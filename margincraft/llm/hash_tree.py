"""A manifest that proves of each document that it belongs, unchanged, to a data set.

The documents of each language are the leaves of a tree of hashes: two nodes in a row have one parent,
until one node remains, and the languages' top nodes have a tree of their own above them.  With the
hashes beside its way up, a document leads to the root by itself.

Every node is labelled with the interval of leaf ranks that it covers.  Levels are taken eight at a
time: nodes of the same 256-fold wider interval form one bucket, in which a task builds the levels between
and attaches to each node its ancestors, those whose intervals contain its own.  What a parent's
interval holds beside the node's own is its sibling.  So a tree of ten billion leaves takes five steps,
and no task sees more than 256 nodes of one tree at a time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from margincraft.llm.batches import as_batch
from margincraft.llm.shared_tables import stored

LEVELS = 8
WIDTH = 1 << LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: The hash before and the hash after a node on one level; at most one of them is there.
_STEP = T.StructType().add("before", T.StringType()).add("after", T.StringType())
_NODE = ("tree", "first", "last", "size", "digest")


def record_hash(*fields: Column | str) -> Column:
    """SHA-256 of a record; each field stands with its length in bytes, and a null as ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the hashes of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ranked(nodes: DataFrame, *order: Column) -> DataFrame:
    """``nodes`` (tree, digest and others) with their rank in the tree as an interval, and the tree's size.

    Spark sorts over many tasks; each range's ranks start after those of the ranges before.
    """
    nodes = nodes.orderBy("tree", *order, "digest")
    nodes = stored(nodes.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "tree-leaves")
    ranges = nodes.groupBy("tree", "range").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("tree", "range", (before - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size"))
    rank = F.col("at") + F.col("shift")
    return nodes.join(ranges, ["tree", "range"]).withColumns({"first": rank, "last": rank}).drop("range", "at", "shift")


def _levels(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The nodes of one bucket, sorted, and those of the levels above: first and last leaf, and hash."""
    first, last = (table.column(c).to_numpy() for c in ("first", "last"))
    levels = [(first, last, np.array(table.column("digest").to_pylist(), "S64"))]
    # a bucket that is the whole tree ends with one node; others always go up all levels
    for _ in range(min(LEVELS, (table.column("size")[0].as_py() - 1).bit_length())):
        first, last, digest = levels[-1]
        parents = [hashlib.sha256(b"".join(digest[i : i + 2])).hexdigest().encode() for i in range(0, len(digest), 2)]
        ends = np.minimum(np.arange(0, len(last), 2) + 1, len(last) - 1)
        levels.append((first[::2], last[ends], np.array(parents, "S64")))
    return levels


def _siblings(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For each lowest node and each level, what the parent's interval holds before and after the node's own."""
    leaves = levels[0][0]
    before, after = (np.zeros((len(leaves), len(levels) - 1), "S64") for _ in range(2))
    for i, ((first, last, digest), (parent_first, parent_last, _)) in enumerate(zip(levels, levels[1:])):
        own, parent = (np.searchsorted(starts, leaves, "right") - 1 for starts in (first, parent_first))
        earlier = np.flatnonzero(parent_first[parent] < first[own])
        later = np.flatnonzero(parent_last[parent] > last[own])
        before[earlier, i], after[later, i] = digest[own[earlier] - 1], digest[own[later] + 1]
    return before, after


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The trees' leaves, the nodes eight levels above them, and so on up to one node for each tree."""
    tiers, width = [leaves], WIDTH
    schema = leaves.select(*_NODE).schema
    arrow = to_arrow_schema(schema)

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        first, last, digest = _levels(table)[-1]
        size = [-(-table.column("size")[0].as_py() // WIDTH)]
        node = {"tree": table.column("tree").slice(0, 1), "first": first, "last": last, "size": size, "digest": digest.astype(str)}
        return pa.Table.from_batches([as_batch(node, arrow)])

    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        nodes = tiers[-1].select(*_NODE)
        tiers.append(stored(nodes.groupBy("tree", F.floor(F.col("first") / width)).applyInArrow(top, schema), "tree-nodes"))
        width, largest = width * WIDTH, -(-largest // WIDTH)
    return tiers


def _with_proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``tiers`` with the other columns of ``tops``, which has one row for each tree.

    A leaf's proof is that of its tree after the hashes beside its way to the tree's top.
    """
    roots = [c for c in tops.columns if c not in ("tree", "proof")]
    nodes = tiers[-1].join(tops, "tree")
    for tier in range(len(tiers) - 2, -1, -1):
        above = nodes.select("tree", "first", *roots, "proof")
        schema = T.StructType([*tiers[tier].schema, *above.schema[2:]])
        arrow = to_arrow_schema(schema)

        def attach(table: pa.Table, ancestor: pa.Table) -> pa.Table:
            table, top = table.sort_by("first"), ancestor.to_pylist()[0]
            sides = []
            for side, own in zip(("before", "after"), _siblings(_levels(table))):
                further = np.array([[step[side] for step in top["proof"]]] * len(own), "S64").reshape(len(own), -1)
                sides.append(np.hstack([own, further]).astype(str))
            ends = np.arange(len(table) + 1, dtype=np.int32) * sides[0].shape[1]
            steps = pa.StructArray.from_arrays([pa.array(side.ravel(), pa.string()) for side in sides], ["before", "after"])
            columns = {name: table.column(name) for name in table.column_names} | {name: [top[name]] * len(table) for name in roots}
            return pa.Table.from_batches([as_batch({**columns, "proof": pa.ListArray.from_arrays(ends, steps)}, arrow)])

        bucket = ["tree", F.floor(F.col("first") / WIDTH ** (tier + 1))]
        nodes = tiers[tier].groupBy(*bucket).cogroup(above.groupBy(*bucket)).applyInArrow(attach, schema)
    return nodes


def prove_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document's way to the root of a tree of hashes over all documents.

    ``docs`` has the columns doc_id, source, lang, n_chars and text.  Returns doc_id, the columns named in
    ``keep``, leaf (the document's hash), subroot (its language's), root, and proof: for each level the
    hashes before and after the node, both empty where it has no sibling.  ``folded(leaf, proof)``
    gives the root if and only if the document is unchanged.

    Any field may be null and any text empty or long.  Leaves are ordered by language and doc_id, nulls first,
    and rows that share both by their hash; repeated rows are leaves of their own.  An empty table gives no rows.
    """
    row = F.struct("doc_id", *keep)
    # a null language comes before all others, the empty one too
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), record_hash(*FIELDS).alias("digest"), row.alias("row"))
    languages = _tiers(_ranked(stored(leaves, "document-hashes"), F.col("row.doc_id")))
    subroots = languages[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("language"))
    above = _tiers(_ranked(subroots, F.col("language")))
    top = above[-1].select("tree", F.col("digest").alias("root"), F.array().cast(T.ArrayType(_STEP)).alias("proof"))
    tops = _with_proofs(above, top).select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _with_proofs(languages, tops).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
