"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint is cut into short segments, and the number of bits set in each gives a point whose
Manhattan distance to another never exceeds the number of differing bits.  Points within ``d`` of
each other are found on a grid: of any ``d`` + 3 groups of coordinates, the two points agree in at
least three, so both fall into the cell that these three groups name.  Within a cell, fingerprints whose
points are near enough are compared bit by bit, and only as many links are kept as it takes to hold
together what belongs together.  Cells with very many fingerprints are compared block against block in
separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.components import connected_components
from margincraft.llm.shared_tables import stored
from margincraft.llm.text_arrays import mix, texts_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENT_BITS = 2
AGREEING = 3
BLOCK = 2048
PAIRWISE = 16


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the runs of ``words`` words in ``text``, with A-Z in lower case.

    A bit is set if it is set in more than half of the runs' XXH64 hashes.  A text with fewer words
    counts as one run, and one without words has fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").tobytes(), "little")


def simhash_texts(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with a column ``fingerprint`` (long, the 64 bits as a signed number); null texts count as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts_of(texts)], np.uint64).view(np.int64))

    return df.withColumn(fingerprint, of(F.col(text)))


def segment_points(fingerprints: np.ndarray) -> np.ndarray:
    """The number of bits set in each two-bit segment, written as so many ones from the segment's right.

    So the Manhattan distance of two points is the number of bits in which they differ.
    """
    low = np.uint64(0x5555555555555555)
    next_bit = fingerprints >> np.uint64(1)
    return ((fingerprints | next_bit) & low) | ((fingerprints & next_bit & low) << np.uint64(1))


def cells(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The grid cells of each fingerprint, one column for each choice of AGREEING coordinate groups."""
    points = segment_points(fingerprints)
    bounds = np.linspace(0, 64 // SEGMENT_BITS, max_bits + AGREEING + 1).astype(int) * SEGMENT_BITS
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(bounds, bounds[1:])]
    chosen = [np.uint64(sum(groups)) for groups in combinations(masks, AGREEING)]
    return np.stack([mix((points & mask) ^ mix(np.full(1, i + 1, np.uint64))) for i, mask in enumerate(chosen)], axis=1)


def _near(ones: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Places at which two arrays of fingerprints, or one and an array, are at most ``max_bits`` apart."""
    at = np.flatnonzero(np.bitwise_count(segment_points(ones) ^ segment_points(others)) <= max_bits)
    ones, others = (x[at] for x in np.broadcast_arrays(ones, others))
    return at[np.bitwise_count(ones ^ others) <= max_bits]


def _links(group: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together the fingerprints of one cell: those that reach each of them first."""
    left, found = group[1:], []
    waiting = [group[0]]
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
        one = waiting.pop()
        near = _near(one, left, max_bits)
        if len(near):
            reached, left = left[near], np.delete(left, near)
            waiting.extend(reached)
            found.append((np.full(len(reached), one), reached))
    return found


def _linked(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[dict]:
    """Links within each cell of a partition sorted by cell and block pair."""
    kept_cells, kept_prints = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)

    def within(keys: np.ndarray, prints: np.ndarray) -> dict:
        new = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, ends = np.concatenate([[0], new]), np.concatenate([new, [len(keys)]])
        found = []
        for start, end in zip(starts[ends - starts > PAIRWISE], ends[ends - starts > PAIRWISE]):
            found += _links(prints[start:end], max_bits)
        left_in_cell = np.repeat(np.where(ends - starts > PAIRWISE, 0, ends), ends - starts) - np.arange(len(keys))
        for step in range(1, PAIRWISE):
            first = np.flatnonzero(left_in_cell > step)
            first = first[_near(prints[first], prints[first + step], max_bits)]
            found.append((prints[first], prints[first + step]))
        a, b = (np.concatenate(side) for side in zip(*found))
        return {"a": a.view(np.int64), "b": b.view(np.int64)}

    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        keys = np.concatenate([kept_cells, keys])
        prints = np.concatenate([kept_prints, batch.column(3).to_numpy().view(np.uint64)])
        whole = int(np.flatnonzero(np.any(keys != keys[-1], axis=1))[-1]) + 1 if np.any(keys != keys[-1]) else 0
        kept_cells, kept_prints = keys[whole:], prints[whole:]
        if whole:
            yield within(keys[:whole], prints[:whole])
    if len(kept_prints):
        yield within(kept_cells, kept_prints)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between different ``fingerprint`` values at most ``max_bits`` apart.

    Any two such fingerprints are connected by these links, directly or through others.
    """
    schema = arrow_schema("cell long, fingerprint long")

    def on_grid(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            own = cells(prints.view(np.uint64), max_bits).view(np.int64)
            yield as_batch({"cell": own.ravel(), "fingerprint": np.repeat(prints, own.shape[1])}, schema)

    points = fingerprints.select("fingerprint").distinct().mapInArrow(on_grid, "cell long, fingerprint long")
    points = stored(points, "grid")
    large = points.groupBy("cell").count().where(F.col("count") > BLOCK)
    large = large.select("cell", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    points = points.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    points = points.select("cell", "fingerprint", own.alias("own"), "blocks", other.alias("other")).where("blocks = 1 OR own <> other")
    points = points.select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    edges = arrow_schema("a long, b long")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in _linked((b for b in batches if len(b)), max_bits):
            yield as_batch(links, edges)

    return points.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document.

    Documents belong together when a chain of fingerprints, each at most ``max_bits`` from the next,
    joins them; ``component_id`` is the smallest doc_id among them.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows stay; rows without a doc_id take part
    but never name a component unless no member has one.  An empty table gives no rows.
    """
    prints = stored(simhash_texts(docs, words=words).select(F.col("doc_id").cast("long").alias("doc_id"), "fingerprint"), "simhash")
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(owners, max_bits)).withColumnRenamed("node", "fingerprint")
    names = roots.join(owners, "fingerprint").groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(names, "root").select("fingerprint", "component_id")
    owners = owners.join(named, "fingerprint", "left")
    owners = owners.select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")
