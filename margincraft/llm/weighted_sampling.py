"""Document fingerprints by consistent weighted sampling.

A document is a bag of weighted terms: every word together with up to four words before it, weighted
by how often that run occurs.  For each of the fingerprint's places, every term draws a score from
gamma distributed numbers that depend only on the term, and the smallest score wins.  Two documents
then agree in a place with a probability equal to their generalised Jaccard similarity, the sum of
the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.text_arrays import mix, text_blocks, texts_of

RUN_WORDS = 5
SAMPLES = 128
TERMS_AT_ONCE = 2048

_LEVELS = 1 << 16
_PLACES = np.random.default_rng(7).integers(1, 1 << 62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) numbers r, logarithms of such numbers c, uniform numbers b, and the score at weight 1."""
    random = np.random.default_rng(11)
    r = random.gamma(2, 1, _LEVELS).astype(np.float32)
    log_c = np.log(random.gamma(2, 1, _LEVELS)).astype(np.float32)
    b = random.random(_LEVELS, np.float32)
    return r, log_c, b, log_c - r * (1 - b)


def _sample(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fingerprint of distinct terms, ordered by hash, as SAMPLES 16-bit numbers."""
    r, log_c, b, alone = _draws()
    best = np.full(SAMPLES, np.inf, np.float32)
    found = np.full(SAMPLES, 0xFFFF, np.uint16)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        part, weight = terms[at : at + TERMS_AT_ONCE], weights[at : at + TERMS_AT_ONCE]
        drawn = ((part[:, None] * _PLACES) >> np.uint64(48)).astype(np.uint16)
        score = alone[drawn]
        level = None
        if len(heavy := np.flatnonzero(weight > 1)):
            own = drawn[heavy]
            steps = np.floor(np.log(weight[heavy]).astype(np.float32)[:, None] / r[own] + b[own])
            score[heavy] = log_c[own] - r[own] * (steps - b[own] + 1)
            level = np.zeros(len(part), np.int64)
            level[heavy] = np.arange(len(heavy))
        winner = score.argmin(axis=0)
        lowest = score[winner, np.arange(SAMPLES)]
        name = part[winner]
        if level is not None:
            name = name + np.where(weight[winner] > 1, steps[level[winner], np.arange(SAMPLES)], 0).astype(np.int64).astype(np.uint64)
        better = lowest < best
        best[better] = lowest[better]
        found[better] = (mix(name * _PLACES) >> np.uint64(48)).astype(np.uint16)[better]
    return found


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of SAMPLES 16-bit numbers per text; texts without words share the row of all ones."""
    out = np.empty((len(texts), SAMPLES), np.uint16)
    for block in text_blocks(texts_of(texts)):
        terms = block.windows(block.word_hashes(), RUN_WORDS, partial=True)
        for i, (start, end) in enumerate(zip(block.word_from, block.word_from[1:])):
            out[block.first + i] = _sample(*np.unique(terms[start:end], return_counts=True))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places: an estimate of the generalised Jaccard similarity, row by row."""
    return (a == b).mean(axis=1)


def as_hex(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def fingerprint_texts(df: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``df`` with a column ``fingerprint``: four hex digits for each of the SAMPLES places.

    Equal texts have equal fingerprints, null and empty texts that of a text without words.  Other
    columns and repeated rows stay; a column already named ``fingerprint`` is replaced.
    """

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(as_hex(fingerprints(texts)), pa.string())

    return df.withColumn(fingerprint, of(F.col(text)))


_FOLLOWED = (
    "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_next(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint each document, a spliced edition of it and the document that follows it.

    Documents follow each other by descending doc_id, and the first follows the last.  The edition
    ends with the first third of the text's length of the next document in place of its own last
    third.  Returns the edition's text, both fingerprints and their likeness, and the likeness to the
    next document.

    A null text counts as empty and a null doc_id as the smallest.  Repeated doc_ids follow each
    other in any order.  An empty table gives no rows.  Texts are shuffled once, into ranges of
    doc_id; only the first document of each range is sent twice, to be the next of the range before.
    """
    spark = docs.sparkSession
    n = 4 * (partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("doc_id"), "text")
    rows = rows.withColumn("place", F.col("doc_id").cast("double"))
    cuts = sorted(set(rows.select("place").approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n)))
    ranges = Bucketizer(splits=[-np.inf, *(cuts or [0.0]), np.inf], inputCol="place", outputCol="range", handleInvalid="keep")
    rows = ranges.transform(rows).drop("place")
    first = rows.groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    descending = Window.orderBy(F.desc("range"))
    before = first.select(
        "doc_id", F.coalesce(F.lag("range").over(descending), F.min("range").over(Window.partitionBy())).alias("guest_of")
    )
    # at most one row for each range, so this side is always small
    guests = rows.select("doc_id", "text").join(F.broadcast(before), "doc_id").dropDuplicates(["guest_of"])
    rows = rows.withColumn("guest", F.lit(False)).unionByName(
        guests.select("doc_id", "text", F.col("guest_of").alias("range"), F.lit(True).alias("guest"))
    )
    rows = rows.repartition(F.col("range")).sortWithinPartitions("range", "guest", F.desc("doc_id"))
    schema = arrow_schema(_FOLLOWED)

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far, whose next document has not come yet
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts, ids = texts_of(part.column("text")).to_pylist(), part.column("doc_id").to_pylist()
                guest = part.column("guest").to_pylist()
                prints = fingerprints(part.column("text"))
                if waiting:
                    texts.insert(0, waiting[0])
                    ids.insert(0, waiting[1])
                    guest.insert(0, waiting[2])
                    prints = np.vstack([waiting[3], prints])
                waiting = texts[-1], ids[-1], guest[-1], prints[-1:]
                own = [i for i in range(len(texts) - 1) if not guest[i]]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in own]
                changed, after = fingerprints(pa.array(edited, pa.string())), [i + 1 for i in own]
                yield as_batch(
                    {
                        "doc_id": [None if ids[i] == lowest else ids[i] for i in own],
                        "n_chars": [len(texts[i]) for i in own],
                        "edited": edited,
                        "fingerprint": as_hex(prints[own]),
                        "edited_fingerprint": as_hex(changed),
                        "near_edited": likeness(prints[own], changed),
                        "near_next": likeness(prints[own], prints[after]),
                    },
                    schema,
                )

    return rows.select("doc_id", "text", "guest").mapInArrow(follow, _FOLLOWED)
