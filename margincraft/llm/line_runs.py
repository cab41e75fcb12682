"""Dropping lines that many documents share, batch by batch against sorted runs of line hashes.

Boilerplate such as licence notes or menus repeats across documents line by line.  Documents arrive
in batches, newest first.  What earlier batches held is kept as runs: tables of line hashes in order,
each hash with its number of documents and the newest document that holds it.  A batch is merged
against the runs: hashes found there only add to the count, as a newer document has the line already;
the others are new and enter with their holder.  Each batch leaves one run, and runs of a level are
compacted into one of the next level when there are ``FANOUT`` of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.shared_tables import stored
from margincraft.llm.text_arrays import TextBlock, text_blocks, texts_of

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 3

_NO_ID = -(1 << 63)


def _line_hashes(block: TextBlock, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Each line's hash, 0 for lines too short to be compared, and its text's number."""
    lower = block.lowered()
    starts, ends, text = lower.lines()
    starts, ends = lower.stripped(starts, ends)
    chars = lower.chars_before()
    hashes = lower.span_hashes(starts, ends).view(np.int64)
    return np.where(chars[ends] - chars[starts] >= min_chars, hashes, 0), text


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, line) for each different line hash of each document."""
    schema = arrow_schema("doc_id long, line long")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(texts_of(batch.column("text"))):
                lines, text = _line_hashes(block, min_chars)
                order = np.lexsort([lines, text])
                lines, text = lines[order], text[order]
                new = np.ones(len(lines), bool)
                new[1:] = (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
                new &= lines != 0
                yield as_batch({"doc_id": ids[block.first + text[new]], "line": lines[new]}, schema)

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(hashed, "doc_id long, line long")


class LineRuns:
    """Counts and holders of all lines so far, in levels of sorted runs in shared storage."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line) whose documents are older than all before."""
        own = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("holder"))
        if runs := self.runs():
            known = reduce(DataFrame.unionByName, [r.where("holder IS NOT NULL").select("line") for r in runs])
            new = own.join(known, "line", "left_anti")
            seen = own.join(known, "line", "left_semi").withColumn("holder", F.lit(None).cast("long"))
            own = new.unionByName(seen)
        self._keep(own, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("line").sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) == FANOUT:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._keep(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        together = reduce(DataFrame.unionByName, runs)
        return together.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def shared(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """(line, holder) of the lines that at least ``min_docs`` documents hold."""
        return self._merged(self.runs()).where(F.col("n_docs") >= min_docs).select("line", "holder")


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents share, except in the newest.

    Lines are compared without white space around them and with A-Z in lower case; only those of
    ``min_chars`` or more code points can be dropped.  The newest document is the one with the largest
    doc_id.  ``text`` keeps its other lines in order, and ``n_lines`` and ``n_dropped`` count those it
    had and lost.  A null text counts as one empty line and becomes empty.  Rows without a doc_id count
    as the oldest; rows with the same doc_id count one by one and keep or lose a line together.  All
    rows and other columns stay.
    """
    # kept in one column, so that none of their names can clash with those used here
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    lines = stored(long_lines(docs, min_chars), "lines")
    cuts = sorted(set(lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)), reverse=True)
    runs, newer = LineRuns(), F.lit(False)
    for cut in [*cuts, None]:
        older = F.lit(False) if cut is None else F.col("doc_id") <= int(cut)
        runs.add(lines.where(~newer & ~older))
        newer = ~older
    # written first, so that the join may send this short table to every task or split a line that is everywhere
    shared = stored(runs.shared(min_docs), "shared-lines")
    lost = lines.join(shared, "line").where(F.col("doc_id") != F.col("holder"))
    lost = lost.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("lost"))

    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def keep(texts: pa.Array, lost: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        texts = texts_of(texts)
        for block in text_blocks(texts):
            hashes, text = _line_hashes(block, min_chars)
            ends = np.searchsorted(text, np.arange(len(block) + 1))
            for i in range(len(block)):
                whole, gone = texts[block.first + i].as_py(), lost[block.first + i].as_py()
                n_lines.append(int(ends[i + 1] - ends[i]))
                if gone:
                    stays = ~np.isin(hashes[ends[i] : ends[i + 1]], np.array(gone, np.int64))
                    n_dropped.append(int((~stays).sum()))
                    whole = "\n".join(line for line, stay in zip(whole.split("\n"), stays.tolist()) if stay)
                else:
                    n_dropped.append(0)
                kept.append(whole)
        columns = [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    out = own.join(lost, "id", "left").select("doc", keep("doc.text", "lost").alias("kept"))
    new = ("text", "n_lines", "n_dropped")
    columns = [*docs.columns, *(c for c in new if c not in docs.columns)]
    return out.select(*[F.col(f"kept.{c}" if c in new else f"doc.`{c}`").alias(c) for c in columns])
