"""Packing tokenized documents into as few fixed-length training sequences as possible.

Sequences have a fixed capacity, so all that packing needs to know is how many pieces there are of
each length: at most ``capacity`` numbers, whatever the size of the corpus.  ``plan_packing`` works
on these numbers by linear grouping: large lengths are cut into groups of equal cardinality and
rounded up to the largest of their group, the few sizes left are combined into the fullest
configurations, actual lengths take the places, and everything else is put where it fits best.
Spark numbers the pieces of each length, and a piece's number tells its place in the plan.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from margincraft.llm.batches import arrow_schema, as_batch
from margincraft.llm.shared_tables import stored
from margincraft.llm.tokenizer_files import tokenizer_file

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 0
GROUPS = (64, 256, 1024)
REMEMBERED_WORDS = 1 << 18
TEXTS_AT_ONCE = 256

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The vocabulary's tokenizer drops white space and never joins characters across it, so a text's
    ids are those of its space-separated parts in a row.
    """

    #: A Latin word and punctuation after it: the tokenizer takes each of the two as one unit.
    PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,;:!?]*)")
    UNITS_AT_ONCE = 100

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes]
        self.units: dict[str, bytes]
        self.forget()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_unit[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def forget(self) -> None:
        """Drop the words seen so far; Spark keeps its Python processes for other work."""
        self.words, self.units = {"": b""}, {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        self._learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Encode words not seen before; units of plain ones many at a time, as each call costs more than a unit."""
        plain, other = {}, []
        for word in new:
            if found := self.PLAIN.fullmatch(word):
                plain[word] = found[1].lower(), found[2]
            else:
                other.append(word)
        units = list({unit for pair in plain.values() for unit in pair if unit not in self.units})
        joined = [" ".join(units[i : i + self.UNITS_AT_ONCE]) for i in range(0, len(units), self.UNITS_AT_ONCE)]
        if joined:
            ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
            ids = np.concatenate(ids)
            data, start = ids.tobytes(), 0
            for unit, end in zip(units, ((np.flatnonzero(self.ends_unit[ids]) + 1) * 4).tolist(), strict=True):
                self.units[unit] = data[start:end]
                start = end
        for word, (letters, punctuation) in plain.items():
            self.words[word] = self.units[letters] + self.units[punctuation]
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Cut each document's ids, followed by one id 0, into pieces of at most ``capacity``.

    ``part`` and ``number`` say which task made a piece and how many of its length came before it there.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)
    schema = arrow_schema(_PIECES)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                found = _tokenizer(path).encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
                for doc_id, data in zip(ids.slice(at, TEXTS_AT_ONCE).to_pylist(), found):
                    data += END_OF_TEXT.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        tokens = data[start : start + 4 * capacity]
                        length = len(tokens) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(tokens), part, int(seen[length])))
                        seen[length] += 1
                yield as_batch(dict(zip(schema.names, zip(*rows))), schema)
        _tokenizer(path).forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


class _Open:
    """Sequences by free room, as ranges of sequence numbers."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.filled = np.zeros(capacity + 1, bool)
        self.placed: list[tuple[int, int, int, int]] = []  # length, how many, first sequence, offset

    def new(self, n: int) -> None:
        self._add(self.capacity, self.sequences, self.sequences + n)
        self.sequences += n

    def _add(self, room: int, first: int, last: int) -> None:
        self.ranges[room].append((first, last))
        self.filled[room] = True

    def put(self, length: int, n: int, room: int) -> int:
        """Put up to ``n`` pieces into sequences with exactly ``room``; returns how many."""
        first, last = self.ranges[room].pop()
        n = min(n, last - first)
        if first + n < last:
            self.ranges[room].append((first + n, last))
        self.filled[room] = bool(self.ranges[room])
        self.placed.append((length, n, first, self.capacity - room))
        self._add(room - length, first, first + n)
        return n

    def best_fit(self, length: int, n: int) -> None:
        while n:
            room = length + int(np.argmax(self.filled[length:]))
            if not self.filled[room]:
                self.new(-(-n // (self.capacity // length)))
                room = self.capacity
            n -= self.put(length, n, room)


def _fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best, with at least one of the first size left."""
    must = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[must]
    reached = np.full(room + 1, -1)  # size that was added last to reach a sum
    reached[0] = len(sizes)
    for i, size in enumerate(sizes):
        for _ in range(min(left[i] - (i == must), room // size)):
            new = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) if size <= room else np.zeros(0, int)
            if not len(new):
                break
            reached[new + size] = i
    used = [0] * len(sizes)
    used[must] = 1
    total = int(np.flatnonzero(reached >= 0)[-1])
    while total:
        i = int(reached[total])
        used[i] += 1
        total -= sizes[i]
    return used


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, groups: tuple[int, ...] = GROUPS) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of (length, number of the first piece of that length, how many, first sequence, offset): the
    pieces take one sequence each, in a row, all at the same offset.  Few groups are planned well
    but rounded much, so each number of groups is tried and the plan with fewest sequences taken.
    """
    plans = [_plan(counts, capacity, n) for n in groups]
    return min(plans, key=lambda plan: (plan[:, 2] + plan[:, 3]).max(initial=0))


def _plan(counts: dict[int, int], capacity: int, groups: int) -> np.ndarray:
    left = {length: n for length, n in counts.items() if n}
    large = sorted((length for length in left if length * 8 > capacity), reverse=True)
    size = max(1, -(-sum(left[length] for length in large) // groups))
    members: list[list[int]] = []
    total = 0
    for length in large:
        if total // size >= len(members) or not members:
            members.append([])
        members[-1].append(length)
        total += left[length]
    sizes = [m[0] for m in members]
    grouped = [sum(left[length] for length in m) for m in members]
    bins = _Open(capacity)
    while any(grouped):
        used = _fullest(sizes, grouped, capacity)
        times = min(n // k for n, k in zip(grouped, used) if k)
        slots = [i for i, k in enumerate(used) for _ in range(k)]
        # the last place of a configuration is left open: what fits best there is found below
        for i in slots:
            grouped[i] -= times
        first = bins.sequences
        bins.new(times)
        _fill(bins, first, times, slots[: max(1, len(slots) - 1)], members, left)
    for length in sorted(left, reverse=True):
        bins.best_fit(length, left[length])
    rows = sorted(bins.placed, key=lambda p: p[0])
    out = np.zeros((len(rows), 5), np.int64)
    numbered: dict[int, int] = {}
    for i, (length, n, sequence, offset) in enumerate(rows):
        out[i] = length, numbered.get(length, 0), n, sequence, offset
        numbered[length] = numbered.get(length, 0) + n
    return out


def _fill(bins: _Open, first: int, times: int, slots: list[int], members: list[list[int]], left: dict[int, int]) -> None:
    """Put actual lengths of each slot's group into the newest ``times`` sequences."""
    bins.ranges[bins.capacity].pop()
    bins.filled[bins.capacity] = bool(bins.ranges[bins.capacity])
    spans = [(first, first + times, bins.capacity)]
    for turn, group in enumerate(slots):
        filled = []
        for start, end, room in spans if turn % 2 == 0 else reversed(spans):
            while start < end:
                length = next((m for m in members[group] if left[m]), None)
                if length is None:
                    filled.append((start, end, room))
                    break
                n = min(end - start, left[length])
                left[length] -= n
                bins.placed.append((length, n, start, bins.capacity - room))
                filled.append((start, start + n, room - length))
                start += n
        spans = filled
    for start, end, room in spans:
        bins._add(room, start, end)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of each document, with its sequence and offset there.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is one piece
    holding only the closing id 0.  Every row is packed, so a repeated row is packed again, and
    rows without a doc_id keep null.  An empty table gives no rows.
    """
    pieces = stored(tokenized_pieces(docs, capacity, vocabulary), "pieces")
    made = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    made = made.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    schema = arrow_schema(_PLACED)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            row = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | number, side="right") - 1
            columns = {name: batch.column(name) for name in schema.names if name in batch.schema.names}
            yield as_batch(columns | {"sequence_id": plan[row, 3] + number - plan[row, 1], "offset": plan[row, 4]}, schema)

    numbered = pieces.join(made, ["part", "length"]).withColumn("number", F.col("number") + F.col("before"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(place, _PLACED)
