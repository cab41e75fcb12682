"""Words and lines of many texts as numpy arrays, without a Python object per word.

Arrow hands a task its texts as one run of UTF-8 bytes plus offsets.  ``TextBlock`` finds the words
(runs without ASCII white space) and hashes any byte span in constant time from a running sum, so
counting, comparing and sampling words are array operations over a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

#: Byte classes: 0 is ASCII white space; words are runs of bytes of one other class.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64; those for longer blocks are not kept."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > BLOCK_BYTES + 1:
            return self._table(_BASE, n), self._table(_INVERSE, n)
        if len(self.up) < n:
            self.up, self.down = (self._table(base, BLOCK_BYTES + 1) for base in (_BASE, _INVERSE))
        return self.up, self.down

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_POWERS = _Powers()


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A string column as one array with 64-bit offsets, nulls as empty texts.

    Memory that earlier batches left free goes back to the system first, as Arrow and Python would keep it.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


class TextBlock:
    """Consecutive texts ``first`` to ``last`` (exclusive) of a column.

    data        their UTF-8 bytes
    offsets     where each text starts in ``data``, and the end
    starts/ends byte span of each word
    word_from   index of each text's first word, and the number of words

    ``classes`` may divide words further, as into letters and signs.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> None:
        self.first, self.last = first, first + len(offsets) - 1
        self.data, self.offsets = data, offsets
        kind = classes[data]
        border = np.ones(len(data) + 1, bool)
        border[1:-1] = kind[1:] != kind[:-1]
        border[offsets] = True
        self.starts = np.flatnonzero(border[:-1] & (kind > 0))
        self.ends = np.flatnonzero(border[1:] & (kind > 0)) + 1
        self.word_from = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return self.last - self.first

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_from)

    def word_text(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(len(self)), self.n_words())

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes in every block."""
        up, down = _POWERS.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return TextBlock(self.first, self.data + upper * np.uint8(32), self.offsets)

    def chars_before(self) -> np.ndarray:
        """Code points before each byte position of the block."""
        before = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=before[1:])
        return before

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text of a value for every byte."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each line and its text's number; every text has a line more than line ends."""
        ends = np.flatnonzero(self.data == 10)
        text = np.searchsorted(self.offsets, ends, side="right") - 1
        text = np.concatenate([text, np.arange(len(self))])
        ends = np.concatenate([ends, self.offsets[1:]])
        order = np.lexsort([ends, text])
        ends, text = ends[order], text[order]
        starts = np.concatenate([[0], ends[:-1] + 1])
        new = np.searchsorted(text, np.arange(len(self)))
        starts[new] = self.offsets[:-1]
        return starts, ends, text

    def stripped(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans without the white space at both ends; a blank span's start equals its end."""
        first, last = np.searchsorted(self.starts, starts), np.searchsorted(self.ends, ends, side="right")
        blank = first >= last
        starts = np.where(blank, starts, self.starts[np.minimum(first, len(self.starts) - 1)] if len(self.starts) else starts)
        return starts, np.where(blank, starts, self.ends[last - 1] if len(self.ends) else ends)

    def windows(self, hashes: np.ndarray, size: int, partial: bool = False) -> np.ndarray:
        """Hash of each word with the ``size - 1`` words before it in the same text.

        Where a text has fewer words before, the window is shorter if ``partial``, else 0.
        """
        place = np.arange(len(hashes)) - np.repeat(self.word_from[:-1], self.n_words())
        total = hashes.copy()
        factor = 1
        for back in range(1, size):
            factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
            earlier = np.zeros_like(total)
            earlier[back:] = hashes[:-back] if len(hashes) > back else 0
            total += np.where(place >= back, earlier * np.uint64(factor), np.uint64(0))
        total = mix(total)
        return total if partial else np.where(place >= size - 1, total, np.uint64(0))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, classes: np.ndarray = WORDS) -> Iterator[TextBlock]:
    """Cut a column from ``texts_of`` into blocks of about ``block_bytes``; a text is never cut."""
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], classes)
        first = last
