"""Byte-level BPE encoding and decoding in time linear in the text.

Merging pairs by rank has one outcome, and two adjacent tokens can only occur in it together if no
merge would have crossed their border.  So a piece is encoded from left to right: take the longest
vocabulary entry that fits beside the previous token, and step back when none does.  Whether two
tokens fit is worked out once per pair and remembered, as are the words seen before.
"""

from __future__ import annotations

import functools
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.text_arrays import texts_of
from margincraft.llm.tokenizer_files import SPLIT_PATTERN, read_ranks, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Spark keeps its Python processes, so what they remember between texts stays within some 150 megabytes.
REMEMBERED_WORDS = 1 << 16
REMEMBERED_PAIRS = 1 << 17
LONGEST_REMEMBERED = 64


class _SpacesTogether(ValueError):
    """White space stands together or at an end of the text, where pieces depend on their neighbours."""


class _Bounded(dict):
    """A memo of a function of a short text or a pair.

    When ``limit`` results are there, they become the older half; those used again come back, the others
    go with the next change.
    """

    def __init__(self, function, limit: int) -> None:
        super().__init__()
        self.function, self.limit = function, limit
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
            if isinstance(key, str) and len(key) > LONGEST_REMEMBERED:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class ByteBpe:
    """Encoder for one vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.strings = {rank: token for token, rank in self.ranks.items()}
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = _Bounded(self._encode_piece, 2 * REMEMBERED_WORDS)
        self.first_words = _Bounded(functools.partial(self._encode_word, ""), REMEMBERED_WORDS)
        self.later_words = _Bounded(functools.partial(self._encode_word, " "), REMEMBERED_WORDS)
        self.fits = _Bounded(self._fits, REMEMBERED_PAIRS)
        self.right_edges = _Bounded(functools.partial(self._edge, side=1), len(ranks) + 1)
        self.left_edges = _Bounded(functools.partial(self._edge, side=0), len(ranks) + 1)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; special tokens have no meaning and are encoded as text."""
        return np.frombuffer(self._encode(text), np.int32)

    def _encode(self, text: str) -> bytes:
        # every single space or line end between two words starts a piece, so words can be looked up whole
        first, later, line_end = self.first_words.__getitem__, self.later_words.__getitem__, self.pieces["\n"]
        parts = []
        try:
            for line in text.split("\n"):
                words = line.split(" ")
                parts += [line_end, first(words[0]), *map(later, words[1:])]
        except _SpacesTogether:
            return self._encode_pieces(text)
        return b"".join(parts[1:])

    def _encode_word(self, before: str, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _SpacesTogether
        return self._encode_pieces(before + word)

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern, as the bytes of 32-bit integers."""
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        whole = self.ranks.get(text)
        if whole is not None:
            return whole.to_bytes(4, sys.byteorder)
        ranks, fits, longest_token = self.ranks, self.fits, self._longest_token
        tokens: list[int] = []
        ends = [0]
        dead = set()
        end = longest_token(text, 0)
        while ends[-1] < len(text):
            start = ends[-1]
            while end > start:
                token = ranks.get(text[start:end])
                if token is not None and end not in dead and (not tokens or fits[tokens[-1], token]):
                    break
                end -= 1
            if end > start:
                tokens.append(token)
                ends.append(end)
                if end < len(text):
                    end = longest_token(text, end)
            else:
                dead.add(start)
                tokens.pop()
                end = ends.pop() - 1
        return np.array(tokens, np.int32).tobytes()

    def _longest_token(self, text: str, start: int) -> int:
        """End of the longest run from ``start`` that begins some vocabulary entry."""
        return start + self.trie.longest_prefix(text[start : start + 256])

    def _merge(self, text: str, below: int) -> list[str]:
        """Merge characters by rank, using only entries of a rank less than ``below``."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[str, int, int]]:
        """Parts of ``token`` that stood at its left (0) or right (1) border while it was merged.

        Each with the rank at which it was made and the rank at which it was merged further.
        """
        edge, until = [], len(self.ranks) + 1
        while True:
            text = self.strings[token]
            edge.append((text, token if len(text) > 1 else -1, until))
            if len(text) == 1:
                return edge
            until = token
            token = self.ranks[self._merge(text, token)[-side]]

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether merging the two tokens' bytes together leaves just these two tokens."""
        for left, left_made, left_gone in self.right_edges[pair[0]]:
            for right, right_made, right_gone in self.left_edges[pair[1]]:
                rank = self.ranks.get(left + right)
                if rank is not None:
                    at = max(rank, left_made, right_made)
                    if at < left_gone and at <= right_gone:
                        return False
        return True


@functools.cache
def load_bpe(path: str) -> ByteBpe:
    """The encoder for a ``.tiktoken`` rank file; each process builds it once."""
    return ByteBpe(read_ranks(path))


@functools.cache
def load_token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each token id in a ``.tiktoken`` rank file; all that decoding needs."""
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(df: DataFrame, text: str = "text", ids: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``df`` with a column ``ids`` (array<int>): the token ids of each whole text.

    ``vocabulary`` is the path of a ``.tiktoken`` rank file, by default the 50k one in the folder
    that TOKENIZER_DIR names.  Null and empty texts have no ids (an empty array).  Other columns
    and repeated rows stay; a column already named ``ids`` is replaced.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, offsets, flat = load_bpe(path), [0], []
        for t in texts_of(texts):
            tokens = bpe.encode(t.as_py())
            flat.append(tokens)
            offsets.append(offsets[-1] + len(tokens))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate([*flat, np.zeros(0, np.int32)]))

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, ids: str = "token_ids", decoded: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """``df`` with a column ``decoded`` (binary): the bytes that each array of ids stands for.

    Bytes, not text, as ids may end in the middle of a character.  Null or empty ids give no bytes.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        token, flat = load_token_bytes(path).__getitem__, arrays.values.to_numpy(zero_copy_only=False)
        ends = arrays.offsets.to_pylist()
        return pa.array([b"".join(map(token, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())

    return df.withColumn(decoded, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
