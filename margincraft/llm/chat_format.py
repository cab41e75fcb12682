"""Conversations as training examples: one text each, its tokens, and which of them to learn from.

A conversation is rendered as a whole and encoded once.  The places of the assistant's turns in the text
are then matched with the places of the tokens, both sorted, by binary search.  The marks between turns
are tokens of their own, so no token reaches over the border of a turn.  Text that looks like a mark is
escaped: every ``<|``, with or without backslashes between, gets a backslash more.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import AddedToken, Tokenizer

from margincraft.llm.batches import as_batch
from margincraft.llm.byte_bpe import load_token_bytes
from margincraft.llm.tokenizer_files import tokenizer_file

TOKENIZER, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: A longer conversation is cut between turns into parts of about this many characters.
PART_CHARS = 1 << 20
#: Texts are encoded together up to this many characters.
BATCH_CHARS = 1 << 21

_MARKED_TURN = re.compile("(.*?)".join(map(re.escape, (START, MIDDLE, END))), re.DOTALL)


def escaped(text: str) -> str:
    """``text`` without anything that could be taken for a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (START, MIDDLE, END)])
    return tokenizer


class _Part:
    """Consecutive turns of one conversation, rendered."""

    def __init__(self, conversation: int | None, number: int) -> None:
        self.conversation, self.number = conversation, number
        self.pieces: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def add(self, role: str, text: str) -> None:
        head, body = f"{START}{escaped(role)}{MIDDLE}", escaped(text)
        start = self.length + len(head)
        if role == LEARNED_ROLE:
            self.learned.append((start, start + len(body)))
        self.pieces += [head, body, END]
        self.length = start + len(body) + len(END)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of ``spans``; both are (start, end) rows in ascending order."""
    mask = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(mask, np.searchsorted(offsets[:, 1], spans[:, 0], "right"), 1)
    np.add.at(mask, np.searchsorted(offsets[:, 0], spans[:, 1], "left"), -1)
    return np.cumsum(mask)[:-1] > 0


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Part]:
    part = None
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if part is None or part.conversation != conversation:
                if part:
                    yield part
                part = _Part(conversation, 0)
            elif part.length >= PART_CHARS:
                yield part
                part = _Part(conversation, part.number + 1)
            part.add(role or "", text or "")
    if part:
        yield part


def _together(parts: Iterable[_Part]) -> Iterator[list[_Part]]:
    waiting, length = [], 0
    for part in parts:
        waiting.append(part)
        length += part.length
        if length >= BATCH_CHARS:
            yield waiting
            waiting, length = [], 0
    if waiting:
        yield waiting


def format_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Render and encode each conversation of ``conversations`` (conv_id, turn, role, text; one row for each turn).

    Returns conv_id, part, formatted (the text), token_ids and loss_mask (true for the tokens of the
    assistant's texts).  ``tokenizer`` is the path of a byte-level tokenizer file, by default the 50k one in
    the folder that TOKENIZER_DIR names.

    Turns are ordered by turn, role and text, nulls first; repeated turns stay.  A null role or text counts as
    empty, and rows with a null conv_id are one conversation.  Other columns are ignored; an empty table
    gives no rows.  The turns of a conversation are sorted into one task, which holds one part of it at a
    time: a conversation of more than a million characters is cut between turns, which changes no token.
    The parts of a conversation follow each other within a partition.
    """
    path = tokenizer or tokenizer_file(TOKENIZER)
    schema = T.StructType(
        [
            T.StructField("conv_id", conversations.schema["conv_id"].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("formatted", T.StringType()),
            T.StructField("token_ids", T.ArrayType(T.IntegerType())),
            T.StructField("loss_mask", T.ArrayType(T.BooleanType())),
        ]
    )
    arrow = to_arrow_schema(schema)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _together(_parts(batches)):
            texts = ["".join(part.pieces) for part in parts]
            encoded = _tokenizer(path).encode_batch(texts)
            masks = [loss_mask(np.array(e.offsets).reshape(-1, 2), np.array(p.learned, int).reshape(-1, 2)) for e, p in zip(encoded, parts)]
            yield as_batch(
                {
                    "conv_id": [part.conversation for part in parts],
                    "part": [part.number for part in parts],
                    "formatted": texts,
                    "token_ids": [np.array(e.ids, np.int32) for e in encoded],
                    "loss_mask": masks,
                },
                arrow,
            )

    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(render, schema)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _MARKED_TURN.findall(formatted)]


def read_learned(token_ids: np.ndarray, mask: np.ndarray, token_bytes: dict[int, bytes]) -> list[str]:
    """The texts that a model learns from, one for each run of tokens under the mask."""
    borders = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    runs = zip(borders[::2], borders[1::2])
    return [unescaped(b"".join(map(token_bytes.__getitem__, token_ids[a:b].tolist())).decode()) for a, b in runs]


class _Digest:
    """Digests of one conversation's turns and learned texts, over all its parts."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation = conversation
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, learned: list[str]) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        for text in learned:
            self.learned.update(text.encode())
            self.loss_chars += len(text)
        self.formatted_chars += len(formatted)


def digest_conversations(formatted: DataFrame, ranks: str | None = None) -> DataFrame:
    """What can be read back from the result of ``format_conversations``, as one row of digests a conversation.

    The turns are read from the text, what is learned from the tokens under the mask.
    """
    path = ranks or tokenizer_file(RANKS)
    conversation = formatted.select("conv_id").schema.fields
    schema = T.StructType([*conversation, *T.StructType.fromDDL("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])
    arrow = to_arrow_schema(schema)

    def rows(digests: list[_Digest]) -> pa.RecordBatch:
        return as_batch(
            {
                "conv_id": [d.conversation for d in digests],
                "n_turns": [d.n_turns for d in digests],
                "turns_sha256": [d.turns.hexdigest() for d in digests],
                "loss_chars": [d.loss_chars for d in digests],
                "loss_sha256": [d.learned.hexdigest() for d in digests],
                "formatted_chars": [d.formatted_chars for d in digests],
            },
            arrow,
        )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes, digests = load_token_bytes(path), []
        for batch in batches:
            for row in range(len(batch)):
                conversation, part, text, ids, mask = (batch.column(c)[row] for c in ("conv_id", "part", "formatted", "token_ids", "loss_mask"))
                if part.as_py() == 0:
                    digests.append(_Digest(conversation.as_py()))
                learned = read_learned(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False), token_bytes)
                digests[-1].add(text.as_py(), learned)
            if len(digests) > 1:
                yield rows(digests[:-1])
                digests = digests[-1:]
        if digests:
            yield rows(digests)

    return formatted.mapInArrow(read, schema)
