"""Finding credentials in text by known forms and by how badly a tokenizer compresses them.

Three forms are always reported: values assigned to password-like names, access key ids and long
hexadecimal runs.  Other secrets look like nothing but noise.  A byte-pair vocabulary learned from
ordinary text splits noise into very short tokens, so a long run of key characters with few
characters per token is reported too, unless it is a digest or an identifier such as a UUID, a
path or a name made of words.  Where readable names or folders are joined to a secret, what stands
between them is judged by itself.
"""

from __future__ import annotations

import functools
import re

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.tokenizer_files import SPLIT_PATTERN, read_ranks, tokenizer_file

KINDS = ("assign", "access", "hex", "random")
VOCABULARY = "byte_bpe_50k.tiktoken"
MIN_RANDOM_LENGTH = 20
MAX_CHARS_PER_TOKEN = 2.0
REDACTED = "[REDACTED]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % MIN_RANDOM_LENGTH)
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})=*")
_PART = re.compile(r"[/_=+-]+")
_VALUE = re.compile(r"[^=]+(?:=+$)?")
#: A UUID or digest within a run, or else what stands between two separators.
_PIECE = re.compile(r"(?<![0-9A-Za-z])(?:%s|%s)(?![0-9A-Za-z])|[^/_=+-]+" % (_UUID.pattern, _DIGEST.pattern))
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def _is_identifier(run: str) -> bool:
    """A path, slug or name: parts divided by separators, each one word or one number."""
    parts = [p for p in _PART.split(run) if p]
    return len(parts) > 1 and all(_WORD_OR_NUMBER.fullmatch(p) for p in parts)


def looks_random(run: str, vocabulary: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a run of key characters is noise to the vocabulary and no digest or identifier."""
    if _UUID.fullmatch(run) or _DIGEST.fullmatch(run) or _is_identifier(run):
        return False
    return len(run) < max_chars_per_token * len(_encoding(vocabulary).encode_ordinary(run))


def _unreadable(run: str) -> list[tuple[int, int]]:
    """The stretches of a run between its short words, numbers, UUIDs and digests."""
    found, joined = [], False
    for m in _PIECE.finditer(run):
        word = len(m[0]) < MIN_RANDOM_LENGTH and _WORD_OR_NUMBER.fullmatch(m[0])
        if word or _UUID.fullmatch(m[0]) or _DIGEST.fullmatch(m[0]):
            joined = False
        else:
            found.append((found.pop()[0] if joined else m.start(), m.end()))
            joined = True
    return found


def random_parts(run: str, vocabulary: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """Where a run of key characters looks random: all of it, else values after '=', else stretches between words."""
    for parts in ([(0, len(run))], [m.span() for m in _VALUE.finditer(run)], _unreadable(run)):
        long = [(start, end) for start, end in parts if end - start >= MIN_RANDOM_LENGTH]
        found = [(start, end) for start, end in long if looks_random(run[start:end], vocabulary, max_chars_per_token)]
        if found:
            return found
    return []


def secret_spans(text: str, vocabulary: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of each secret, in this order; ends are exclusive."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), 2) for m in _HEX.finditer(text)]
    known, at, covered = sorted(spans), 0, 0
    for m in _RUN.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][0] < end:
            covered = max(covered, known[at][1])
            at += 1
        if covered <= start:
            spans += [(start + a, start + b, 3) for a, b in random_parts(m[0], vocabulary, max_chars_per_token)]
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def find_secrets(
    df: DataFrame, text: str = "text", tokenizers: str | None = None, max_chars_per_token: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """Every row of ``df`` with a last column ``secrets``: array of (kind, start, end), by start.

    Positions count code points and ends are exclusive.  A null or empty text has no secrets.  All
    other columns pass through unchanged; a column of ``df`` already named ``secrets`` is replaced.
    Repeated rows are scanned each and stay.
    """
    vocabulary = tokenizer_file(VOCABULARY, tokenizers)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts):
        return texts.map(
            lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in secret_spans(t or "", vocabulary, max_chars_per_token)]
        )

    return df.withColumn("secrets", scan(F.coalesce(F.col(text), F.lit(""))))


def redact_secrets(df: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """``df`` with each secret in ``text`` replaced by ``[REDACTED]``; overlapping ones by one mark.

    Rows, columns and texts without secrets stay as they are, null texts too.
    """
    vocabulary = tokenizer_file(VOCABULARY, tokenizers)

    def clean(t: str | None) -> str | None:
        spans = secret_spans(t, vocabulary) if t else []
        if not spans:
            return t
        out, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                out += [t[at:start], REDACTED]
            at = max(at, end)
        return "".join([*out, t[at:]])

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(clean)

    return df.withColumn(text, redact(F.col(text)))
