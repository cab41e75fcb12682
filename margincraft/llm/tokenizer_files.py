"""Reading public tokenizer vocabularies; each Python process reads a file once."""

from __future__ import annotations

import base64
import functools
import os

#: How text is split before byte-pair merging with the ``.tiktoken`` rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks (which are also their ids) from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
