"""Token ids of texts as packed bytes, from a byte-level BPE rank file.

Ids are little-endian unsigned 32-bit numbers in one byte string per text, four bytes an id, which
numpy reads without copying.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space too long for the look-ahead in ``SPLIT``.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; ``path`` defaults to ``RANK_FILE`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Encodes texts; the name of a special token in them becomes that token."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
        self.white_space = tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

    def ids(self, text: str | None) -> bytes:
        """Packed ids of a text; null is empty."""
        if not text:
            return b""
        try:
            found = self.bpe.encode(text, allowed_special="all")
        except ValueError:
            found = self._around_long_spaces(text)
        return np.array(found, "<u4").tobytes()

    def _around_long_spaces(self, text: str) -> list[int]:
        """The same ids, with each long run of white space encoded on its own.

        As ``SPLIT`` has it, the last character of a run goes with the text after it.
        """
        out, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            end -= end < len(text) and not text.startswith(tuple(SPECIAL_TOKENS), end)
            out += self.bpe.encode(text[at : run.start()], allowed_special="all")
            out += self.white_space.encode(text[run.start() : end])
            at = end
        return out + self.bpe.encode(text[at:], allowed_special="all")
