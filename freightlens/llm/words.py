"""Words of a batch of texts as 64-bit hashes, computed on whole byte buffers.

``WordHasher`` treats the texts of a batch as one byte buffer and hashes every
word with a few numpy passes instead of a Python step per word. A word's hash is
its polynomial ``sum((byte + 1) * BASE ** position)`` modulo 2**64, taken from
prefix sums and then mixed, so equal words have equal hashes wherever they stand.

The buffer is cut between words into slices of about ``SLICE`` bytes, so memory
stays at a small multiple of the batch's text plus eight bytes per word, also for
very long texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
SLICE = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"


def byte_classes(separators: bytes) -> np.ndarray:
    """A 256-entry table: 0 for separator bytes, else the byte with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # no byte of UTF-8 text
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
BY_WHITE_SPACE = byte_classes(WHITE_SPACE)
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_PUNCTUATION = byte_classes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of text batches; keeps the power tables between batches."""

    def __init__(self, classes: np.ndarray):
        self.classes = classes
        self.up = self.down = np.empty(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            self.up = _powers(BASE, n)
            self.down = _powers(pow(BASE, -1, 1 << 64), n)

    def _slice(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words in a slice that cuts no word."""
        self._grow(len(raw) + 1)
        inside = raw != 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + inside) * self.up[: len(raw)], out=sums[1:])
        return starts, mix((sums[ends] - sums[starts]) * self.down[starts])

    def __call__(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, counts)``: the words' hashes in order and the number of words per text.

        A null text has no words.
        """
        encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        # One separator byte after each text keeps words from running into the next text.
        ends = np.cumsum(sizes + 1)
        raw = self.classes[np.frombuffer(b" ".join([*encoded, b""]), np.uint8)]
        found = [(s + at, h) for at, part in _whole_words(raw) for s, h in [self._slice(part)]]
        if not found:
            return np.empty(0, np.uint64), np.zeros(len(encoded), np.int64)
        starts = np.concatenate([s for s, _ in found])
        before = np.searchsorted(starts, ends)
        return np.concatenate([h for _, h in found]), np.diff(before, prepend=0)


def _whole_words(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of about ``SLICE`` bytes, each cut at a separator byte."""
    at = 0
    while at < len(raw):
        end = min(at + SLICE, len(raw))
        while end < len(raw) and raw[end]:
            gap = np.flatnonzero(raw[end : end + SLICE] == 0)
            end = end + int(gap[0]) if len(gap) else min(end + SLICE, len(raw))
        yield at, raw[at:end]
        at = end


def text_slices(texts: Iterable[str | None], chars: int = 1 << 22) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters, to bound what is worked on at once."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or "")
        if held >= chars:
            yield part
            part, held = [], 0
    if part:
        yield part
