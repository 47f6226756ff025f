"""Benchmark passages in documents, found with Wu-Manber multi-pattern search over words.

Words are runs of letters, digits and characters beyond ASCII, lower-cased (A-Z). Every run of
``WINDOW`` consecutive words of a benchmark item is a pattern; a shorter item is one pattern.

The search looks at the last ``BLOCK`` words of the window at a position. A shift table says how far
the window must move before any pattern could end in that block; where the shift is zero, the
block's hash selects the patterns ending in it, and comparing all their words decides. Many
positions of the batch advance together, so each step is a handful of array operations.

Patterns travel to the workers with the function that searches. A benchmark of more than
``BENCHMARK_CHARS`` characters is searched in several passes of about that size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.frames import free_name, settled
from freightlens.llm.words import BY_PUNCTUATION, WordHasher, text_slices

WINDOW = 13
BLOCK = 3
SHIFT_BITS = 18
#: Window positions that one cursor walks through, and pattern comparisons made at once.
STRETCH = 2048
COMPARED_AT_ONCE = 1 << 17
BENCHMARK_CHARS = 32_000_000
#: A document is contaminated if at least one word in this many lies in a passage.
ONE_WORD_IN = 20


def _block_hash(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words ending at each position ``last``."""
    h = words[last]
    for back in range(1, size):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[last - back]
    return h ^ (h >> np.uint64(32))


class WuManber:
    """Finds patterns of one length in a sequence of word hashes.

    The patterns are the runs of ``length`` words of ``source`` that begin at ``start``. Runs overlap, so only their
    beginnings are kept beside the one copy of the words.
    """

    def __init__(self, source: np.ndarray, start: np.ndarray, length: int):
        self.length = length
        self.block = min(BLOCK, self.length)
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._slot(_block_hash(source, start + end, self.block)), self.length - 1 - end)
        suffix = _block_hash(source, start + self.length - 1, self.block)
        self.order = np.argsort(suffix, kind="stable")
        self.source, self.suffix, self.start = source, suffix[self.order], start[self.order]

    @staticmethod
    def _slot(h: np.ndarray) -> np.ndarray:
        return (h & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Window starts at which the shift table does not rule out every pattern."""
        last_start = len(words) - self.length
        at = np.arange(0, last_start + 1, STRETCH)
        stop = np.minimum(at + STRETCH, last_start + 1)
        found = []
        while len(at):
            shift = self.shift[self._slot(_block_hash(words, at + self.length - 1, self.block))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(start, pattern)`` of every occurrence; patterns are numbered as they were given."""
        at = self._candidates(words)
        h = _block_hash(words, at + self.length - 1, self.block)
        first, end = np.searchsorted(self.suffix, h, "left"), np.searchsorted(self.suffix, h, "right")
        at, first, count = at[end > first], first[end > first], (end - first)[end > first]
        starts, which = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        total, done = np.cumsum(count), 0
        while done < len(at):
            base = total[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(total, base + COMPARED_AT_ONCE, "right")))
            n = count[done:upto]
            place = np.repeat(at[done:upto], n)
            pattern = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[done:upto], n)
            same = np.ones(len(place), bool)
            for k in range(self.length):
                same[same] = words[place[same] + k] == self.source[self.start[pattern[same]] + k]
            starts.append(place[same])
            which.append(self.order[pattern[same]])
            done = upto
        return np.concatenate(starts), np.concatenate(which)


class Benchmark:
    """The patterns of benchmark items, by pattern length, ready to search batches of texts."""

    def __init__(self, item_ids: list, texts: list[str | None], window: int = WINDOW):
        words, counts = WordHasher(BY_PUNCTUATION)(texts)
        begin = np.cumsum(counts) - counts
        self.names = np.array([None if i is None else str(i) for i in item_ids], object)
        self.searches = []
        for length in np.unique(np.minimum(counts[counts > 0], window)):
            items = np.flatnonzero(np.minimum(counts, window) == length)
            # Longer items than the window have all their runs, one of its length or less has itself.
            runs = counts[items] - length + 1
            start = np.repeat(begin[items], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            self.searches.append((WuManber(words, start, int(length)), np.repeat(items, runs)))

    def scan(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[set[str]]]:
        """For a batch of texts: which words lie in passages, and the names of each text's items."""
        ends = np.cumsum(counts)
        edge = np.zeros(len(words) + 1, np.int64)
        items: list[set[str]] = [set() for _ in counts]
        for search, owner in self.searches:
            if len(words) < search.length:
                continue
            start, pattern = search.search(words)
            text = np.searchsorted(ends, start, "right")
            within = start + search.length <= ends[text]
            np.add.at(edge, start[within], 1)
            np.add.at(edge, start[within] + search.length, -1)
            for t, i in np.unique(np.column_stack([text[within], owner[pattern[within]]]), axis=0):
                if self.names[i] is not None:
                    items[t].add(self.names[i])
        return np.cumsum(edge[:-1]) > 0, items


PASSAGES = "struct<n_words: long, n_hit: long, hits: binary, items: array<string>>"


def passages_column(text: Column, before: Column, item_ids: list, texts: list[str | None]) -> Column:
    """Passages of the given items in a text column, joined with those found ``before`` (may be null)."""

    @F.pandas_udf(PASSAGES)
    def passages(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        benchmark, hasher = Benchmark(item_ids, texts), WordHasher(BY_PUNCTUATION)
        for text, before in batches:
            rows, earlier = [], zip(before["hits"], before["items"], strict=True)
            for part in text_slices(text):
                words, counts = hasher(part)
                hit, items = benchmark.scan(words, counts)
                for own, names in zip(np.split(hit, np.cumsum(counts)[:-1]), items, strict=True):
                    bits, known = next(earlier)
                    if bits is not None:
                        own = own | np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
                        names = names | set(known)
                    rows.append((len(own), int(own.sum()), np.packbits(own).tobytes(), sorted(names)))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return passages(text, before)


def with_passages(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: words, words in benchmark passages, items found.

    ``benchmark`` has item_id and text; items without words never occur, and those without an id
    count as passages but cannot be named. Null texts have no words.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // BENCHMARK_CHARS + 1
    out = docs.withColumn(name, F.lit(None).cast(PASSAGES))
    for i in range(passes):
        part = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        out = out.withColumn(name, passages_column(F.col("text"), F.col(name), [r.item_id for r in part], [r.text for r in part]))
        out = settled(out) if i + 1 < passes else out
    return out


def is_contaminated(passages: Column) -> Column:
    """Whether words in passages make up at least one in ``ONE_WORD_IN`` of the text."""
    return (passages["n_hit"] > 0) & (ONE_WORD_IN * passages["n_hit"] >= passages["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark passages, the items found and the verdict.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, comma-joined), contaminated.
    """
    p = F.col("found")
    found = with_passages(docs.select("doc_id", "text"), benchmark, "found").select("doc_id", "found")
    return found.select(
        "doc_id",
        p["n_words"].alias("n_words"),
        p["n_hit"].alias("n_hit"),
        F.size(p["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
        is_contaminated(p).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; the others keep all columns as they were."""
    name = free_name(docs, "passages")
    return with_passages(docs, benchmark, name).filter(~is_contaminated(F.col(name))).select(*docs.columns)
