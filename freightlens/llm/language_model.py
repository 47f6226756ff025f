"""Log-probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Spark counts the training texts in three steps, each dealt out by hash so that frequent words spread
over all tasks:

1. words: every distinct word's hash and count, in files sorted by hash; a word's number is its
   place in that order;
2. pairs: every distinct (word, next word) as one 64-bit code with its count, in sorted files;
3. per word: how many different words precede it, and how many of its followers occur once, twice,
   three times or more.

The files are plain arrays in the shared checkpoint folder. Workers memory-map them and look up the
sorted codes of a batch by binary search, so a worker's memory does not grow with the model. The
folder must therefore be mounted as a file system on all machines, and the number of distinct words
must stay below 2**32.

A word follows its predecessor with ``(c - D(c)) / c(previous) + weight(previous) * P(word)``, where
``P(word)`` discounts in the same way how many different words precede it, and shares the rest
evenly among all known words and one unknown. Discounts come from the counts of counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.words import BY_WHITE_SPACE, WordHasher, text_slices
from freightlens.session import shared_dir

#: The end of a text is a token of its own.
END = np.uint64(0x656E64)
#: Tokens whose pairs a task merges before it hands them on.
TOKENS_AT_ONCE = 1 << 22
#: Discounts where the counts of counts allow none.
PLAIN_DISCOUNTS = (0.5, 1.0, 1.5)
BLOBS = "bucket int, kind int, keys binary, counts binary"


def shared_folder(spark: SparkSession) -> str:
    """A new folder for model files in the shared checkpoint folder, as a file system path."""
    base = shared_dir(spark).removeprefix("file://").removeprefix("file:")
    if "://" in base:
        raise ValueError(f"workers must be able to memory-map files in spark.checkpoint.dir, which {base} does not allow")
    path = os.path.join(base, f"language-model-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def save(path: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step; a task that runs again writes the same file."""
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as f:
        np.save(f, array)
    os.replace(own, path)


def load(path: str) -> np.ndarray:
    """A memory-mapped array; empty ones are read."""
    return np.load(path, mmap_mode="r") if os.path.getsize(path) > 128 else np.load(path)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 64-bit hashes; ordered like the hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _spread(codes: np.ndarray) -> np.ndarray:
    """A hash of pair codes, so that one word's pairs go to all buckets."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _rows(parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    bucket, kind, keys, counts = zip(*parts, strict=True)
    packed = [pa.array([x.tobytes() for x in column], pa.binary()) for column in (keys, counts)]
    return pa.record_batch([pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), *packed], ["bucket", "kind", "keys", "counts"])


def _split(bucket: np.ndarray, kind: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """One part per bucket, its keys in their given order."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    cut = [np.split(x[order], first[1:]) for x in (keys, counts)]
    return [(int(b), kind, k, c) for b, k, c in zip(found, *cut, strict=True)]


@dataclass
class Vocabulary:
    """The training words' sorted hashes in ``buckets`` files; ``sizes`` has the words of each."""

    folder: str
    sizes: np.ndarray

    def __len__(self) -> int:
        return int(self.sizes.sum())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1 for words not seen in training."""
        distinct, back = np.unique(hashes, return_inverse=True)
        out = np.full(len(distinct), -1, np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        for b, rows in _by_bucket(bucket_of(distinct, len(self.sizes))):
            known = load(f"{self.folder}/words-{b}.npy")
            if len(known):
                place = np.minimum(np.searchsorted(known, distinct[rows]), len(known) - 1)
                out[rows] = np.where(known[place] == distinct[rows], place + starts[b], -1)
        return out[back]

    def values(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """The entries of a per-word array for words by number; 0 for -1."""
        distinct, back = np.unique(numbers, return_inverse=True)
        ends = np.cumsum(self.sizes)
        out = np.zeros(len(distinct), np.int64)
        known = np.flatnonzero(distinct >= 0)
        for b, rows in _by_bucket(np.searchsorted(ends, distinct[known], "right")):
            rows = known[rows]
            out[rows] = load(f"{self.folder}/{name}-{b}.npy")[distinct[rows] - (ends[b] - self.sizes[b])]
        return out[back]


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(bucket, positions)`` for each bucket that occurs."""
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]) if len(found) else [], strict=True)


def _with_ends(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``END`` after each text, and the tokens per text."""
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hasher = WordHasher(BY_WHITE_SPACE)
    for batch in batches:
        for texts in text_slices(batch.column(0).to_pylist()):
            yield _with_ends(*hasher(texts))


def _reduced(blobs: DataFrame, buckets: int, merge, schema: str) -> DataFrame:
    """Apply ``merge(bucket, {kind: (keys, counts)})`` to each bucket's blobs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, {}

        def done():
            return merge(bucket, {k: tuple(map(b"".join, zip(*v, strict=True))) for k, v in held.items()})

        for batch in batches:
            for b, kind, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if b != bucket and held:
                    yield from done()
                    held = {}
                bucket = b
                held.setdefault(kind, []).append((keys, counts))
        if held:
            yield from done()

    return blobs.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


SUMMARY = "bucket int, numbers array<long>"


def _summary(bucket: int, numbers: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([bucket], pa.int32()), pa.array([[int(n) for n in numbers]], pa.list_(pa.int64()))], ["bucket", "numbers"])


def count_words(texts: DataFrame, folder: str, buckets: int) -> tuple[Vocabulary, int]:
    """Write the words' hashes and counts; returns the vocabulary and the number of tokens."""

    def count(batches):
        held, size = [], 0
        for hashes, _ in _token_batches(batches):
            held.append(merged(hashes, np.ones(len(hashes), np.int64)))
            size += len(held[-1][0])
            if size > TOKENS_AT_ONCE:
                yield _parts(held)
                held, size = [], 0
        if size:
            yield _parts(held)

    def _parts(held):
        keys, counts = merged(*map(np.concatenate, zip(*held, strict=True)))
        return _rows(_split(bucket_of(keys, buckets), 0, keys, counts))

    def write(bucket, parts):
        keys, counts = merged(np.frombuffer(parts[0][0], np.uint64), np.frombuffer(parts[0][1], np.int64))
        save(f"{folder}/words-{bucket}.npy", keys)
        save(f"{folder}/counts-{bucket}.npy", counts)
        yield _summary(bucket, [len(keys), counts.sum()])

    found = {r.bucket: r.numbers for r in _reduced(texts.mapInArrow(count, BLOBS), buckets, write, SUMMARY).collect()}
    for b in set(range(buckets)) - set(found):
        save(f"{folder}/words-{b}.npy", np.empty(0, np.uint64))
        save(f"{folder}/counts-{b}.npy", np.empty(0, np.int64))
    return Vocabulary(folder, np.array([found.get(b, [0])[0] for b in range(buckets)])), sum(n for _, n in found.values())


def count_pairs(texts: DataFrame, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Write the pairs and the per-word statistics.

    Returns how many pairs occur once, twice, three and four times, and for the words the same of the
    number of different words before them.
    """
    folder, buckets, size = words.folder, len(words.sizes), len(words)
    start = size  # the number of the place before a text's first word

    def count(batches):
        held, tokens = [], 0
        for hashes, counts in _token_batches(batches):
            held.append(merged(pair_codes(words.numbers(hashes), counts, start), np.ones(len(hashes), np.int64)))
            tokens += len(held[-1][0])
            if tokens > TOKENS_AT_ONCE:
                yield _parts(held)
                held, tokens = [], 0
        if tokens:
            yield _parts(held)

    def _parts(held):
        keys, counts = merged(*map(np.concatenate, zip(*held, strict=True)))
        # Codes stay sorted in each bucket, so their leading bytes compress well.
        return _rows(_split(bucket_of(_spread(keys), buckets), 0, keys, np.minimum(counts, 2**32 - 1).astype(np.uint32)))

    ends = np.cumsum(words.sizes)

    def write(bucket, parts):
        keys, counts = merged(np.frombuffer(parts[0][0], np.uint64), np.frombuffer(parts[0][1], np.uint32).astype(np.int64))
        save(f"{folder}/pairs-{bucket}.npy", keys)
        # Most pairs occur once; only the others' counts are kept, by their place.
        often = np.flatnonzero(counts > 1)
        save(f"{folder}/often-{bucket}.npy", often)
        save(f"{folder}/times-{bucket}.npy", counts[often])
        out = []
        before, after = keys >> np.uint64(32), keys & np.uint64(2**32 - 1)
        for kind, ids in [(0, after), *((k, before[np.minimum(counts, 3) == k]) for k in (1, 2, 3))]:
            ids, times = np.unique(ids, return_counts=True)
            out += _split(np.searchsorted(ends, ids.astype(np.int64), "right"), kind, ids.astype(np.uint32), times.astype(np.uint32))
        repeats = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        yield _rows([*out, (buckets, 4, np.zeros(4, np.uint32), repeats.astype(np.int64))])

    def per_word(bucket, parts):
        if bucket == buckets:  # the start of texts, and the pairs' counts of counts
            totals = np.frombuffer(parts[4][1], np.int64).reshape(-1, 4).sum(axis=0) if 4 in parts else np.zeros(4, np.int64)
            starts = [sum(np.frombuffer(parts[k][1], np.uint32).tolist()) if k in parts else 0 for k in (1, 2, 3)]
            yield _summary(bucket, [*totals, *starts])
            return
        own = [np.zeros(words.sizes[bucket], np.int64) for _ in range(4)]
        for kind, (ids, times) in parts.items():
            place = np.frombuffer(ids, np.uint32).astype(np.int64) - (ends[bucket] - words.sizes[bucket])
            np.add.at(own[kind], place, np.frombuffer(times, np.uint32))
        for name, values in zip(STATISTICS, own, strict=True):
            save(f"{folder}/{name}-{bucket}.npy", values.astype(np.uint32))
        yield _summary(bucket, np.bincount(np.minimum(own[0], 5), minlength=6)[1:5].tolist())

    pairs = _reduced(texts.mapInArrow(count, BLOBS), buckets, write, BLOBS)
    found = {r.bucket: np.array(r.numbers) for r in _reduced(pairs, buckets, per_word, SUMMARY).collect()}
    for b in range(buckets):
        for name, kind in (("pairs", np.uint64), ("often", np.int64), ("times", np.int64), *((n, np.uint32) for n in STATISTICS)):
            if not os.path.exists(f"{folder}/{name}-{b}.npy"):
                save(f"{folder}/{name}-{b}.npy", np.empty(0, kind))
    return found.pop(buckets, np.zeros(7, np.int64)), sum(found.values(), np.zeros(4, np.int64))


#: Per word: different words before it, and followers seen once, twice, and three times or more.
STATISTICS = ("preceding", "once", "twice", "thrice")


def pair_codes(numbers: np.ndarray, counts: np.ndarray, start: int) -> np.ndarray:
    """``previous << 32 | word`` of each token; the first word of a text follows ``start``."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[np.cumsum(counts) - counts] = start
    return before.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64)


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many things occur 1 to 4 times."""
    n1, n2, n3, n4 = (float(n) for n in times[:4])
    if not (n1 and n2 and n3):
        return np.array([0, *PLAIN_DISCOUNTS])
    y = n1 / (n1 + 2 * n2)
    own = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    fits = all(0 < d <= k for k, d in enumerate(own, 1))
    return np.array([0, *(own if fits else PLAIN_DISCOUNTS)])


@dataclass
class LanguageModel:
    """A counted model; all large parts stay in files."""

    words: Vocabulary
    tokens: int
    texts: int
    pair_times: np.ndarray
    word_times: np.ndarray
    pairs: int

    def _pair_counts(self, codes: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(codes, return_inverse=True)
        out = np.zeros(len(distinct), np.int64)
        for b, rows in _by_bucket(bucket_of(_spread(distinct), len(self.words.sizes))):
            known, often, times = (load(f"{self.words.folder}/{n}-{b}.npy") for n in ("pairs", "often", "times"))
            if len(known):
                place = np.minimum(np.searchsorted(known, distinct[rows]), len(known) - 1)
                out[rows] = known[place] == distinct[rows]
                if len(often):
                    at = np.minimum(np.searchsorted(often, place), len(often) - 1)
                    out[rows] = np.where((often[at] == place) & (out[rows] > 0), times[at], out[rows])
        return out[back]

    def tables(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training and its log10 probability after its predecessor."""
        number = self.words.numbers(hashes)
        size, start = len(self.words), len(self.words)
        before = np.empty_like(number)
        before[1:] = number[:-1]
        before[np.cumsum(counts) - counts] = start

        cut = discounts(self.word_times)
        preceding = self.words.values("preceding", number)
        several = size - self.word_times[:2].sum()
        rest = (cut[1:] @ np.array([*self.word_times[:2], several])) / max(self.pairs, 1)
        alone = np.maximum(preceding - cut[np.minimum(preceding, 3)], 0) / max(self.pairs, 1)
        alone = alone + (rest if self.pairs else 1) / (size + 1)

        inside = np.where(before == start, -1, before)
        after = np.stack([self.words.values(name, inside) for name in STATISTICS[1:]])
        after[:, before == start] = self.pair_times[4:7, None]
        total = np.where(before == start, self.texts, self.words.values("counts", inside))
        known = np.flatnonzero((number >= 0) & (before >= 0) & (total > 0))
        seen = np.zeros(len(number), np.int64)
        seen[known] = self._pair_counts(before[known].astype(np.uint64) << np.uint64(32) | number[known].astype(np.uint64))
        cut = discounts(self.pair_times)
        joint = np.maximum(seen - cut[np.minimum(seen, 3)], 0) + (cut[1:] @ after) * alone
        return self.words.values("counts", number), np.log10(np.where(total > 0, joint / np.maximum(total, 1), alone))


def train(docs: DataFrame) -> LanguageModel:
    """Count a model on the texts of ``docs``; a null text is empty."""
    spark = docs.sparkSession
    buckets = max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select("text")
    words, tokens = count_words(texts, shared_folder(spark), buckets)
    if len(words) >= 2**32 - 1:
        raise ValueError("the training texts have more distinct words than 32-bit numbers")
    pair_times, word_times = count_pairs(texts, words)
    # Each text has one end, so the end's count is the number of texts.
    ends = int(words.values("counts", words.numbers(np.array([END])))[0])
    pairs = sum(len(load(f"{words.folder}/pairs-{b}.npy")) for b in range(buckets))
    return LanguageModel(words, tokens, ends, pair_times, word_times, pairs)


SCORES = T.StructType([T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known")] + [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")])


def model_scores(text: Column, model: LanguageModel) -> Column:
    """Struct of a text's tokens, those known from training, and its log10 probabilities.

    ``base_score`` is that of the words alone, each count raised by one; ``score`` is the model's.
    """

    @F.pandas_udf(SCORES)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(BY_WHITE_SPACE)
        for texts in batches:
            parts = []
            for part in text_slices(texts):
                hashes, counts = _with_ends(*hasher(part))
                seen, logs = model.tables(hashes, counts)
                base = np.log10((seen + 1) / (model.tokens + len(model.words) + 1))
                first = np.cumsum(counts) - counts
                known = np.add.reduceat((seen > 0).astype(np.int64), first)
                parts.append(pd.DataFrame({"n_tokens": counts, "n_known": known, "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(logs, first)}))
            yield pd.concat(parts) if parts else pd.DataFrame({f.name: [] for f in SCORES})

    return score(text)


def is_unseen(doc_id: Column) -> Column:
    """One document in seven, by its id, takes no part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def perplexity_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, tokens, known tokens, training tokens and both log10 probabilities.

    Perplexity is ``10 ** (-score / n_tokens)``. Documents with a null id take part in training.
    """
    model = train(docs.filter(~is_unseen(F.col("doc_id"))))
    scored = docs.select("doc_id", is_unseen(F.col("doc_id")).alias("held_out"), model_scores(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
