"""Text quality classifier: a factorisation machine over hashed words, structure and length.

Every text becomes a sparse vector: its hashed words, weighted by the root of their counts and scaled
to length one, and one feature for the range that each structure statistic falls into (shares of
upper case, digits, symbols, line breaks, distinct words and words that repeat the one before, mean
word length, and the text's length). The machine adds to a linear model the interactions of all
pairs of features, with the weight of a pair being the dot product of two short vectors. Through
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2`` a text is scored in
time linear in its number of distinct words.

The model is fitted on the driver to at most ``SAMPLE_ROWS`` labelled texts, chosen by a hash of
their ids; only their feature vectors are collected. All texts are then scored by the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.frames import free_name
from freightlens.llm.words import BY_WHITE_SPACE, WordHasher, text_slices

SAMPLE_ROWS = 20_000
WORD_BITS = 13
RANGES = 16
FACTORS = 8
THRESHOLD = 0.3
#: Weight of a statistic's feature beside the word part, whose length is one.
STATISTIC_VALUE = 0.5

UPPER = np.zeros(256, np.int64)
UPPER[65:91] = 1
DIGIT = np.zeros(256, np.int64)
DIGIT[48:58] = 1
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;'-" for b in range(256)], np.int64)
LINE = np.zeros(256, np.int64)
LINE[10] = 1
STATISTICS = 8
FEATURES = (1 << WORD_BITS) + STATISTICS * RANGES


@dataclass
class Vectors:
    """Sparse rows: ``index`` and ``value`` hold row ``i`` from ``begin[i]`` on; no row is empty."""

    index: np.ndarray
    value: np.ndarray
    begin: np.ndarray


def _ranges(share: np.ndarray) -> np.ndarray:
    """Range of each share from 0 to 1; the ranges are finer near 0."""
    return np.minimum((np.sqrt(np.clip(share, 0, 1)) * RANGES).astype(np.int64), RANGES - 1)


def features(texts: list[str | None], hasher: WordHasher) -> Vectors:
    """The texts' feature vectors; a null text counts as empty."""
    words, counts = hasher(texts)
    rows = np.arange(len(texts))
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    raw = np.frombuffer(b"\x00".join([*encoded, b""]), np.uint8)
    at = np.cumsum(sizes + 1) - sizes - 1
    per_byte = [np.add.reduceat(kind[raw], at) / np.maximum(sizes, 1) for kind in (UPPER, DIGIT, SYMBOL, LINE)]

    row = np.repeat(rows, counts)
    cell, times = np.unique((row << WORD_BITS) | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    owner = cell >> WORD_BITS
    value = np.sqrt(times) / np.sqrt(np.maximum(np.bincount(owner, times, len(texts)), 1))[owner]

    total = np.maximum(counts, 1)
    again = np.bincount(row[1:], (words[1:] == words[:-1]) & (row[1:] == row[:-1]), len(texts)) / total
    distinct = np.bincount(owner, minlength=len(texts)) / total
    shares = [*per_byte, distinct**2, again, sizes / total / 32, (np.log10(sizes + 1) / 7) ** 2]
    structure = np.stack([(1 << WORD_BITS) + i * RANGES + _ranges(s) for i, s in enumerate(shares)], axis=1)

    order = np.argsort(np.concatenate([owner, np.repeat(rows, STATISTICS)]), kind="stable")
    index = np.concatenate([cell & ((1 << WORD_BITS) - 1), structure.ravel()])[order]
    value = np.concatenate([value, np.full(structure.size, STATISTIC_VALUE)])[order]
    size = np.bincount(owner, minlength=len(texts)) + STATISTICS
    return Vectors(index.astype(np.int32), value.astype(np.float32), np.cumsum(size) - size)


@dataclass
class Machine:
    """A factorisation machine: bias, linear weights and factors (one row per feature)."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def _sums(self, x: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores, and the sum of each row's factors times values."""
        scaled = self.factors[x.index] * x.value[:, None]
        sums = np.add.reduceat(scaled, x.begin, axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), x.begin)
        linear = np.add.reduceat(self.linear[x.index] * x.value, x.begin)
        return self.bias + linear + ((sums * sums).sum(axis=1) - squares) / 2, sums

    def scores(self, x: Vectors) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0].astype(float), -30, 30)))

    @classmethod
    def fit(cls, x: Vectors, labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.03, decay: float = 1e-5) -> Machine:
        """Logistic loss by Adam over shuffled batches: at least ``steps`` of them and 12 rounds over the rows.

        The same rows give the same model.
        """
        rng = np.random.default_rng(0)
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.99
        model = cls(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32))
        if len(np.unique(labels)) < 2:
            model.factors[:] = 0
            return model
        weights = np.column_stack([model.linear, model.factors])
        epochs = max(12, -(-steps * batch // len(labels)))
        mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
        ends = np.append(x.begin[1:], len(x.index))
        for epoch in range(epochs):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                size = ends[chosen] - x.begin[chosen]
                begin = np.cumsum(size) - size
                take = np.arange(size.sum()) - np.repeat(begin - x.begin[chosen], size)
                part = Vectors(x.index[take], x.value[take], begin)
                model.linear, model.factors = weights[:, 0], weights[:, 1:]
                raw, sums = model._sums(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
                pull = np.repeat(error, size) * part.value
                gradient = np.repeat(sums, size, axis=0) - model.factors[part.index] * part.value[:, None]
                columns = [pull, *(gradient * pull[:, None]).T]
                gradient = np.stack([np.bincount(part.index, c, FEATURES) for c in columns], axis=1) + decay * weights
                step += 1
                mean += 0.1 * (gradient - mean)
                spread += 0.01 * (gradient * gradient - spread)
                pace = rate * (1 - epoch / epochs)
                weights -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
                model.bias -= pace * float(error.sum())
        model.linear, model.factors = weights[:, 0].copy(), weights[:, 1:].copy()
        return model


PACKED = T.StructType().add("index", T.BinaryType()).add("value", T.BinaryType())


@F.pandas_udf(PACKED)
def packed_features(texts: pd.Series) -> pd.DataFrame:
    """Each text's feature indexes and values as packed arrays."""
    hasher, rows = WordHasher(BY_WHITE_SPACE), []
    for part in text_slices(texts):
        x = features(part, hasher)
        rows += [(i.tobytes(), v.tobytes()) for i, v in zip(np.split(x.index, x.begin[1:]), np.split(x.value, x.begin[1:]), strict=True)]
    return pd.DataFrame(rows, columns=["index", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """A machine fitted to at most ``sample_rows`` texts of ``docs`` with a label.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels and ids are left out. Without both
    labels the score is the same for every text: the share of label 1, or 0.99 without any.
    """
    named = labels.select("doc_id", F.col("quality").alias("label")).filter("label in (0, 1) and doc_id is not null")
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    # At most sample_rows pairs of numbers are broadcast.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = known.select("doc_id", "label", packed_features("text").alias("x")).select("doc_id", "label", "x.*").toPandas()
    rows = rows.sort_values(["doc_id", "label", "index", "value"])
    size = np.array([len(i) // 4 for i in rows["index"]], np.int64)
    x = Vectors(np.frombuffer(b"".join(rows["index"]), np.int32), np.frombuffer(b"".join(rows["value"]), np.float32), np.cumsum(size) - size)
    return Machine.fit(x, rows["label"].to_numpy(np.float32))


def quality_score(text: Column, model: Machine) -> Column:
    """The model's probability that a text is good."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher(BY_WHITE_SPACE)
        for texts in batches:
            parts = [model.scores(features(part, hasher)) for part in text_slices(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 keep, 0 reject).

    Held-out documents never take part in training.
    """
    model = fit_quality(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; the others stay as they were."""
    score = free_name(docs, "quality_score")
    model = fit_quality(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return docs.withColumn(score, quality_score(F.col("text"), model)).filter(F.col(score) >= THRESHOLD).select(*docs.columns)
