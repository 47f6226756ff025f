"""Language of texts by a small convolutional network over bytes.

The network reads windows of ``WINDOW`` bytes. Filters of several widths slide over a window; of each
filter only the strongest response counts (max pooling), and a softmax over these responses gives a
probability per language. A text's probabilities are the mean over all its windows.

A byte is a one-hot input, so a filter's weights are a table with one row per byte value, and its
response at a position is a sum of looked-up rows. Training runs on the driver in numpy, on at most
``SAMPLE_ROWS`` texts, chosen by a hash, with at most ``STRETCHES`` windows from each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_ROWS = 10_000
STRETCHES = 16
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Windows worked on at once.
WINDOWS = 512
UNKNOWN = "und"

#: A-Z lower-cased; digits, control characters and ASCII punctuation count as spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def windows(text: bytes) -> np.ndarray:
    """The bytes of a text as rows of ``WINDOW``; the last row ends with the text, a short text is padded."""
    raw = np.frombuffer(text.translate(FOLDED).ljust(WINDOW), np.uint8)
    whole = len(raw) // WINDOW * WINDOW
    rows = raw[:whole].reshape(-1, WINDOW)
    return rows if whole == len(raw) else np.concatenate([rows, raw[None, -WINDOW:]])


@dataclass
class Network:
    """``tables[i][k]`` holds the weights of the filters of width ``WIDTHS[i]`` for each byte at place ``k``."""

    languages: list[str]
    tables: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        tables = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        output = rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, tables, output, np.zeros(len(languages), np.float32))

    def responses(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Response of each filter of one width at each position of each window."""
        places = rows.shape[1] - len(table) + 1
        out = table[0][rows[:, :places]]
        for k in range(1, len(table)):
            out += table[k][rows[:, k : k + places]]
        return out

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        raw = pooled @ self.output + self.bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return self.probabilities(np.concatenate([self.responses(rows, t).max(axis=1) for t in self.tables], axis=1))

    @classmethod
    def fit(cls, texts: list[bytes], labels: list[str], steps: int = 600, batch: int = 128, rate: float = 0.02) -> Network:
        """Cross-entropy by Adam over random stretches of the texts; the same texts give the same network.

        Every language is drawn equally often. Stretches have 8 to ``WINDOW`` bytes, for short texts' sake.
        """
        rng = np.random.default_rng(0)
        languages = sorted(set(labels))
        model = cls.new(languages, rng)
        if len(languages) < 2:
            return model
        by_language = [[t for t, name in zip(texts, labels, strict=True) if name == language] for language in languages]
        weights = [*model.tables, model.output, model.bias]
        mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            truth = rng.integers(0, len(languages), batch)
            rows = np.empty((batch, WINDOW), np.uint8)
            for i, language in enumerate(truth):
                text = by_language[language][rng.integers(len(by_language[language]))]
                size = int(rng.integers(8, WINDOW + 1)) if i % 2 else WINDOW
                at = int(rng.integers(0, max(1, len(text) - size + 1)))
                rows[i] = windows(text[at : at + size])[0]
            pooled, peaks = [], []
            for table in model.tables:
                found = model.responses(rows, table)
                peaks.append(found.argmax(axis=1))
                pooled.append(np.take_along_axis(found, peaks[-1][:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            error = model.probabilities(pooled)
            error[np.arange(batch), truth] -= 1
            error /= batch
            gradients = []
            # Only the bytes under each filter's strongest response move its weights.
            for table, peak, pull in zip(model.tables, peaks, np.split(error @ model.output.T, len(WIDTHS), axis=1), strict=True):
                change = np.zeros_like(table)
                for k in range(len(table)):
                    np.add.at(change[k], (np.take_along_axis(rows, peak + k, axis=1), np.arange(FILTERS)[None, :]), pull)
                gradients.append(change)
            gradients += [pooled.T @ error, error.sum(axis=0)]
            pace = rate * (1 - (step - 1) / steps)
            for w, g, m, s in zip(weights, gradients, mean, spread, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
        return model


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """A network fitted to at most ``sample_rows`` different texts of ``docs`` (text, lang).

    Texts without a letter and rows without a language are left out. Of a long text, stretches from all
    over it are taken. Only the sample reaches the driver.
    """
    known = docs.select("text", "lang", F.xxhash64("text").alias("hash")).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = known.select("hash", "lang").distinct().orderBy("hash", "lang").limit(sample_rows)
    size, most = F.length("text"), STRETCHES * WINDOW
    starts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.floor(i * (size - WINDOW) / (STRETCHES - 1)).cast("int") + 1)
    stretches = F.array_join(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.lit(WINDOW))), " ")
    sample = known.join(F.broadcast(chosen), ["hash", "lang"]).withColumn("text", F.when(size > most, stretches).otherwise(F.col("text")))
    rows = sample.groupBy("hash", "lang").agg(F.min("text").alias("text")).toPandas().sort_values(["lang", "hash"])
    return Network.fit([t.encode("utf-8", "surrogatepass") for t in rows["text"]], list(rows["lang"]))


def mean_probabilities(texts: list[str], model: Network) -> np.ndarray:
    """For each text the mean probability of each language over its windows."""
    sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    rows, owners, held = [], [], 0

    def judge() -> None:
        every, owner = np.concatenate(rows), np.concatenate(owners)
        for at in range(0, len(every), WINDOWS):
            np.add.at(sums, owner[at : at + WINDOWS], model(every[at : at + WINDOWS]))
        np.add.at(counts, owner, 1)
        rows.clear(), owners.clear()

    for i, text in enumerate(texts):
        rows.append(windows(text.encode("utf-8", "surrogatepass")))
        owners.append(np.full(len(rows[-1]), i))
        held += len(rows[-1])
        if held >= WINDOWS:
            judge()
            held = 0
    if rows:
        judge()
    return sums / counts[:, None]


ANSWER = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())


def language(text: Column, model: Network) -> Column:
    """Struct of the likeliest language of a text (``lang``) and its probability (``score``)."""

    @F.pandas_udf(ANSWER)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for texts in batches:
            found = mean_probabilities(list(texts), model)
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": found.max(axis=1)})

    return identify(text)


def is_held_out(doc_id: Column) -> Column:
    """One document in four, by its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text, lang): doc_id, held_out, lang_pred and score (0 to 1).

    The network learns from the texts and languages of the documents that are not held out. Null texts,
    texts without a letter and, if there is nothing to learn from, all texts are ``und`` with score 0.
    """
    model = fit_languages(docs.filter(~is_held_out(F.col("doc_id"))))
    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    found = language(F.coalesce(text, F.lit("")), model) if model.languages else F.lit(None).cast(ANSWER)
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), text.isNotNull().alias("read"), found.alias("found"))
    answer = F.when(F.col("read"), F.col("found"))
    return rows.select("doc_id", "held_out", F.coalesce(answer["lang"], F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(answer["score"], F.lit(0.0)).alias("score"))
