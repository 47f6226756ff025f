"""The language model against a plain Python version of the same formulas."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from freightlens.llm import language_model

DOCS = "doc_id long, text string, score double, s string"


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + [None]


def plain_discounts(values):
    n = Counter(values)
    if not (n[1] and n[2] and n[3]):
        return [0, 0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    own = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    return [0, *own] if all(0 < d <= k for k, d in enumerate(own, 1)) else [0, 0.5, 1.0, 1.5]


class Plain:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in tokens(t))
        self.pairs = Counter(p for t in texts for p in zip(["<start>", *tokens(t)], tokens(t), strict=False))
        self.before, self.after = Counter(b for _, b in self.pairs), defaultdict(list)
        for (a, _), n in self.pairs.items():
            self.after[a].append(n)
        self.d1, self.d2 = plain_discounts(self.before.values()), plain_discounts(self.pairs.values())

    def log(self, a, b):
        total = len(self.pairs)
        rest = sum(self.d1[min(n, 3)] for n in self.before.values()) / total
        alone = max(self.before[b] - self.d1[min(self.before[b], 3)], 0) / total + rest / (len(self.words) + 1)
        if a not in self.after:
            return math.log10(alone)
        n, follow = self.pairs[a, b], self.after[a]
        return math.log10((max(n - self.d2[min(n, 3)], 0) + sum(self.d2[min(k, 3)] for k in follow) * alone) / sum(follow))


def made_up(n):
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["É", "\x00", "Was", "was"]
    return [" \t".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def test_scores_equal_plain_formulas(spark):
    rows = [(i, t, 1.0, "s") for i, t in enumerate(made_up(300))] + [(900, None, 1.0, "s"), (901, "", None, None), (902, "never seen words here", 1.0, "s")]
    held = {i: crc32(str(i).encode()) % 7 == 2 for i, *_ in rows}
    model = Plain([t for i, t, *_ in rows if not held[i]])
    total = sum(model.words.values())
    got = language_model.perplexity_report(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert len(got) == len(rows) and any(held.values())
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(w in model.words for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((model.words[w] + 1) / (total + len(model.words) + 1)) for w in own))
        assert r.score == pytest.approx(sum(model.log(a, b) for a, b in zip(["<start>", *own], own, strict=False)))


def test_probabilities_sum_to_one():
    model = Plain(made_up(40))
    for a in ("<start>", "was", "unknown"):
        assert sum(10 ** model.log(a, b) for b in [*model.words, "unseen"]) == pytest.approx(1)


def test_empty_tables(spark):
    assert language_model.perplexity_report(spark.createDataFrame([], DOCS)).collect() == []
    # The only document is held out, so nothing was counted.
    lone = next(i for i in range(99) if crc32(str(i).encode()) % 7 == 2)
    row = language_model.perplexity_report(spark.createDataFrame([(lone, "a b", 1.0, "s")], DOCS)).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0.0, 0.0)
