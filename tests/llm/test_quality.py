"""The quality classifier: its scoring identity, held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from freightlens.llm import quality
from freightlens.llm.words import BY_WHITE_SPACE, WordHasher

DOCS = "doc_id long, text string, quality string, score string, index string"


def test_scores_equal_the_sum_over_all_pairs():
    x = quality.features(["Some words and some more words", "", None, "x\n" * 50], WordHasher(BY_WHITE_SPACE))
    rng = np.random.default_rng(1)
    model = quality.Machine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 5)))
    for row, (index, value) in enumerate(zip(np.split(x.index, x.begin[1:]), np.split(x.value, x.begin[1:]), strict=True)):
        raw = 0.3 + model.linear[index] @ value
        raw += sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j] for i in range(len(index)) for j in range(i))
        assert model.scores(x)[row] == pytest.approx(1 / (1 + np.exp(-raw)), rel=1e-4)


def made_up(n):
    """Prose and two kinds of junk, made up for the test."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(5, 300))]
        good = i % 4 > 0
        if not good:
            text = [w.upper() + "!!" for w in text] if i % 8 else [text[0]] * len(text)
        rows.append((i, " ".join(text), int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(1200)
    docs = spark.createDataFrame([(i, t, "q", "s", "i") for i, t, _ in rows] + [(None, None, None, None, None), (5000, "", "q", "s", "i")], DOCS)
    labels = spark.createDataFrame([(i, q, "t") for i, _, q in rows[:900]] + [(None, 1, "t"), (7, None, "t"), (99999, 0, "t")], "doc_id long, quality int, text string")
    report = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    assert len(report) == len(rows) + 2 and all(0 <= r.score <= 1 for r in report.values())
    unseen = [(report[i], q) for i, _, q in rows if report[i].held_out or i >= 900]
    assert len(unseen) > 300
    assert sum(r.predicted == q for r, q in unseen) >= 0.97 * len(unseen)
    left = quality.drop_low_quality(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in report.items() if r.predicted}


def test_without_labels_every_text_has_the_same_score(spark):
    docs = spark.createDataFrame([(i, t, "q", "s", "i") for i, t, _ in made_up(20)], DOCS)
    for labels in ([], [(1, 1), (2, 1)]):
        report = quality.quality_report(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert {round(r.score, 6) for r in report} == {0.99} and all(r.predicted for r in report)
    assert quality.quality_report(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int")).collect() == []
