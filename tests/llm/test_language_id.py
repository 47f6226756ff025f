"""Language identification: the convolution itself, held-out accuracy and odd rows. All texts are made up for the test."""

import random

import numpy as np
import pytest

from freightlens.llm import language_id
from freightlens.llm.language_id import FILTERS, WIDTHS, WINDOW, Network, language_report, mean_probabilities, windows

DOCS = "doc_id long, text string, lang string, score string, found string"
SYLLABLES = {"xa": "ka lo mi tu ne", "xb": "sch ein ung ver ü", "xc": "ção que os ém la", "日": "日 本 語 の は"}


def test_windows_cover_the_whole_text():
    text = "Größe, 12 Wörter! ".encode() * 40
    rows = windows(text)
    assert rows.shape[1] == WINDOW
    assert bytes(rows[:-1].ravel()) + bytes(rows[-1])[-(len(text) % WINDOW) :] == text.translate(language_id.FOLDED)
    assert bytes(windows(b"AB")[0]) == b"ab" + b" " * (WINDOW - 2)


def test_probabilities_equal_a_convolution_over_one_hot_bytes():
    model = Network.new(["a", "b", "c"], np.random.default_rng(5))
    row = windows(b"Some bytes to read, one after the other")[0]
    pooled = []
    for width, table in zip(WIDTHS, model.tables, strict=True):
        one_hot = np.eye(256)[row]
        for f in range(FILTERS):
            pooled.append(max((one_hot[i : i + width] * table[:, :, f]).sum() for i in range(WINDOW - width + 1)))
    raw = np.exp(np.array(pooled) @ model.output + model.bias)
    assert model(row[None])[0] == pytest.approx(raw / raw.sum(), rel=1e-3)


def made_up(n):
    rng = random.Random(6)
    rows = []
    for i in range(n):
        lang = list(SYLLABLES)[i % 4]
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.randint(4, 200))]
        rows.append((i, " ".join(words), lang, "s", "f"))
    return rows


def test_held_out_languages_are_named(spark):
    rows = made_up(800)
    long = [(1000, "12 " * 500_000 + rows[1][1] * 3000, None, "s", "f")]
    odd = [(None, None, "xa", None, None), (1001, "", None, "", ""), (1002, "123 ?!", "xb", "", "")]
    report = {r.doc_id: r for r in language_report(spark.createDataFrame(rows + long + odd + rows[:2], DOCS).repartition(4)).collect()}
    assert len(report) == len(rows) + 4 and all(0 <= r.score <= 1 for r in report.values())
    unseen = [(report[i].lang_pred, lang) for i, _, lang, *_ in rows if report[i].held_out]
    assert len(unseen) > 120
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert [report[i].lang_pred for i in (None, 1001, 1002)] == ["und"] * 3 and report[1001].score == 0


def test_each_text_is_read_to_its_end():
    model = Network.fit([t.encode() for _, t, *_ in made_up(200)], [lang for *_, lang, _, _ in made_up(200)], steps=150)
    start, end = "kalomi tune " * 100, "scheinung verü " * 3000
    found = mean_probabilities([start, start + end, "", end], model)
    assert [model.languages[i] for i in found[[0, 1, 3]].argmax(axis=1)] == ["xa", "xb", "xb"]


def test_little_or_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", "f"), (2, None, None, "s", "f")], DOCS)
    assert {(r.lang_pred, r.score) for r in language_report(docs).collect()} == {("und", 0.0)}
    docs = spark.createDataFrame([(i, "some text", "xa", "s", "f") for i in range(8)], DOCS)
    assert {(r.lang_pred, r.score) for r in language_report(docs).collect()} == {("xa", 1.0)}
    assert language_report(docs.limit(0)).collect() == []
