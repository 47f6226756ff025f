"""The source divergence audit against sums over every term of every pair of groups."""

import random
import re
from collections import Counter, defaultdict

from freightlens.llm import divergence
from freightlens.llm.divergence import divergence_audit

DOCS = "doc_id long, text string, lang string, source string, term string, n string, id string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, least=3, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        parts = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in parts.items()}
        usual = shares(sum(parts.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in parts:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in parts if o != s]
            words = [(t, f(p[s][t], usual[t])) for t in kept if parts[s][t] and p[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", words, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, rank) for rank, x in enumerate(items[:most], 1)]
    return sorted(out)


def made_up():
    rng = random.Random(3)
    words = ["Alpha", "beta", "Été", "straße", "x", "gamma7delta", "it's", "of", "the", "OF"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "en", "fr", None, ""])
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "é", None])
        text = " ".join(rng.choices(words, [40 / (k + 1) for k in range(len(words))], k=rng.randint(0, 60)))
        rows.append((i, text, lang, source, "t", "n", "i"))
    rows += [rows[0]] * 5 + [(None, None, "en", "silent", None, None, None), (400, "?!", "xx", "a", "", "", ""), (401, "rare", "xx", "b", "", "", "")]
    return rows + [(402, "the of " * 300_000 + "É" * 3_000_000, "en", "a", "t", "n", "i")]


def test_equals_sums_over_all_terms(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert sorted(map(tuple, divergence_audit(docs).collect())) == plain(rows)
    monkeypatch.setattr(divergence, "STEP", 7)
    assert sorted(map(tuple, divergence_audit(docs, 1, 4).collect())) == plain(rows, 1, 4)


def test_empty_table(spark):
    assert divergence_audit(spark.createDataFrame([], DOCS)).collect() == []


def test_terms_in_slices(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE", 3)
    text = "One, twO;three ÉÉ four5five"
    assert [w.decode() for part in divergence.terms(text.encode()) for w in part] == TERM.findall(text.translate(LOWER))
