"""SimHash near-duplicates against a plain comparison of all pairs."""

import random

import numpy as np
import xxhash

from freightlens.llm import simhash

DOCS = "doc_id long, text string, source string, fingerprint string, _c string"


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def made_up_documents():
    """Texts made up for the test: near copies, exact copies, nulls, empty and very short texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(400)]
        for edits in (0, 0, 1, 1, 2, 5, 60):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \n", "One", "one", "two words", "TWO\twords", "é É"]


def test_groups_equal_all_pairs(spark):
    texts = made_up_documents()
    rows = [(1000 - i, t, "s", "x", "y") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    values = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(values, 3)
    for i, row in enumerate(rows):
        assert got[row[0]].fingerprint == f"{values[i]:016x}"
        assert got[row[0]].component_id == min(rows[j][0] for j in range(len(rows)) if groups[j] == groups[i])


def test_no_link_is_lost_at_any_distance(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.int64)
    flips = [int(b) ^ sum(1 << int(k) for k in rng.choice(63, n, replace=False)) for b in base for n in (1, 2, 3, 4, 5)]
    values = sorted({int(b) for b in base} | set(flips))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance in (1, 3, 5):
        got = {r.fingerprint: r.component for r in simhash.fingerprint_components(frame, distance).collect()}
        groups = plain_groups(values, distance)
        want = {v: values[g] for v, g in zip(values, groups, strict=True) if groups.count(g) > 1}
        assert got == want


def test_crowded_anchor_is_compared_in_blocks(spark, monkeypatch):
    # The lower half is the same everywhere, so its anchor is home to every fingerprint. The upper halves
    # differ by two bits or more, so only that anchor can link them.
    values = [(i << 33) | 5 for i in range(256) if i.bit_count() % 2 == 0]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    whole = sorted(map(tuple, simhash.fingerprint_components(frame, 3).collect()))
    monkeypatch.setattr(simhash, "HOMES_PER_BLOCK", 16)
    assert sorted(map(tuple, simhash.fingerprint_components(frame, 3).collect())) == whole
    assert {c for _, c in whole} == {5}


def test_one_row_of_each_group_stays(spark):
    texts = ["a b c d e", "a b c d e", "other text here now", None, ""]
    rows = [(i, t, "s", "f", "c") for i, t in enumerate(texts)] + [(0, texts[0], "s", "f", "c"), (None, texts[0], "s", "f", "c")]
    docs = spark.createDataFrame(rows, DOCS)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
