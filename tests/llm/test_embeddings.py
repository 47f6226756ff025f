"""Near-duplicate vectors against the cosines of all pairs."""

import os

import numpy as np

from freightlens.llm import embeddings

ROWS = "vec_id long, embedding array<float>, label int, id long, links string"


def plain(rows):
    """``{vec_id: (n_links, component_id)}`` by comparing all pairs."""

    def fits(v, label):
        return label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)

    ids = [i for i, *_ in rows]
    links, root = dict.fromkeys(ids, 0), {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    groups = {}
    for i, v, label in rows:
        if fits(v, label):
            groups.setdefault((label, len(v)), []).append((i, np.array(v, float)))
    for members in groups.values():
        x = np.array([v / np.linalg.norm(v) for _, v in members])
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.98, 1)), strict=True):
            a, b = members[a][0], members[b][0]
            links[a] += 1
            links[b] += 1
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (links[i], find(i)) for i in ids}


def found(spark, rows):
    frame = spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], ROWS)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(frame).collect()}


def made_up():
    """Clusters of near copies around random directions, exact copies and vectors that link with nothing."""
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(150):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 12)):
            rows.append(centre + rng.normal(size=32) * rng.choice([0, 0.1, 0.15, 0.2]))
    rows = [(int(i), np.float32(v).tolist(), int(i) % 2) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 8, [2.0] * 8]
    return rows + [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, rows[0][1], None)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up()
    want = {i: (n, c, c == i) for i, (n, c) in plain(rows).items()}
    assert found(spark, rows) == want
    # Many lists, and lists searched in blocks.
    monkeypatch.setattr(embeddings, "LIST_ROWS", 100)
    monkeypatch.setattr(embeddings, "HOMES_PER_BLOCK", 16)
    assert found(spark, rows) == want


def test_no_link_is_lost_across_borders(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_ROWS", 200)
    rng = np.random.default_rng(5)
    for directions in (1, 2):
        # Made-up vectors around one centre that vary in few directions: many links cross the borders at a right angle.
        spread = rng.normal(size=(800, directions)) @ rng.normal(size=(directions, 16))
        rows = [(i, np.float32(v).tolist(), 0) for i, v in enumerate(rng.normal(size=16) + spread)]
        assert found(spark, rows) == {i: (n, c, c == i) for i, (n, c) in plain(rows).items()}


def test_equals_all_pairs_on_given_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_ROWS", 128)
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    # Near copies made up for the test, on both sides of the least cosine.
    rng = np.random.default_rng(4)
    for i, v, label in rows[::2]:
        noise = rng.normal(size=len(v)) * np.linalg.norm(v) / np.sqrt(len(v)) * rng.uniform(0.05, 0.3)
        rows.append((10**6 + i, np.float32(v + noise).tolist(), label))
    want, got = plain(rows), found(spark, rows)
    assert sum(n for n, _ in want.values()) > 500
    assert got == {i: (n, c, c == i) for i, (n, c) in want.items()}


def test_repeated_and_unnamed_rows(spark):
    rows = [(3, [1.0, 2.0], 0, 1, "x"), (3, [1.0, 2.0], 0, 1, "x"), (None, [1.0, 2.0], 0, 1, "x")]
    got = sorted(map(str, map(tuple, embeddings.near_duplicate_vectors(spark.createDataFrame(rows, ROWS)).collect())))
    assert got == ["(3, 1, 3, True)", "(3, 1, 3, True)", "(None, 0, None, True)"]
    alike = [(1, [1.0, 2.0], 0, 1, "x"), (1, [1.0, 2.01], 0, 1, "x"), (2, [1.01, 2.0], 0, 1, "x"), (0, [2.0, -1.0], 0, 1, "x")]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(alike, ROWS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert found(spark, []) == {}
