"""Near-duplicate vectors by product quantisation, with exact cosines for all that it lets through.

An index is fitted to a sample of at most ``SAMPLE_ROWS`` vectors: centres that divide the space into
lists, and for every stretch of ``PIECE`` dimensions up to 256 codewords for what is left of a vector
after its list's centre is taken away. Every vector is then stored in the list of its nearest centre,
its home, as one byte per stretch, together with the exact error of that code.

A vector searches its home list and all lists whose border it is near enough to: two vectors within
the search distance ``r`` lie at most ``r`` apart across a border, so one of them is within half of
``r`` of it and reaches the other's list. In a list, table lookups give the distance from the searching vector to each
code; whatever may lie within ``r``, given the code's error, is compared by its cosine in double
precision. Neither codes nor borders therefore lose a pair.

Equal vectors with equal labels are one entry. A task reports the number of links per vector and a
spanning forest of them, never all pairs. Lists with more than ``HOMES_PER_BLOCK`` entries are searched
in blocks by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.frames import dealt_to_cells, settled
from freightlens.llm.simhash import spanning_forest
from freightlens.operators.components import connected_components

MIN_COSINE = 0.98
SAMPLE_ROWS = 10_000
LIST_ROWS = 2048
MOST_LISTS = 1024
PIECE = 4
CODEWORDS = 256
#: Half of the search distance, and a little more for rounding.
PROBE_PART = 0.5 + 1e-6
HOMES_PER_BLOCK = 4096
SEARCHED_AT_ONCE = 128
COMPARED_AT_ONCE = 1 << 16


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _centres(rows: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters by Lloyd's algorithm; the same rows give the same centres."""
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:count]]
    for _ in range(rounds):
        nearest = _squared(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in rows.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length one."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Index:
    """Centres of the lists and codewords of the stretches."""

    centres: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        centres = _centres(sample, lists)
        rest = sample - centres[_squared(sample, centres).argmin(1)]
        return cls(centres, [_centres(rest[:, i : i + PIECE], CODEWORDS) for i in range(0, rest.shape[1], PIECE)])

    def encode(self, vectors: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors in their home lists, and the codes' errors."""
        rest = vectors - self.centres[home]
        codes = np.stack([_squared(rest[:, i * PIECE : (i + 1) * PIECE], c).argmin(1) for i, c in enumerate(self.codewords)], axis=1)
        coded = np.concatenate([c[codes[:, i]] for i, c in enumerate(self.codewords)], axis=1)
        return codes, np.linalg.norm(rest - coded, axis=1)

    def border(self, vectors: np.ndarray, home: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Distance of each vector to the border between its home list and another."""
        a, b = self.centres[home], self.centres[other]
        apart = np.linalg.norm(a - b, axis=1)
        gap = ((vectors - b) ** 2).sum(1) - ((vectors - a) ** 2).sum(1)
        return np.where(apart > 0, gap / np.maximum(2 * apart, 1e-12), 0)

    def near(self, codes: np.ndarray, errors: np.ndarray, cell: int, seekers: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """``(seeker, entry)`` of all entries of a list that may lie within ``reach``."""
        rest = seekers - self.centres[cell]
        total = np.zeros((len(seekers), len(codes)), np.float32)
        for i, words in enumerate(self.codewords):
            total += _squared(rest[:, i * PIECE : (i + 1) * PIECE], words).astype(np.float32)[:, codes[:, i]]
        return np.nonzero(total <= ((reach + errors) ** 2 + 1e-4).astype(np.float32))


PLACED = "label long, cell long, home boolean, home_cell long, id long, copies long, vector binary"
FOUND = "u long, v long, links long"


def _place(index: Index, reach: float, homes_only: bool):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, label, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            raw = batch.column(3).to_pylist()
            vectors = unit(np.array(raw))
            home = _squared(vectors, index.centres).argmin(1)
            rows, cells = [np.arange(len(ids))], [home]
            for cell in range(0 if homes_only else len(index.centres)):
                visits = np.flatnonzero((home != cell) & (index.border(vectors, home, np.full(len(home), cell)) <= PROBE_PART * reach))
                rows.append(visits)
                cells.append(np.full(len(visits), cell))
            row, cell = np.concatenate(rows), np.concatenate(cells)
            packed = pa.array([vectors[r].tobytes() for r in row], pa.binary())
            columns = [label[row].astype(np.int64), cell, cell == home[row], home[row], ids[row], copies[row], packed]
            yield pa.record_batch(columns, [f.split()[0] for f in PLACED.split(", ")])

    return place


class _Cell:
    """The entries at home in one block of a list, searched by one batch of vectors after another."""

    def __init__(self, index: Index, cell: int, min_cosine: float):
        self.index, self.cell, self.min_cosine = index, cell, min_cosine
        self.reach = np.sqrt(2 - 2 * min_cosine)
        self.ids = self.copies = np.empty(0, np.int64)
        self.vectors = np.empty((0, index.centres.shape[1]))
        self.codes, self.errors = np.empty((0, len(index.codewords)), np.int64), np.empty(0)

    def add(self, ids, copies, vectors):
        codes, errors = self.index.encode(vectors, np.full(len(ids), self.cell))
        for name, new in (("ids", ids), ("copies", copies), ("vectors", vectors), ("codes", codes), ("errors", errors)):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def search(self, ids, copies, vectors, home_cell, place) -> Iterator[tuple[np.ndarray, ...]]:
        """``(id, id, copies, copies)`` of linked pairs that this list has to report.

        ``place`` is a searching vector's own place among the entries, or -1 if it only visits.
        """
        for i in range(0, len(ids), SEARCHED_AT_ONCE):
            part = slice(i, i + SEARCHED_AT_ONCE)
            seeker, entry = self.index.near(self.codes, self.errors, self.cell, vectors[part], self.reach)
            # Two entries of this block see each other, as do two of one list in different blocks.
            larger = (home_cell[part][seeker] != self.cell) | (ids[part][seeker] > self.ids[entry])
            once = np.where(place[part][seeker] >= 0, entry < place[part][seeker], larger)
            seeker, entry = seeker[once] + i, entry[once]
            for j in range(0, len(seeker), COMPARED_AT_ONCE):
                s, e = seeker[j : j + COMPARED_AT_ONCE], entry[j : j + COMPARED_AT_ONCE]
                linked = np.einsum("ij,ij->i", vectors[s], self.vectors[e]) >= self.min_cosine
                s, e = s[linked], e[linked]
                # Of a pair from two lists, the one with the smaller number reports if both see it.
                other = home_cell[s]
                seen_there = self.index.border(self.vectors[e], np.full(len(e), self.cell), other) <= PROBE_PART * self.reach
                own = (other >= self.cell) | ~seen_there
                s, e = s[own], e[own]
                yield ids[s], self.ids[e], copies[s], self.copies[e]


def _search(index: Index, min_cosine: float):
    def report(pairs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b, of_a, of_b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        links = np.bincount(at, np.concatenate([of_b, of_a]), len(ids)).astype(np.int64)
        u, v = spanning_forest(a, b)
        return pa.record_batch(
            [np.concatenate([u, ids]), np.concatenate([v, ids]), np.concatenate([np.zeros(len(u), np.int64), links])], ["u", "v", "links"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, cell = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
            home, home_cell, ids, copies = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3, 7))
            vectors = np.frombuffer(b"".join(batch.column(7).to_pylist())).reshape(len(ids), -1)
            cuts = np.flatnonzero(np.any(np.diff(key, axis=0) != 0, axis=1)) + 1
            pairs = []
            for rows in np.split(np.arange(len(ids)), cuts):
                if last != tuple(key[rows[0]]):
                    last = tuple(key[rows[0]])
                    cell = _Cell(index, int(last[1]), min_cosine)
                new = rows[home[rows]]
                place = np.full(len(rows), -1)
                place[home[rows]] = len(cell.ids) + np.arange(len(new))
                cell.add(ids[new], copies[new], vectors[new])
                pairs += cell.search(ids[rows], copies[rows], vectors[rows], home_cell[rows], place)
            if pairs and any(len(p[0]) for p in pairs):
                yield report(pairs)

    return search


def _can_link(embedding: Column, label: Column) -> Column:
    """Whether a vector has a label, a direction and only finite components."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(label.isNotNull() & ~odd & F.exists(embedding, lambda x: x != 0), F.lit(False))


def vector_links(entries: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between ``entries`` (id, label, copies, embedding), whose vectors all have one length.

    Rows (u, v, 0) are edges that join what the links join; rows (u, u, n) add ``n`` vectors linked to ``u``.
    """
    count = entries.count()
    sample = entries.orderBy(F.xxhash64("id", "embedding"), "id").limit(SAMPLE_ROWS).select("embedding").collect()
    lists = min(MOST_LISTS, -(-count // LIST_ROWS))
    index = Index.fit(unit(np.array([r.embedding for r in sample])), lists)
    reach = float(np.sqrt(2 - 2 * min_cosine))
    homes, placed = (entries.mapInArrow(_place(index, reach, only), PLACED) for only in (True, False))
    dealt = dealt_to_cells(placed, homes, ["label", "cell"], "id", HOMES_PER_BLOCK)
    ordered = dealt.select("label", "cell", "block", "home", "home_cell", "id", "copies", "vector")
    return ordered.mapInArrow(_search(index, min_cosine), FOUND)


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and group of every row of ``rows`` (vec_id, embedding, label).

    Vectors link if their labels are equal and their cosine is at least ``min_cosine``. Columns: vec_id,
    n_links (other vectors linked directly), component_id (smallest vec_id of the group), kept (whether
    that is the row's own). Rows without an id or label, and vectors that are null, zero or hold null or
    non-finite components, link with nothing. Vectors of different lengths never link. Rows that share a
    vec_id but not the vector are vectors of their own.
    """
    fits = _can_link(F.col("embedding"), F.col("label")) & F.col("vec_id").isNotNull()
    keys = [F.when(fits, F.xxhash64(*pair)).alias(name) for name, pair in (("key", ("label", "embedding")), ("key2", ("embedding", "label")))]
    keyed = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", *keys)
    first = [F.first(c).alias(c) for c in ("label", "embedding")]
    entries = keyed.filter("key is not null").groupBy("key", "key2").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"), *first)
    entries = settled(entries.withColumn("id", F.monotonically_increasing_id()))
    lengths = [r[0] for r in entries.select(F.size("embedding")).distinct().collect()]
    found = rows.sparkSession.createDataFrame([], FOUND)
    for length in lengths:
        same = entries.filter(F.size("embedding") == length).select("id", "label", "copies", "embedding")
        found = found.unionByName(vector_links(same, min_cosine))
    found = settled(found)
    groups = connected_components(found.filter("links = 0").select("u", "v")).toDF("id", "group")
    links = found.groupBy(F.col("u").alias("id")).agg(F.sum("links").alias("links"))
    known = entries.select("key", "key2", "id", "least", "copies").join(links, "id", "left").join(groups, "id", "left")
    # Groups are named by their smallest vec_id; entries without links name themselves.
    names = known.filter("group is not null").groupBy("group").agg(F.min("least").alias("name"))
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    known = known.join(names, "group", "left").select("key", "key2", links.alias("n_links"), F.coalesce("name", "least").alias("group"))
    out = keyed.select("vec_id", "key", "key2").join(known, ["key", "key2"], "left")
    component = F.coalesce("group", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
