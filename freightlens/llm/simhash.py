"""Near-duplicate documents by SimHash, found with an anchor-point covering.

A document's fingerprint has a bit set where over half the hashes of its word
shingles (repeats included) have it set. Two fingerprints link when they differ in
at most ``max_distance`` bits, and linked documents form groups, also through others.

To find links without comparing everything, each 32-bit half of a fingerprint is
placed among anchors: the codewords of the perfect (31, 26) Hamming code over the
half's lower 31 bits. Every value lies within one bit of exactly one anchor, its
home (covering radius 1). Two fingerprints within ``max_distance`` differ by at most
``max_distance // 2`` bits in one of the halves, so the home anchor of one lies within
``1 + max_distance // 2`` bits of the other. Each fingerprint is therefore replicated
to all anchors within that distance, about 16 per half for a distance of 3, and every
anchor compares the fingerprints at home there with all that reached it. No link is lost.

Equal fingerprints are one node, whatever the number of documents. A task that compares
fingerprints keeps only a spanning forest of the links it finds, so a large group of near
copies costs a row per fingerprint and not one per pair. An anchor that is home to more than
``HOMES_PER_BLOCK`` fingerprints is compared in blocks of that size by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.frames import dealt_to_cells, free_name, settled
from freightlens.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
HALF_BITS = 31
HOMES_PER_BLOCK = 8192
PAIRS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit number.

    Letters A-Z are lower-cased; words are runs without ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words, or null, has fingerprint zero.
    """
    words = b"" if text is None else text.encode("utf-8", "surrogatepass").lower()
    words = words.split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    firsts, lasts = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        cuts = zip(firsts[at : at + SHINGLES_AT_ONCE], lasts[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in cuts], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _syndrome(pattern: np.ndarray) -> np.ndarray:
    """The Hamming syndrome: the exclusive or of the positions (from 1) of the set bits."""
    out = np.zeros(len(pattern), np.int64)
    for bit in range(HALF_BITS):
        out ^= ((pattern >> bit) & 1) * (bit + 1)
    return out


def _steps_to_anchors(radius: int) -> list[np.ndarray]:
    """By syndrome: the bit patterns that lead from a value to each anchor within ``radius``."""
    patterns = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(HALF_BITS), k)]
    patterns = np.array(patterns, np.int64)
    syndromes = _syndrome(patterns)
    return [patterns[syndromes == s] for s in range(HALF_BITS + 1)]


def anchors(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, anchor, home)`` of every anchor within ``radius`` bits of each fingerprint, in either half."""
    steps = _steps_to_anchors(radius)
    rows, found, homes = [], [], []
    for half in (0, 1):
        value = (fingerprints.astype(np.int64) >> (32 * half)) & ((1 << HALF_BITS) - 1)
        syndromes = _syndrome(value)
        for s, step in enumerate(steps):
            here = np.flatnonzero(syndromes == s)
            rows.append(np.repeat(here, len(step)))
            found.append(((value[here, None] ^ step) | (half << HALF_BITS)).ravel())
            homes.append(np.tile(np.bitwise_count(step) <= 1, len(here)))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(homes)


def _place(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, home, fingerprint) of each fingerprint's anchors."""
    for batch in batches:
        fp = batch.column(0).to_numpy(zero_copy_only=False)
        row, anchor, home = anchors(fp, radius)
        yield pa.record_batch([anchor, home, fp[row]], ["anchor", "home", "fingerprint"])


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per node, joining the same nodes as the edges ``a[i] - b[i]``."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[u], root[v]), np.maximum(root[u], root[v])
        if np.array_equal(low, high):
            break
        np.minimum.at(root, high, low)
        while not np.array_equal(root, up := root[root]):
            root = up
    leaf = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[leaf], nodes[root[leaf]]


def _link(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each (anchor, block), whose home rows come first."""
    last_key, homes = None, np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, block, home, fp = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        key = np.column_stack([anchor, block])
        # Groups are numbered within the batch; number 0 goes on with the last batch's last group.
        before = key[:1] if last_key is None else last_key
        number = np.cumsum(np.any(np.diff(key, axis=0, prepend=before) != 0, axis=1))
        home_number = np.concatenate([np.zeros(len(homes), np.int64), number[home]])
        homes = np.concatenate([homes, fp[home]])
        first, end = (np.searchsorted(home_number, number, side) for side in ("left", "right"))
        found = []
        for i, j in _runs(end - first):
            count = (end - first)[i:j]
            a = np.repeat(fp[i:j], count)
            b = homes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first[i:j], count)]
            near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a != b)
            if near.any():
                found.append(spanning_forest(a[near], b[near]))
        if found:
            u, v = spanning_forest(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield pa.record_batch([u, v], ["u", "v"])
        last_key, homes = key[-1:], homes[home_number == number[-1]]


def _runs(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows with about ``PAIRS_AT_ONCE`` pairs each."""
    total, at = np.cumsum(counts), 0
    while at < len(counts):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, "right")))
        yield at, end
        at = end


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (u, v) joining the same fingerprints as all links within ``max_distance`` bits.

    ``fingerprints`` has one long column without repeats.
    """
    schema = "anchor long, home boolean, fingerprint long"
    homes = fingerprints.mapInArrow(partial(_place, radius=1), schema)
    placed = fingerprints.mapInArrow(partial(_place, radius=1 + max_distance // 2), schema)
    dealt = dealt_to_cells(placed, homes, ["anchor"], "fingerprint", HOMES_PER_BLOCK)
    return dealt.select("anchor", "block", "home", "fingerprint").mapInArrow(partial(_link, max_distance=max_distance), "u long, v long")


def fingerprint_components(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(fingerprint, component)`` of the linked fingerprints; the others have no row."""
    links = settled(fingerprint_links(fingerprints.select("fingerprint").distinct(), max_distance))
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest doc_id of the group;
    a document without near copies is its own group. Repeated rows are copies of one another. Null
    and empty texts share fingerprint zero. A null doc_id is never a group's id unless all are null.
    """
    marked = settled(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    group = grouped(marked, max_distance)
    first = group.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = group.join(first, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def grouped(marked: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, component, first_id)`` for each distinct fingerprint of ``marked``."""
    distinct = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = fingerprint_components(distinct, max_distance)
    return distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, all columns as they were.

    The row with the smallest doc_id stays (null ids last), of several with that id the one with the
    smallest text hash. ``docs`` must give the same rows when read again.
    """
    text_hash, copies = free_name(docs, "text_hash"), free_name(docs, "copies")
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    marked = settled(docs.select("doc_id", hashed.alias("text_hash"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    group = grouped(marked, max_distance).select("fingerprint", "component")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    rows = marked.groupBy("fingerprint", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = rows.join(group, "fingerprint").groupBy("component").agg(F.min_by(F.struct("doc_id", "text_hash", "copies"), order).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"), F.col("kept.copies").alias(copies))
    left = docs.withColumn(text_hash, hashed)
    left = left.join(kept, left["doc_id"].eqNullSafe(kept["kept_id"]) & (left[text_hash] == kept["kept_hash"]))
    single = left.filter(F.col(copies) == 1).select(*docs.columns)
    repeated = left.filter(F.col(copies) > 1).dropDuplicates(["doc_id", text_hash]).select(*docs.columns)
    return single.unionByName(repeated)
