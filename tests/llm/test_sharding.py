"""Shards against a plain search for the smallest largest shard."""

import random
from collections import defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from freightlens.llm import sharding

DOCS = "doc_id long, text string, size string, shard string"


def plain_least_capacity(sizes, shards):
    def needed(capacity):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        return used

    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if needed(middle) <= shards else (middle + 1, high)
    return low


def check(spark, rows, shards=8):
    docs = spark.createDataFrame([(i, t, "s", "h") for i, t in rows], DOCS)
    got = sharding.shard_documents(docs, shards).collect()
    assert sorted((r.doc_id is None, r.doc_id) for r in got) == sorted((i is None, i) for i, _ in rows)
    hashes = {r.text or "": r.h for r in docs.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).collect()}
    texts, groups, slots, of_text = dict(rows), defaultdict(int), defaultdict(list), defaultdict(set)
    filled = defaultdict(int)
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, crc32(text.encode()))
        groups[hashes[text]] += r.size
        filled[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(filled) <= set(range(shards))
    assert max(filled.values()) == plain_least_capacity([groups[h] for h in sorted(groups)], shards)


def test_largest_shard_is_as_small_as_possible(spark):
    rng = random.Random(1)
    rows = [(i, "é" * int(rng.paretovariate(0.8)) + str(rng.randrange(150))) for i in range(400)]
    check(spark, [*rows, (1000, None), (1001, ""), (1002, None)])


def test_very_common_text_and_few_rows(spark):
    check(spark, [(i, "the same text" if i % 3 else f"text {i}") for i in range(600)])
    check(spark, [(1, "a"), (2, "b")])
    check(spark, [(None, None)])


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).collect() == []
