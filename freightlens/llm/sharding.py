"""Shards of nearly equal size that never separate equal texts.

Documents with the same text form one group. The groups stand in the order of their texts' hashes,
and each shard takes a run of neighbouring groups. The cuts make the largest shard as small as
possible (a minimax contiguous partition): a search narrows down the smallest capacity with which
filling one shard after the other gets all groups into the given number of shards.

Only sums are held per group: running totals are taken within fixed ranges of the hash and then
joined with the ranges' own totals. Each round of the search tries ``PROBES`` capacities at once,
so it divides the interval by ``PROBES + 1`` where a plain binary search halves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.frames import settled

#: Ranges of the text hash, as a power of two.
RANGE_BITS = 12
#: Parts that a group's documents are numbered in, so that a very common text spreads over tasks.
PARTS = 256
PROBES = 31


def _text(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def _reach(groups: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity: the running total at which each shard ends when filled greedily."""
    ends = [[] for _ in capacities]
    at = [0] * len(capacities)
    for _ in range(shards):
        furthest = [F.max(F.when(F.col("end") <= a + c, F.col("end"))) for a, c in zip(at, capacities, strict=True)]
        row = groups.agg(*[f.alias(f"c{i}") for i, f in enumerate(furthest)]).first()
        at = [max(a, r or 0) for a, r in zip(at, row, strict=True)]
        for e, a in zip(ends, at, strict=True):
            e.append(a)
    return ends


def shard_ends(groups: DataFrame, shards: int) -> list[int]:
    """Running totals at which the shards end, for the smallest possible largest shard.

    ``groups`` has the size of each group and the running total ``end`` that includes it.
    """
    total, largest = groups.agg(F.max("end"), F.max("size")).first()
    if not total:
        return [0] * shards
    # Less than low - 1 never suffices; high always does, as every shard but the last gets its share.
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    best = None
    while best is None or low < high:
        step = max(1, -(-(high - low) // (PROBES + 1)))
        tried = sorted({min(low + i * step, high) for i in range(PROBES + 2)})
        ends = _reach(groups, tried, shards)
        first = next(i for i, e in enumerate(ends) if e[-1] == total)
        best, high = ends[first], tried[first]
        low = tried[first - 1] + 1 if first else high
    return best


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of every row of ``docs`` (doc_id, text).

    A row's size is its text's UTF-8 bytes plus one; null counts as an empty text. Columns: doc_id,
    size, text_crc32, shard (from 0), slot (the row's place in its shard, without gaps from 0).
    """
    rows = settled(
        docs.select(
            "doc_id",
            (F.octet_length(_text()) + 1).cast("long").alias("size"),
            F.crc32(_text()).alias("text_crc32"),
            F.xxhash64(_text()).alias("text_hash"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
        )
    )
    parts = rows.groupBy("text_hash", "part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    span = F.shiftright("text_hash", 64 - RANGE_BITS).alias("span")
    groups = settled(parts.groupBy("text_hash").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).select("*", span))
    # One row per range: at most 2 ** RANGE_BITS.
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = groups.groupBy("span").agg(F.sum("size").alias("span_size"), F.sum("rows").alias("span_rows"))
    spans = spans.select("span", *[F.coalesce(F.sum(f"span_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("size", "rows")])
    running = Window.partitionBy("span").orderBy("text_hash")
    placed = groups.join(F.broadcast(spans), "span").select(
        "text_hash",
        "size",
        (F.col("size_before") + F.sum("size").over(running)).alias("end"),
        (F.col("rows_before") + F.sum("rows").over(running) - F.col("rows")).alias("row"),
    )
    placed = settled(placed)
    shard = sum((F.when(F.col("end") > e, 1).otherwise(0) for e in shard_ends(placed, shards)[:-1]), F.lit(0))
    placed = placed.select("text_hash", "row", shard.cast("int").alias("shard"))
    first_rows = {r.shard: r.row for r in placed.groupBy("shard").agg(F.min("row").alias("row")).collect()}
    first_row = F.coalesce(*[F.when(F.col("shard") == s, F.lit(r)) for s, r in first_rows.items()], F.lit(0))
    earlier = Window.partitionBy("text_hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("text_hash", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("part_row"))
    starts = starts.join(placed, "text_hash").select("text_hash", "part", "shard", (F.col("row") - first_row + F.col("part_row")).alias("start"))
    within = Window.partitionBy("text_hash", "part").orderBy("doc_id")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["text_hash", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
