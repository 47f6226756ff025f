"""Connected components of an edge list, on DataFrames.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014). Each round is two aggregations of a
per-node minimum and two joins that re-point every edge at that minimum, so:

* work per round is linear in the edge count; no node ever collects its
  neighbour list, and no pairs are formed inside a neighbourhood (a reference
  string shared by a million loads costs a million edges, not a trillion);
* the number of rounds is logarithmic in the number of nodes;
* each round's edge table is checkpointed to the shared checkpoint folder, so
  lineage stays short and a lost executor recomputes at most one round.

At convergence every component is a star around its least node id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    nbrs = directed.join(low, "u").select(F.col("v").alias("u"), "m")
    selves = low.select("u", "m")
    return nbrs.unionByName(selves).filter(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when the edges are disjoint stars: each leaf has one centre, no centre is a leaf.

    The rounds preserve connectivity, so once the edges form such stars each
    star is a whole component and its centre is the component's least node:
    the exact stopping condition.
    """
    centres = edges.select(F.col("v").alias("u")).distinct()
    if edges.select("u").join(centres, "u", "left_semi").limit(1).count() > 0:
        return False
    return edges.groupBy("u").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(u, v)`` of string node ids -> ``(node, component)``, component = least node id.

    Nodes only present as self-loops (u = v) are their own component.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node"))).distinct()
    current = edges.filter(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint()
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def refnum_ambiguity_components(flat: DataFrame) -> DataFrame:
    """Loads tied together, directly or transitively, by shared (upper-cased) reference strings."""
    from freightlens.operators.crosswalk import lookup_keys

    keys = lookup_keys(flat).filter(F.col("load_number").isNotNull())
    edges = keys.select(F.concat(F.lit("k:"), "refnum").alias("u"), F.concat(F.lit("l:"), F.col("load_number").cast("string")).alias("v"))
    loads = flat.filter(F.col("load_number").isNotNull()).select("load_number").distinct()
    load_nodes = loads.select(
        F.concat(F.lit("l:"), F.col("load_number").cast("string")).alias("u"),
        F.concat(F.lit("l:"), F.col("load_number").cast("string")).alias("v"),
    )
    comp = connected_components(edges.unionByName(load_nodes))
    per_load = comp.filter(F.col("node").startswith("l:")).select(
        F.substring("node", 3, 64).cast("long").alias("load_number"), "component"
    )
    sizes = per_load.groupBy("component").agg(
        F.min("load_number").alias("component_id"), F.count(F.lit(1)).alias("component_loads")
    )
    return per_load.join(sizes, "component").select("load_number", "component_id", "component_loads")


def shipment_case_components(linked: DataFrame) -> DataFrame:
    """Threads that share a load, directly or through other threads, form one case."""
    rows = linked.filter(F.col("conversation_id").isNotNull())
    t = F.concat(F.lit("t:"), F.col("conversation_id"))
    edges = rows.select(t.alias("u"), F.explode("load_numbers").alias("_l")).select(
        "u", F.concat(F.lit("l:"), F.col("_l")).alias("v")
    )
    selves = rows.select(t.alias("u"), t.alias("v"))
    comp = connected_components(edges.unionByName(selves))
    per_thread = comp.filter(F.col("node").startswith("t:")).select(
        F.expr("substring(node, 3)").alias("conversation_id"), "component"
    )
    sizes = per_thread.groupBy("component").agg(
        F.min("conversation_id").alias("case_id"), F.count(F.lit(1)).alias("case_threads")
    )
    return per_thread.join(sizes, "component").select("conversation_id", "case_id", "case_threads")
