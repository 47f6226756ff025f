"""Pages allowed or blocked by url rules and, beyond them, by the company their hosts keep.

A rule names a host, with all its subdomains, and the beginning of a path; the longest fitting rule
decides. Hosts whose pages the rules mostly allow are trusted seeds, those whose pages they mostly
block are distrusted ones. Both spread over the links between hosts by personalised PageRank: trust
along the links, distrust against them, since a host that links to bad hosts is suspect. A page that
no rule fits is blocked if its host's distrust exceeds its trust. Every seed gives the same amount, however
many there are, so seeds that no links join to a host have no say in its verdict.

Links are counted per pair of hosts before anything is joined, so the size of the graph follows the
number of hosts that link to one another, not that of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.frames import settled
from freightlens.operators.common import with_row

#: (host, beginning of the path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
#: The spread ends when no host's trust or distrust changes by more than this part of it.
STILL = 1e-4
#: A link that names a host, from the slashes on; the scheme may be left out.
HOST_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?(//[^"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)``: links in ``pages`` (url, html) from one host to another."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(HOST_LINK), F.lit(1)))
    found = pages.select(host_of(F.col("url")).alias("source"), targets.alias("link")).select("source", host_of(F.concat(F.lit(":"), "link")).alias("target"))
    return found.filter("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``seeds`` has host, kind (``trust`` or ``distrust``) and weight; each kind's weights are scaled to one.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "links")
    )
    out = both.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    edges = settled(both.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all_links")).alias("part")))
    weights = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = settled(seeds.join(F.broadcast(weights), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("seed")))
    rank = seeds.select("kind", "host", F.col("seed").alias("score"), F.lit(0.0).alias("before"))
    moved = 1.0
    while moved > STILL:
        handed_on = (DAMPING * F.col("score") * F.col("part")).alias("score")
        passed = rank.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), handed_on, F.lit(0.0).alias("before"))
        again = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("score"), F.lit(0.0).alias("before"))
        last = rank.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        every = passed.unionByName(again).unionByName(last)
        rank = settled(every.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        change = F.abs(F.col("score") - F.col("before")) / F.greatest("score", "before")
        moved = rank.filter("score > 0 or before > 0").agg(F.max(change)).first()[0] or 0.0
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Verdict of every row of ``pages`` (page_id, url, html).

    Columns: page_id, host, path, rule (null if none fits) and verdict (``allow`` or ``block``). Null
    urls and urls without ``://`` have an empty host and path; without a rule they are allowed.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parsed.select("*", rule.alias("rule"), verdict.alias("by_rule"))
    share = lambda decision: F.count(F.when(F.col("by_rule") == decision, 1))
    counts = judged.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"), F.count(F.lit(1)).alias("pages"))
    kind = F.when(2 * F.col("allowed") > F.col("pages"), "trust").when(2 * F.col("blocked") > F.col("pages"), "distrust")
    seeds = counts.select("host", kind.alias("kind"), F.lit(1.0).alias("weight")).filter("kind is not null")
    # Shares of all trust and of all distrust, turned back into amounts.
    amounts = seeds.agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}ed") for kind in ("trust", "distrust")])
    spread = with_row(spread_trust(host_links(pages), seeds), amounts)
    suspect = spread.filter("distrust * distrusted > trust * trusted").select("host", F.lit("block").alias("by_links"))
    return judged.join(suspect, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_links", F.lit("allow")).alias("verdict")
    )
