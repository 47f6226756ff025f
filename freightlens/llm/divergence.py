"""How far the sources of each language drift apart in the words that they use.

Every (lang, source) group gives each term of its language a share ``p`` in parts of a billion,
smoothed by one; two shares diverge by ``(p - q)**2 / q``, rounded down. Two groups are compared over
all terms of the language, also those that one or both of them never use.

The sums follow Gustavson's row-wise sparse product. Terms are the rows of an index that lists the
groups using each term. For every group, its terms are looked up there and what they add is scattered
into a dense accumulator with one place per other group, so the pairs of postings are never written
out. The accumulator holds only what differs from two groups that share no terms; that baseline follows
from how often each share occurs in a group, without looking at single terms.

Memory: a task counts words in a table of at most ``HELD_TERMS`` entries before it passes them on, and
works on a batch of index rows, each as long as the number of sources, in steps of ``STEP`` postings.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.frames import settled

PARTS = 1_000_000_000
#: Terms are runs of ASCII letters and characters beyond ASCII, with A-Z lower-cased.
LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
SPACED = bytes((b + 32 if 65 <= b <= 90 else b) if b in LETTERS else 32 for b in range(256))
SLICE = 1 << 20
HELD_TERMS = 300_000
STEP = 1 << 21


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists from about ``SLICE`` bytes each."""
    at = 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and SPACED[text[end]] != 32:
            end += 1
        yield text[at:end].translate(SPACED).split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in held.items():
            names = [pa.array([value] * len(times), pa.string()) for value in (lang, source)]
            numbers = [pa.array(list(times.values()), pa.int64()), pa.array([docs[t] for t in times], pa.int64())]
            yield pa.record_batch([*names, pa.array(list(times), pa.binary()).cast(pa.string()), *numbers], ["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        langs, sources = (batch.column(c).to_pylist() for c in ("lang", "source"))
        for group, text in zip(zip(langs, sources, strict=True), batch.column("text").cast(pa.binary()), strict=True):
            times, docs = held.setdefault(group, (Counter(), Counter()))
            seen = set()
            for part in terms(text.as_py()):
                times.update(part)
                seen.update(part)
            docs.update(seen)
        if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """Per (lang, source, term): occurrences ``n`` and the number of documents ``docs`` with the term."""
    found = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``count`` of ``total`` occurrences among ``terms`` terms."""
    parts = (count + 1).cast("decimal(38,0)") * PARTS
    return F.lit(1).cast("long") + F.call_function("div", parts, total + terms)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _diverge(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What shared terms add to the baseline of each pair of groups, from rows of the term index."""
    for batch in batches:
        rows = batch.column("postings")
        if not len(rows):
            continue
        ids, p, absent = (c.to_numpy(zero_copy_only=False) for c in rows.flatten().flatten())
        begin = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
        groups, group = np.unique(ids, return_inverse=True)
        zero = np.zeros(len(groups), np.int64)
        zero[group] = absent
        term = np.repeat(np.arange(len(rows)), np.diff(begin))
        order = np.argsort(group, kind="stable")
        for own, entries in enumerate(np.split(order, np.cumsum(np.bincount(group))[:-1])):
            sums = np.zeros(len(groups), np.int64)
            first, size = begin[term[entries]], np.diff(begin)[term[entries]]
            cuts = np.flatnonzero(np.diff(np.cumsum(size) // STEP)) + 1
            for part, start, length in zip(*(np.split(x, cuts) for x in (entries, first, size)), strict=True):
                # All postings of the part's terms, one after the other.
                found = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
                mine, peer = np.repeat(p[part], length), group[found]
                both = _diverge(mine, p[found]) - _diverge(mine, absent[found]) - _diverge(zero[own], p[found])
                np.add.at(sums, peer, both + _diverge(zero[own], absent[found]))
            met = np.flatnonzero(sums)
            yield pa.record_batch([np.full(len(met), groups[own]), groups[met], sums[met]], ["group", "peer", "value"])


def divergence_audit(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence of every source from its peers in the language, and the terms that set it apart.

    ``docs`` has lang, source and text; nulls count as '' and repeated rows as documents of their own. A
    language keeps the terms that occur in at least ``min_docs`` of its documents. Columns: lang, source,
    part, item, value, rank (from 1 in each group and part, by value and then item):

    * part 'pair': item is each other source of the language, value the divergence from it;
    * part 'term': item is each of the ``top_terms`` terms that the source uses most above their share in
      the language, value what they add to the divergence from the language.

    A language without such terms gives pairs of value 0; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = settled(term_counts(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).drop("docs")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = settled(counts.drop("docs").join(kept, ["lang", "term"]))

    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("own_terms"))
    groups = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0)
    groups = groups.withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))))
    groups = settled(groups.withColumn("id", F.monotonically_increasing_id()))

    shares = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    postings = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "absent")).alias("postings"))
    shared = postings.select("postings").mapInArrow(_scatter, "group long, peer long, value long")

    own, other = groups.alias("own"), groups.select("lang", *[F.col(c).alias(f"peer_{c}") for c in ("id", "source", "absent", "own_terms")])
    pairs = own.join(other, "lang").filter(F.col("id") != F.col("peer_id"))
    unused = F.col("terms") - F.col("own_terms") - F.col("peer_own_terms")
    neither = pairs.select(F.col("id").alias("group"), F.col("peer_id").alias("peer"), F.coalesce(unused * divergence(F.col("absent"), F.col("peer_absent")), F.lit(0)).alias("value"))
    # Few different shares occur in a group, so a group meets its peers once per share, not per term.
    steps = shares.groupBy("lang", "id", "p").agg(F.count(F.lit(1)).alias("times")).join(other, "lang").filter(F.col("id") != F.col("peer_id"))
    sides = F.array(
        F.struct(F.col("id").alias("group"), F.col("peer_id").alias("peer"), (F.col("times") * divergence(F.col("p"), F.col("peer_absent"))).alias("value")),
        F.struct(F.col("peer_id").alias("group"), F.col("id").alias("peer"), (F.col("times") * divergence(F.col("peer_absent"), F.col("p"))).alias("value")),
    )
    baseline = neither.unionByName(steps.select(F.inline(sides)))
    sums = baseline.unionByName(shared.filter(F.col("group") != F.col("peer"))).groupBy("group", "peer").agg(F.sum("value").alias("value"))
    named = sums.join(groups.select(F.col("id").alias("group"), "lang", "source"), "group").join(groups.select(F.col("id").alias("peer"), F.col("source").alias("item")), "peer")

    usual = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    apart = shares.withColumn("q", usual).filter(F.col("p") > F.col("q")).select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [df.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, df in (("pair", named), ("term", apart))]
    return ranked[0].select(columns).unionByName(ranked[1].filter(F.col("rank") <= top_terms).select(columns))
