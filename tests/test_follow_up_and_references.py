"""Follow-up, credits, references and quotes against plain Python over the given tables and hand-made rows."""

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import median

import brute
import pytest
from conftest import tables
from pyspark.sql import functions as F

from freightlens.operators import contacts, roles
from freightlens.plans import queries as q

HOME = "haulmark.example"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return tables(request.param)


def with_addresses(df):
    return [r.asDict() for r in contacts.with_recipient_addresses(df, HOME).collect()]


# -- bursts and working time ---------------------------------------------------------


def working_minutes(start, end, workdays):
    total, day = 0.0, start.date()
    while day <= end.date():
        a, b = max(start, dt.datetime.combine(day, dt.time())), min(end, dt.datetime.combine(day + dt.timedelta(1), dt.time()))
        total += (b - a).total_seconds() / 60 if day in workdays else 0
        day += dt.timedelta(1)
    return total


# -- credits ---------------------------------------------------------------------------


def plain_credits(units):
    """``units``: (message, address) -> carriers."""
    share = {u: {c: 1 / len(cs) for c in cs} for u, cs in units.items()}
    for _ in range(20):
        weight = Counter()
        for (_, address), parts in share.items():
            for carrier, part in parts.items():
                weight[address, carrier] += part
        for (message, address), cs in units.items():
            total = sum(weight[address, c] for c in cs)
            share[message, address] = {c: weight[address, c] / total for c in cs}
    return {(*u, c): part for u, parts in share.items() for c, part in parts.items()}


# -- references ---------------------------------------------------------------------------


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_suggestions(tokens, lookup, numbers):
    out = {}
    for token, messages in tokens.items():
        near = sorted(k for k in lookup if one_edit(token, k))
        if near:
            loads = {lookup[k] for k in near}
            out[token] = (messages, near, loads.pop() if len(loads) == 1 else None, token in numbers)
    return out


def plain_phrase(text):
    return re.sub(r"\s+", " ", (text or "").upper()).strip()


def plain_mentions(rows, lookup):
    """``rows``: (message, subject, clean body, identifiers found)."""
    phrases = {k: plain_phrase(k) for k in lookup}
    phrases = {k: re.compile(rf"(?<![^\W_]){re.escape(p)}(?![^\W_])") for k, p in phrases.items() if len(p) >= 6 and re.search(r"\d", p)}
    found, ids = defaultdict(lambda: [False, False]), defaultdict(set)
    for message, subject, body, known in rows:
        ids[message] |= set(known)
        for place, text in enumerate((plain_phrase(subject), plain_phrase(body))):
            for k, pattern in phrases.items():
                if pattern.search(text):
                    found[message, k][place] = True
    return {(m, k): (lookup[k], *places, k not in ids[m]) for (m, k), places in found.items()}


# -- quotes -----------------------------------------------------------------------------------


def plain_new_text(rows):
    """``rows``: (thread, message, sent, received, raw body)."""
    picked = {}
    for thread, message, sent, received, body in rows:
        if thread is not None and sent is not None:
            key = (sent, received is None, received or sent, body is None, (body or "").encode())
            picked[thread, message] = min(picked.get((thread, message), (key, body)), (key, body), key=lambda x: x[0])
    words = {k: (key[0], brute.clean(body).split(" ") if brute.clean(body) else []) for k, (key, body) in picked.items()}
    seen = {}
    for (thread, _), (sent, ws) in words.items():
        for i in range(len(ws) - 9):
            run = (thread, *[w.lower() for w in ws[i : i + 10]])
            seen[run] = min(seen.get(run, sent), sent)
    out = {}
    for (thread, message), (sent, ws) in words.items():
        quoted = {j for i in range(len(ws) - 9) if seen[thread, *[w.lower() for w in ws[i : i + 10]]] < sent for j in range(i, i + 10)}
        new = " ".join(w for i, w in enumerate(ws) if i not in quoted)
        out[thread, message] = (len(ws), len(quoted), new, brute.ids_body(new))
    return out


# -- roles ---------------------------------------------------------------------------------------


def test_propagation_equals_plain_rounds(spark):
    edges = [("a", "d", 1), ("b", "d", 1), ("b", "m", 1), ("c", "m", 1), ("c", "d", 2), ("e", "d", 2), ("e", "m", 1), ("f", "m", 3)]
    certain, lean = {"a": 1.0, "e": -1.0}, {"b": 0.5, "f": -0.25}
    side = {x: certain.get(x, lean.get(x, 0.0)) for x in "abcefg"}
    for _ in range(5):
        trait = {t: sum(side[a] for a, *u in edges if tuple(u) == t) / (sum(tuple(u) == t for _, *u in edges) + 1) for t in {(k, n) for _, k, n in edges}}
        votes = {x: [trait[k, n] for a, k, n in edges if a == x] + ([lean[x]] if x in lean else []) for x in side}
        side = {x: certain.get(x, sum(v) / len(v) if v else 0.0) for x, v in votes.items()}
    frames = [spark.createDataFrame(list(d.items()), f"address string, {name} double") for d, name in ((certain, "side"), (lean, "lean"))]
    addresses = spark.createDataFrame([(x,) for x in side], "address string")
    got = roles.propagate_sides(addresses, spark.createDataFrame(edges, "address string, kind string, trait int"), *frames, rounds=5)
    assert {r.address: r.side for r in got.collect()} == pytest.approx(side)


def test_names_that_are_kept_back_are_found(spark):
    run = q.run_for(spark, tables("sf0.1"))
    sides = roles.party_sides(run.tables.parties, run.tables.party_types).cache()
    known = roles.address_roles(run.linked(False), run.crosswalk, sides, HOME).filter("certain").select("address", F.col("role").alias("true_role"))
    part = sides.filter(F.pmod(F.xxhash64("letters"), F.lit(3)) != 0)
    found = roles.address_roles(run.linked(False), run.crosswalk, part, HOME).join(known, "address").filter("not certain").collect()
    assert len(found) > 50
    assert sum(r.role == r.true_role for r in found) >= 0.9 * len(found)


def test_name_and_domain_letters_agree(spark):
    rows = [("Summit Haulers LLC  (old)", "a@summithaulers181.example"), ("ZÜRICH ROAD CARTAGE CO", "b@zrichroadcartage183.example"), ("Atlas Supply & Sons LLC", "c@Atlassupply94.example")]
    df = spark.createDataFrame(rows, "name string, address string")
    assert df.filter(roles.name_letters(F.col("name")) != roles.domain_letters(F.col("address"))).count() == 0
