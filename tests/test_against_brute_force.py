"""Text, linking and contact jobs against the row-by-row versions in ``brute``."""

import duckdb
import pytest
from conftest import tables
from support import TABLES, diff, norm, rows_of

import brute
from freightlens.plans import queries as q
from freightlens.plans import sql_equivalents as s

SCALES = ["sf0.01", "odd"]


def _dicts(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = [dict(zip(cols, r)) for r in cur.fetchall()]
    con.close()
    return out


_CACHE = {}


def inputs(root):
    if root not in _CACHE:
        events = _dicts(root, "SELECT * FROM message_events")
        lookup = {r["refnum"]: r for r in _dicts(root, s.REFNUM_LOOKUP_SQL)}
        flat = _dicts(root, s.LOAD_CROSSWALK_SQL)
        home = _dicts(root, s.EXTRACTED_MESSAGES_SQL)
        everyone = _dicts(root, s.EXTRACTED_MESSAGES_ALL_SENDERS_SQL)
        _CACHE[root] = (events, lookup, flat, home, everyone)
    return _CACHE[root]


def _cmp(df, expected_rows):
    got = rows_of(df)
    exp = sorted((norm(tuple(r)) for r in expected_rows), key=repr)
    assert got == exp, diff(got, exp)


@pytest.mark.parametrize("scale", SCALES)
def test_clean_message_bodies(spark, scale):
    root = tables(scale)
    events = inputs(root)[0]
    exp = [(e["message_id"], e["time_received_utc"], brute.clean(e["email_text"])) for e in events]
    _cmp(q.clean_message_bodies(spark, root), exp)


@pytest.mark.parametrize("scale", SCALES)
def test_strip_tags_fallback(spark, scale):
    root = tables(scale)
    events = inputs(root)[0]
    exp = [(e["message_id"], e["time_received_utc"], brute.strip_tags(e["email_text"])) for e in events]
    _cmp(q.strip_tags_fallback(spark, root), exp)


@pytest.mark.parametrize("scale", SCALES)
def test_message_identifiers(spark, scale):
    root = tables(scale)
    events = inputs(root)[0]
    exp = [
        (e["message_id"], e["time_received_utc"], brute.ids_subject(e["subject"]), brute.ids_body(brute.clean(e["email_text"])))
        for e in events
    ]
    _cmp(q.message_identifiers(spark, root), exp)


@pytest.mark.parametrize("scale", SCALES)
def test_link_messages_to_loads(spark, scale):
    root = tables(scale)
    _, lookup, _, home, _ = inputs(root)
    linked = brute.link(home, lookup)
    exp = [tuple(r[c] for c in q.LINK_COLUMNS) for r in linked]
    _cmp(q.link_messages_to_loads(spark, root), exp)


def _recipient_units(rows):
    return [(r["carrier_code"], r["carrier_name"], brute.recipient_addresses(r)) for r in rows if r["carrier_code"] is not None]


def _dist_rows(dist, keyed=False):
    out = []
    for k, d in dist.items():
        keys = list(k) if keyed else [k]
        out.append((*keys, d["carrier_name"], d["addresses"], d["percentages"], d["total"], d["unique_addresses"]))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_carrier_recipient_contacts(spark, scale):
    root = tables(scale)
    _, lookup, _, home, _ = inputs(root)
    rows = brute.drop_internal(brute.link(home, lookup))
    _cmp(q.carrier_recipient_contacts(spark, root), _dist_rows(brute.distribution(_recipient_units(rows))))


@pytest.mark.parametrize("scale", SCALES)
def test_carrier_sender_contacts(spark, scale):
    root = tables(scale)
    _, lookup, _, _, everyone = inputs(root)
    rows = [r for r in brute.drop_internal(brute.link(everyone, lookup)) if r["sender_is_home"] == 0]
    units = [(r["carrier_code"], r["carrier_name"], brute.sender_address(r)) for r in rows if r["carrier_code"] is not None]
    _cmp(q.carrier_sender_contacts(spark, root), _dist_rows(brute.distribution(units)))


@pytest.mark.parametrize("scale", SCALES)
def test_carrier_party_set_recipient_contacts(spark, scale):
    root = tables(scale)
    _, lookup, _, home, _ = inputs(root)
    rows = brute.drop_internal(brute.link(home, lookup))
    units = [
        ((r["carrier_code"], ",".join(sorted(r["party_codes_final"])) if r["party_codes_final"] else "NO_PARTYCODE"),
         r["carrier_name"], brute.recipient_addresses(r))
        for r in rows if r["carrier_code"] is not None
    ]
    _cmp(q.carrier_party_set_recipient_contacts(spark, root), _dist_rows(brute.distribution(units), keyed=True))


def _customer_dist(rows):
    cut = brute.first_response_cut(brute.drop_internal(rows))
    units = []
    for r in cut:
        if r["carrier_code"] is None:
            continue
        for p in sorted(set(r["party_codes_final"] or [])):
            units.append(((r["carrier_code"], p), r["carrier_name"], brute.recipient_addresses(r)))
    return brute.distribution(units)


@pytest.mark.parametrize("scale", SCALES)
def test_customer_carrier_contacts(spark, scale):
    root = tables(scale)
    _, lookup, _, home, _ = inputs(root)
    dist = _customer_dist(brute.link(home, lookup))
    _cmp(q.customer_carrier_contacts(spark, root), _dist_rows(dist, keyed=True))


@pytest.mark.parametrize("scale", SCALES)
def test_customer_automation_candidates(spark, scale):
    root = tables(scale)
    _, lookup, flat, home, _ = inputs(root)
    cands = brute.candidates(_customer_dist(brute.link(home, lookup)))
    names = {}
    for f in flat:
        if f["party_name"] is not None:
            names[f["party_code"]] = min(names.get(f["party_code"], f["party_name"]), f["party_name"])
    exp = [
        (k[0], d["carrier_name"], k[1], names.get(k[1]), d["top_address"], d["top_pct"], d["total"], d["confidence_score"], d["unique_addresses"])
        for k, d in cands.items()
    ]
    _cmp(q.customer_automation_candidates(spark, root), exp)


def _load_carriers(flat):
    best = {}
    for f in flat:
        k = brute._key_nulls_last(f["party_code"], f["carrier_code"], f["carrier_name"])
        cur = best.get(f["load_number"])
        if cur is None or k < cur[0]:
            best[f["load_number"]] = (k, f)
    return {str(ln): (v[1]["carrier_code"], v[1]["carrier_name"]) for ln, v in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_carrier_automation_candidates(spark, scale):
    root = tables(scale)
    _, lookup, flat, home, _ = inputs(root)
    rows = brute.link(home, lookup, dedupe=False, propagate=False)
    carriers = _load_carriers(flat)
    thread_carriers = {}
    for r in rows:
        for ln in r["load_numbers"]:
            c = carriers.get(ln)
            if c and c[0] is not None:
                key = (r["conversation_id"], c[0])
                thread_carriers[key] = min(thread_carriers.get(key, c[1]), c[1]) if c[1] is not None else thread_carriers.get(key)
    cut = brute.first_response_cut(brute.drop_internal(rows))
    picked = {}
    for r in cut:
        for c in r["carrier_codes"]:
            if (r["conversation_id"], c) not in thread_carriers:
                continue
            k = (brute._key_nulls_last(r["time_sent_utc"], r["time_received_utc"]), tuple(r["recipient"] or []))
            cur = picked.get((r["message_id"], c))
            if cur is None or k < cur[0]:
                picked[(r["message_id"], c)] = (k, r, thread_carriers[(r["conversation_id"], c)])
    units = [(c, name, brute.recipient_addresses(r)) for (m, c), (k, r, name) in picked.items()]
    cands = brute.candidates(brute.distribution(units))
    exp = [
        (k, d["carrier_name"], d["top_address"], d["top_pct"], d["total"], d["confidence_score"], d["unique_addresses"])
        for k, d in cands.items()
    ]
    _cmp(q.carrier_automation_candidates(spark, root), exp)
