"""Reports over linked messages against the same reports computed from the row-by-row linking."""

import statistics
from collections import Counter, defaultdict

import pytest
from conftest import tables
from support import norm
from test_against_brute_force import inputs

import brute
from freightlens.plans import queries as q

SCALES = ["sf0.01", "odd"]


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return norm(tuple(rows[0]))


def _pct(n, d):
    return None if d == 0 else 100.0 * n / d


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    root = tables(request.param)
    _, lookup, flat, home, everyone = inputs(root)
    linked = brute.link(home, lookup)
    rows = brute.link(home, lookup, dedupe=False, propagate=False)
    return root, lookup, flat, home, everyone, linked, rows


def test_match_rate(spark, case):
    root, *_, rows = case
    e = len(rows)
    m = sum(r["match_count"] > 0 for r in rows)
    src = Counter(r["match_source"] for r in rows)
    exp = (e, m, e - m, _pct(m, e), _pct(e - m, e), _pct(src["subject"], e), _pct(src["body"], e), _pct(src["both"], e), src["body"] + src["both"])
    assert _row(q.match_rate(spark, root)) == norm(exp)


def test_enrichment_summary(spark, case):
    root, *_, rows = case
    e = len(rows)
    src = Counter(r["match_source"] for r in rows)
    exp = (
        e,
        sum(bool(r["ids_subject"]) for r in rows),
        sum(bool(r["ids_body"]) for r in rows),
        sum(bool(r["identifiers"]) for r in rows),
        sum(r["match_count"] > 0 for r in rows),
        src["subject"], src["body"], src["both"],
        sum(len(r["load_numbers"]) for r in rows),
        sum(len(r["party_codes"]) for r in rows),
        sum(r["carrier_code"] is not None for r in rows),
        statistics.fmean(len(r["identifiers"]) for r in rows),
        statistics.fmean(r["match_count"] for r in rows),
    )
    assert _row(q.enrichment_summary(spark, root)) == norm(exp)


def test_propagation_gain(spark, case):
    root, *_, linked, _rows = case
    e = len(linked)
    b = sum(bool(r["party_codes"]) for r in linked)
    a = sum(bool(r["party_codes_final"]) for r in linked)
    customers = {c for r in linked for c in (r["party_codes_final"] or [])}
    loads = {x for r in linked for x in (r["load_numbers_final"] or [])}
    exp = (e, b, a, _pct(b, e), _pct(a, e), a - b, _pct(a, e) - _pct(b, e), e - a, len(customers), len(loads))
    assert _row(q.propagation_gain(spark, root)) == norm(exp)


def _funnel(linked):
    ext = brute.drop_internal(linked)
    cut = brute.first_response_cut(ext)
    with_c = [r for r in cut if r["party_codes_final"]]
    return ext, cut, with_c


def test_filter_funnel_and_retention(spark, case):
    root, *_, linked, _rows = case
    ext, cut, with_c = _funnel(linked)
    sizes = [len(linked), len(ext), len(cut), len(with_c)]
    exp = []
    for i, (name, n) in enumerate(zip(["linked", "external_mail", "first_response", "with_customer"], sizes)):
        prev = sizes[i - 1] if i else None
        removed = 0 if prev is None else prev - n
        exp.append((i + 1, name, n, removed, 0.0 if not prev else 100.0 * removed / prev))
    got = sorted(norm(tuple(r)) for r in q.filter_funnel(spark, root).collect())
    assert got == sorted(norm(x) for x in exp)
    t_before = {r["conversation_id"] for r in ext if r["conversation_id"] is not None}
    t_after = {r["conversation_id"] for r in cut if r["conversation_id"] is not None}
    exp_ret = (len(ext), len(cut), len(t_before), len(t_after), _pct(len(cut), len(ext)), _pct(len(t_after), len(t_before)))
    assert _row(q.first_response_retention(spark, root)) == norm(exp_ret)


def test_emails_per_thread(spark, case):
    root, *_, linked, _rows = case
    _, cut, _ = _funnel(linked)
    per = Counter(r["conversation_id"] for r in cut if r["conversation_id"] is not None)
    n = list(per.values())
    lo, hi = min(n), max(n)
    hist = [0] * 10
    for x in n:
        hist[0 if hi == lo else min((x - lo) * 10 // (hi - lo), 9)] += 1
    one = sum(x == 1 for x in n)
    exp = (len(n), statistics.fmean(n), lo, hi, _pct(one, len(n)), _pct(len(n) - one, len(n)), hist, one == len(n))
    assert _row(q.emails_per_thread(spark, root)) == norm(exp)


def test_multi_row_threads(spark, case):
    root, *_, linked, _rows = case
    per = Counter(r["conversation_id"] for r in linked if r["conversation_id"] is not None)
    multi = [c for c in per.values() if c > 1]
    exp = (len(multi), sum(multi), (sum(multi) / len(multi)) if multi else None)
    assert _row(q.multi_row_threads(spark, root)) == norm(exp)


def test_distribution_summaries(spark, case):
    root, *_, linked, _rows = case
    rows = brute.drop_internal(linked)
    dist = brute.distribution(
        (r["carrier_code"], r["carrier_name"], brute.recipient_addresses(r)) for r in rows if r["carrier_code"] is not None
    )
    assert _row(q.distribution_totals(spark, root)) == norm((len(dist), sum(d["total"] for d in dist.values())))
    ranked = sorted(dist.items(), key=lambda kv: (-kv[1]["total"], kv[0]))[:5]
    exp_top = [(k, d["carrier_name"], d["total"], i + 1) for i, (k, d) in enumerate(ranked)]
    got_top = sorted(norm(tuple(r)) for r in q.top_carriers_by_volume(spark, root).collect())
    assert got_top == sorted(norm(x) for x in exp_top)
    busiest_key, busiest = ranked[0]
    exp_busy = [(busiest_key, i + 1, a, p) for i, (a, p) in enumerate(zip(busiest["addresses"], busiest["percentages"])) if i < 10]
    assert sorted(norm(tuple(r)) for r in q.top_contacts_of_busiest(spark, root).collect()) == sorted(norm(x) for x in exp_busy)
    doms = Counter()
    for r in rows:
        if r["carrier_code"] is not None:
            for a in brute.recipient_addresses(r):
                doms[(r["carrier_code"], a.split("@", 1)[1])] += 1
    exp_doms = [(c, d, n) for (c, d), n in doms.items()]
    assert sorted(norm(tuple(r)) for r in q.carrier_external_domains(spark, root).collect()) == sorted(norm(x) for x in exp_doms)


def test_monthly_views(spark, case):
    root, *_, linked, _rows = case
    rows = [r for r in brute.drop_internal(linked) if r["carrier_code"] is not None]
    per = defaultdict(list)
    for r in rows:
        per[(r["carrier_code"], r["month_start"])].append(r)
    exp = []
    for (c, m), rs in per.items():
        wd = rs[0]["workdays"]
        exp.append((c, m, len(rs), wd, (len(rs) / wd) if wd else None))
    assert sorted(norm(tuple(r)) for r in q.carrier_monthly_outreach(spark, root).collect()) == sorted(norm(x) for x in exp)
    dist = brute.distribution(((r["carrier_code"], r["month_start"]), r["carrier_name"], brute.recipient_addresses(r)) for r in rows)
    exp_top = [(k[0], k[1], d["addresses"][0], d["percentages"][0], d["total"]) for k, d in dist.items()]
    assert sorted(norm(tuple(r)) for r in q.top_contact_by_month(spark, root).collect()) == sorted(norm(x) for x in exp_top)


def test_load_views(spark, case):
    root, lookup, flat, *_, linked, _rows = case
    per = defaultdict(list)
    for r in linked:
        for ld in set(r["load_numbers_final"] or []):
            per[ld].append(r)
    exp = [
        (ld, len(rs), len({r["conversation_id"] for r in rs if r["conversation_id"] is not None}),
         min(r["time_sent_utc"] for r in rs), max(r["time_sent_utc"] for r in rs))
        for ld, rs in per.items()
    ]
    assert sorted(norm(tuple(r)) for r in q.load_message_activity(spark, root).collect()) == sorted(norm(x) for x in exp)
    tokens = Counter(t for r in linked for t in r["identifiers"] if t not in r["matched_refnums"])
    assert sorted(norm(tuple(r)) for r in q.unmatched_identifier_tokens(spark, root).collect()) == sorted(norm(x) for x in tokens.items())
    mentioned = {x for r in linked for x in (r["load_numbers"] + (r["load_numbers_final"] or []))}
    loads = defaultdict(set)
    carriers = {}
    for f in flat:
        carriers[f["load_number"]] = f["carrier_code"]
        if f["party_code"] is not None:
            loads[f["load_number"]].add(f["party_code"])
    exp_nomail = [(ld, carriers[ld], sorted(loads[ld])) for ld in carriers if str(ld) not in mentioned]
    assert sorted(norm(tuple(r)) for r in q.crosswalk_loads_without_mail(spark, root).collect()) == sorted(norm(x) for x in exp_nomail)


def test_carrier_contact_changes(spark, case):
    root, *_, linked, _rows = case
    rows = [r for r in brute.drop_internal(linked) if r["carrier_code"] is not None]
    dist = brute.distribution(((r["carrier_code"], r["month_start"]), r["carrier_name"], brute.recipient_addresses(r)) for r in rows)
    per = defaultdict(list)
    for (c, m), d in dist.items():
        per[c].append((m, d["addresses"][0], d["percentages"][0]))
    exp = []
    for c, months in per.items():
        months.sort()
        for (pm, pa, pp), (m, a, p) in zip(months, months[1:]):
            if a != pa:
                exp.append((c, m, pm, pa, pp, a, p))
    got = sorted(norm(tuple(r)) for r in q.carrier_contact_changes(spark, root).collect())
    assert got == sorted(norm(x) for x in exp)


def test_worker_outreach_load(spark, case):
    import datetime as dt

    import duckdb

    from freightlens.plans import sql_equivalents as s

    root, *_, linked, _rows = case
    con = duckdb.connect()
    for t in ("workers", "branches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    staff = defaultdict(list)
    for login, addr in con.execute(f"SELECT login, email_address FROM ({s.WORKER_DIRECTORY_SQL}) WHERE email_address IS NOT NULL").fetchall():
        staff[addr.strip(" ").lower()].append(login)
    per = defaultdict(list)
    for r in brute.drop_internal(linked):
        for login in staff.get(r["sender"].strip(" ").lower(), []):
            d = r["time_sent_utc"].date()
            per[(login, d - dt.timedelta(days=d.weekday()))].append(r)
    exp = [
        (k[0], k[1], len(rs), len({r["conversation_id"] for r in rs if r["conversation_id"] is not None}),
         len({r["carrier_code"] for r in rs if r["carrier_code"] is not None}))
        for k, rs in per.items()
    ]
    got = sorted(norm(tuple(r)) for r in q.worker_outreach_load(spark, root).collect())
    assert got == sorted(norm(x) for x in exp)


def test_match_count_histogram(spark, case):
    root, *_, rows = case
    counts = [r["match_count"] for r in rows if r["match_count"] > 0]
    mean, most = statistics.fmean(counts), max(counts)
    expected = [(n, emails, mean, most) for n, emails in sorted(Counter(counts).items())[:10]]
    got = q.match_count_histogram(spark, root).collect()
    assert norm(sorted(map(tuple, got))) == norm(expected)


def test_thread_timeline(spark, case):
    root, _, _, home, *_ = case
    messages = defaultdict(set)
    for r in home:
        if r["conversation_id"] is not None:
            messages[r["conversation_id"]].add(r["message_id"])
    largest = min(messages, key=lambda c: (-len(messages[c]), c))
    rows = [r for r in home if r["conversation_id"] == largest]
    # Missing values come last.
    rows.sort(key=lambda r: [(r[c] is None, r[c] or "") for c in ("time_sent_utc", "message_id", "time_received_utc")])
    shown = ("message_id", "time_sent_utc", "sender")
    expected = [(i, *(r[c] for c in shown)) for i, r in enumerate(rows, start=1)]
    got = q.thread_timeline(spark, root).orderBy("position").collect()
    assert norm([(r["position"], *(r[c] for c in shown)) for r in got]) == norm(expected)
    assert q.thread_timeline(spark, root, "no such thread").count() == 0
