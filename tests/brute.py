"""Row-by-row Python versions of the text, linking and contact jobs.

They follow the job definitions directly with Python's ``re`` and ``html``
modules over plain lists of dicts, as an independent check of the Spark plans
(different regex engine, no joins, no aggregation framework).
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict

HOME = "haulmark.example"
WS = re.compile(r"[^\S\x1c-\x1f]+")
ID_PATTERNS = [
    (r"\b\d{8,12}\b", 0),
    (r"\b[A-Z]{2,4}-?\d{6,10}\b", 0),
    (r"(?:REF(?:ERENCE)?)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:LOAD|LID)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:ORDER|ORD)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"(?:SHIPMENT|SHIP)[:\s#]*([A-Z0-9]{6,12})", 1),
    (r"\b(?:HMK|L)[:\-\s]?([A-Z0-9]+)\b", 1),
    (r"\b(\d{6,7})\b", 1),
    (r"#\s*(\d{6,12})\b", 1),
]
ADDRESS = re.compile(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b")
DISCLAIMERS = [
    r"This email.*?confidential.*?intended recipient.*?[\r\n]+",
    r"CONFIDENTIALITY NOTICE:.*?[\r\n]+",
    r"This message.*?confidential.*?[\r\n]+",
    r"If you are not the intended recipient.*?[\r\n]+",
    r"Please consider the environment before printing this email.*?[\r\n]+",
]


def clean(text):
    s = "" if text is None else text.replace("\n", "")
    s = re.sub(r"(?s)<!--.*?-->", "", s)
    s = re.sub(r"(?is)<(head|script|style)\b[^>]*>.*?</\1\s*>", "", s)
    s = re.sub(r"<[^>]*>", " ", s)
    s = html.unescape(s)
    s = re.sub(r"(?i)(?:^|(?<=[\r\n]))(?:From|To|Sent|Date|Subject|Cc|Bcc):[^\r\n]*", "", s)
    for p in DISCLAIMERS:
        s = re.sub("(?is)" + p, "", s)
    return WS.sub(" ", s).strip(" ")


def strip_tags(text):
    s = "" if text is None else text
    return WS.sub(" ", re.sub(r"<[^>]+>", " ", s)).strip(" ")


def _ids(text, skip_eighth):
    up = text.upper()
    out = set()
    for i, (p, g) in enumerate(ID_PATTERNS):
        if skip_eighth and i == 7:
            continue
        for m in re.finditer(p, up):
            out.add(m.group(g))
    return sorted(out)


def ids_subject(subject):
    return [] if subject is None else _ids(subject, False)


def ids_body(clean_text, limit=20):
    toks = [t for t in _ids(clean_text, True) if len(t) > 1 and not t.isalpha()]
    return toks[:limit]


def domain(x):
    i = x.find("@")
    return x[i + 1 :] if i >= 0 else x


def _key_nulls_last(*vals):
    return tuple((v is None, v if v is not None else "") for v in vals)


def link(rows, lookup, dedupe=True, propagate=True):
    """rows: extracted message dicts; lookup: refnum -> dict(load_number, party_code, carrier_code, carrier_name)."""
    if dedupe:
        best = {}
        for r in rows:
            k = _key_nulls_last(
                r["time_sent_utc"], r["time_received_utc"], r["email_text"], r["conversation_id"], r["subject"], r["sender"]
            ) + (tuple(r["recipient"] or ()),)
            cur = best.get(r["message_id"])
            if cur is None or k < cur[0]:
                best[r["message_id"]] = (k, r)
        rows = [v[1] for v in best.values()]
    out = []
    for r in rows:
        s_ids = ids_subject(r["subject"])
        b_ids = ids_body(clean(r["email_text"]))
        idents = sorted(set(s_ids) | set(b_ids))
        matched = [i for i in idents if i in lookup]
        hits = [lookup[i] for i in matched]
        cc = next((h["carrier_code"] for h in hits if h["carrier_code"] is not None), None)
        cn = next((h["carrier_name"] for h in hits if h["carrier_name"] is not None), None)
        in_s = any(i in s_ids for i in matched)
        in_b = any(i in b_ids for i in matched)
        o = dict(r)
        o.update(
            ids_subject=s_ids,
            ids_body=b_ids,
            identifiers=idents,
            matched_refnums=matched,
            load_numbers=sorted({h["load_number"] for h in hits if h["load_number"] is not None}),
            party_codes=sorted({h["party_code"] for h in hits if h["party_code"] is not None}),
            carrier_codes=sorted({h["carrier_code"] for h in hits if h["carrier_code"] is not None}),
            carrier_code=cc,
            carrier_name=cn,
            match_count=len(matched),
            match_source="both" if in_s and in_b else "subject" if in_s else "body" if in_b else None,
        )
        out.append(o)
    if propagate:
        first = {}
        for o in out:
            if not o["party_codes"]:
                continue
            k = _key_nulls_last(o["time_sent_utc"], o["message_id"])
            cur = first.get(o["conversation_id"])
            if cur is None or k < cur[0]:
                first[o["conversation_id"]] = (k, o)
        for o in out:
            f = first.get(o["conversation_id"])
            f = f[1] if f else None
            o["load_numbers_final"] = f["load_numbers"] if f else None
            o["party_codes_final"] = f["party_codes"] if f else None
            o["carrier_code_final"] = f["carrier_code"] if f else None
            o["carrier_name_final"] = f["carrier_name"] if f else None
    return out


def drop_internal(rows):
    def internal(r):
        f = r["recipient_is_home"] or []
        return r["sender_is_home"] == 1 and 1 in f and 0 not in f

    return [r for r in rows if not internal(r)]


def recipient_addresses(r):
    found = []
    for e in r["recipient"] or []:
        found.extend(m.group(0).lower() for m in ADDRESS.finditer(e))
    return [a for a in found if not a.endswith("@" + HOME)]


def sender_address(r):
    m = ADDRESS.search(r["sender"] or "")
    if not m:
        return []
    a = m.group(0).lower()
    return [] if a.endswith("@" + HOME) else [a]


def half_even(n, total):
    q, rem = divmod(10000 * n, total)
    if 2 * rem > total or (2 * rem == total and q % 2 == 1):
        q += 1
    return q / 100.0


def distribution(units):
    """units: iterable of (group_key, name, [addresses]) -> {key: dict}."""
    counts = defaultdict(Counter)
    names = {}
    for key, name, addrs in units:
        if name is not None:
            names[key] = name if key not in names or names[key] is None else min(names[key], name)
        else:
            names.setdefault(key, None)
        for a in addrs:
            counts[key][a] += 1
    out = {}
    for key, c in counts.items():
        if not c:
            continue
        total = sum(c.values())
        items = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))
        out[key] = dict(
            carrier_name=names.get(key),
            addresses=[a for a, _ in items],
            percentages=[half_even(n, total) for _, n in items],
            total=total,
            unique_addresses=len(items),
        )
    return out


def first_response_cut(rows):
    cut = {}
    for r in rows:
        ext = any(
            domain(x).strip().lower() not in ("", HOME) for x in (r["recipient"] or [])
        )
        if domain(r["sender"]) == HOME and ext:
            t = r["time_sent_utc"]
            if r["conversation_id"] not in cut or t < cut[r["conversation_id"]]:
                cut[r["conversation_id"]] = t
    return [r for r in rows if r["conversation_id"] in cut and r["time_sent_utc"] <= cut[r["conversation_id"]]]


def score(top_pct, total):
    return top_pct / 100 * min(total / 100, 1) * 100


def candidates(dist, min_total=10, min_pct=70.0, min_unique=1):
    out = {}
    for k, d in dist.items():
        top = d["percentages"][0] if d["percentages"] else 0.0
        if d["total"] >= min_total and top >= min_pct and d["unique_addresses"] >= min_unique:
            out[k] = dict(d, top_address=d["addresses"][0], top_pct=top, confidence_score=score(top, d["total"]))
    return out
