"""Helpers for comparing Spark results with DuckDB results and hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

TABLES = (
    "message_events load_activity customer_orders order_parties reference_numbers parties "
    "party_types load_bookings workers branches work_calendar"
).split()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck(root: str, sql: str) -> tuple[list[str], list]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((norm(tuple(r)) for r in cur.fetchall()), key=repr)
    con.close()
    return cols, rows


def diff(a: list, b: list, limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark ({sum((ca - cb).values())}): {only_a}\nonly sql ({sum((cb - ca).values())}): {only_b}"
