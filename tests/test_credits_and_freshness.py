"""Load credits and rankings against plain Python, and tables that change between runs."""

import datetime as dt
import os
import uuid
from collections import defaultdict

import pytest
from conftest import tables
from pyspark.sql import functions as F

from freightlens.functions.text import parse_list
from freightlens.operators.models import readiness_model
from freightlens.plans import queries as q
from freightlens.sources.tables import SCHEMAS


def credits_by_hand(rows, flat):
    order = lambda v: (v is None, v or "")
    least = {}
    for r in flat:
        key = tuple(map(order, (r.party_code, r.carrier_code, r.carrier_name)))
        if str(r.load_number) not in least or key < least[str(r.load_number)][0]:
            least[str(r.load_number)] = key, (r.party_code, r.carrier_code, r.carrier_name)
    threads, named = defaultdict(set), set()
    for r in rows:
        threads[r.conversation_id] |= set(r.load_numbers)
        named |= {(r.message_id, r.conversation_id, n) for n in r.load_numbers}
    out, units = {}, []
    for r in rows:
        own = [n for n in threads[r.conversation_id] if not r.carrier_codes or least.get(n, (0, (None,) * 3))[1][1] in r.carrier_codes]
        units.append(max(1, len(own)))
        for n in own:
            key = r.message_id, r.conversation_id, n
            out[key] = (*least.get(n, (0, (None,) * 3))[1], key in named)
    return out, sum(units)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credits_equal_plain_python(spark, scale):
    run = q.run_for(spark, tables(scale))
    want, units = credits_by_hand(run.identified().collect(), run.crosswalk.collect())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in q.message_load_credits(spark, tables(scale)).collect()}
    assert got == want and len(got) > 0
    funnel = q.multi_load_filter_funnel(spark, tables(scale)).orderBy("stage_no").collect()
    assert [r.stage for r in funnel] == ["linked", "external_mail", "first_response", "with_carrier"]
    assert funnel[0].units == units
    assert all(a.units - b.units == b.removed >= 0 and a.messages >= b.messages for a, b in zip(funnel, funnel[1:], strict=False))


def test_rankings_are_ordered(spark):
    root = tables("sf0.01")
    for direction, job in (("recipient", q.carrier_recipient_contacts), ("sender", q.carrier_sender_contacts)):
        groups = [(-(r.percentages or [0])[0], -r.total, r.carrier_code) for r in job(spark, root).collect()]
        rows = q.contact_concentration_ranking(spark, root).filter(F.col("direction") == direction).orderBy("rank").collect()
        assert [(-r.top_pct, -r.total, r.carrier_code) for r in rows] == sorted(groups)
        assert [r["rank"] for r in rows] == list(range(1, len(groups) + 1))
    scores = sorted((-round(r.confidence_score, 4), r.carrier_code) for r in q.carrier_automation_candidates(spark, root).collect())[:20]
    top = q.top_automation_candidates(spark, root).orderBy("rank").collect()
    assert [(-round(r.confidence_score, 4), r.carrier_code) for r in top] == scores


def event(spark, **changes):
    schema = SCHEMAS["message_events"]
    row = dict.fromkeys(schema.names) | {"message_id": "<a@b>", "time_received_utc": dt.datetime(2025, 3, 1, 9, 0, 0, 100)} | changes
    return spark.createDataFrame([tuple(row[n] for n in schema.names)], schema)


def test_only_whole_arrays_of_strings_are_lists(spark):
    cases = {'["a"] tail': None, "[1,2]": None, "[oops": None, '["a", "b\\"]"]': ["a", 'b"]'], "[]": [], '["x",null]': ["x", None], "a@b": None, '["a",]': None}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", parse_list(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in got} == {t: [t] if p is None else p for t, p in cases.items()}


def test_readiness_columns_do_not_depend_on_the_labels(spark):
    columns = "carrier_code string, party_code string, addresses array<string>, percentages array<double>, total long, unique_addresses int"
    pairs = lambda pct: spark.createDataFrame([(f"T{i}", "C", ["a"], [p], 50, 1) for i, p in enumerate(pct)], columns)
    one, two = (readiness_model(pairs([90.0, 95.0]), pairs(late), pairs([90.0, 95.0]), 10, 70.0) for late in ([90.0, 91.0], [90.0, 10.0]))
    assert one.dtypes == two.dtypes
    assert {(r.readiness_score, r.ready) for r in one.collect()} == {(1.0, True)}
