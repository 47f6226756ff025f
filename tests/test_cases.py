"""Hand-written cases for text functions and relational rules.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.functions import text as T
from freightlens.operators import contacts, crosswalk, linking, messages, threads

HOME = "haulmark.example"


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


ID_CASES = [
    ("Load #: 123456789", ["123456789", "OAD"], ["123456789"]),
    ("ref# po100200", ["PO100200"], ["PO100200"]),
    ("ETA 1234567", ["1234567"], []),
    ("ETA # 1234567", ["1234567"], ["1234567"]),
    ("ABC-123456", ["123456", "ABC-123456"], ["ABC-123456"]),
    ("L-42", ["42"], ["42"]),
    ("L-7", ["7"], []),
    ("HMK 400000123", ["400000123"], ["400000123"]),
    ("Order 12345678901234", ["123456789012"], ["123456789012"]),
    ("Reference", ["ERENCE"], []),
    ("Shipment delayed", ["DELAYED"], []),
    ("Record 654321", ["654321"], ["654321"]),
    (None, [], []),
    ("", [], []),
]


@pytest.mark.parametrize("text,subject,body", ID_CASES)
def test_identifiers(spark, text, subject, body):
    assert one(spark, T.subject_identifiers, text) == subject
    assert one(spark, T.body_identifiers, text) == body


def test_body_identifiers_keep_twenty_smallest(spark):
    nums = [str(400000000 + i * 7) for i in range(25)]
    text = " ".join(reversed(nums))
    assert one(spark, T.subject_identifiers, text) == sorted(nums)
    assert one(spark, T.body_identifiers, text) == sorted(nums)[:20]


CLEAN_CASES = [
    (None, ""),
    ("<p>a</p><p>b</p>", "a b"),
    ("x<script>track(1)</script>y", "xy"),
    ("x<SCRIPT type='a'>t</p>(1)</script >y", "xy"),
    ("a&nbsp;&amp;&nbsp;b", "a & b"),
    ("caf&eacute; &#233; &#xE9;", "café é é"),
    ("Load\n123456", "Load123456"),
    ("<!-- note -->Hi<head><title>T</title></head>there", "Hithere"),
    ("Hi CONFIDENTIALITY NOTICE: x", "Hi CONFIDENTIALITY NOTICE: x"),
    ("Hi\rFrom: a@b.example\rLoad 1", "Hi Load 1"),
    ("Hi This email is confidential for the intended recipient only\r\nBye", "Hi Bye"),
    ("a  b​c", "a b​c"),
]


@pytest.mark.parametrize("raw,clean", CLEAN_CASES)
def test_clean_body(spark, raw, clean):
    assert one(spark, T.clean_body, raw) == clean


def test_disclaimer_needs_line_end(spark):
    assert one(spark, T.strip_disclaimers, "Hi CONFIDENTIALITY NOTICE: x\rBye") == "Hi Bye"


def test_strip_tags_keeps_script_text_and_entities(spark):
    assert one(spark, T.strip_tags, "<p>a</p><script>s()</script>&amp;<>") == "a s() &amp;<>"


def test_domains_and_flags(spark):
    rows = spark.createDataFrame([("a@Haulmark.Example",), ("a@eu.haulmark.example",), ("nobody",)], "s string")
    got = rows.select(T.domain_of(F.col("s")).alias("d"), T.home_flag(T.domain_of(F.col("s")), HOME).alias("f")).collect()
    assert [(r.d, r.f) for r in got] == [("Haulmark.Example", 1), ("eu.haulmark.example", 0), ("nobody", 0)]


def test_half_even_shares(spark):
    df = spark.createDataFrame([(31, 32), (1, 32), (1, 3), (2, 3), (1, 8)], "n long, t long")
    got = [r.p for r in df.select(T.half_even_pct(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [96.88, 3.12, 33.33, 66.67, 12.5]


def test_thresholds_and_score(spark):
    dist = spark.createDataFrame(
        [("A", ["x"], [70.0], 10, 1), ("B", ["x"], [100.0], 9, 1), ("C", ["x"], [80.0], 250, 1), ("D", ["x"], [69.99], 50, 1)],
        "carrier_code string, addresses array<string>, percentages array<double>, total long, unique_addresses int",
    )
    got = {r.carrier_code: r.confidence_score for r in contacts.select_candidates(dist).collect()}
    assert set(got) == {"A", "C"}
    assert got["A"] == pytest.approx(7.0) and got["C"] == pytest.approx(80.0)


def test_parse_list(spark):
    df = spark.createDataFrame([('["a", "b"]',), ("a",), ("[oops",), (None,)], "v string")
    assert [r.p for r in df.select(T.parse_list(F.col("v")).alias("p")).collect()] == [["a", "b"], ["a"], ["[oops"], None]


def test_party_set_key(spark):
    df = spark.createDataFrame([(["C2", "C1"],), ([],), (None,)], "v array<string>")
    assert [r.k for r in df.select(T.party_set_key(F.col("v")).alias("k")).collect()] == ["C1,C2", "NO_PARTYCODE", "NO_PARTYCODE"]


def test_drop_internal_only(spark):
    df = spark.createDataFrame(
        [(1, 1, [1]), (2, 1, [0, 1]), (3, 1, []), (4, 1, None), (5, 0, [1])],
        "id int, sender_is_home int, recipient_is_home array<int>",
    )
    assert sorted(r.id for r in threads.drop_internal_only(df).collect()) == [2, 3, 4, 5]


def _ts(h, m=0):
    return dt.datetime(2025, 3, 3, h, m)


def test_until_first_response(spark):
    rows = [
        ("t1", "m1", "c@carrier.example", ["ops@haulmark.example"], _ts(9)),
        ("t1", "m2", "a@haulmark.example", ["ops@carrier.example"], _ts(10)),
        ("t1", "m3", "b@haulmark.example", ["x@carrier.example"], _ts(10)),
        ("t1", "m4", "a@haulmark.example", ["ops@carrier.example"], _ts(11)),
        ("t2", "m5", "c@carrier.example", ["ops@haulmark.example"], _ts(9)),
        ("t3", "m6", "a@haulmark.example", ["b@haulmark.example", " "], _ts(9)),
    ]
    df = spark.createDataFrame(rows, "conversation_id string, message_id string, sender string, recipient array<string>, time_sent_utc timestamp_ntz")
    assert sorted(r.message_id for r in threads.until_first_response(df, HOME).collect()) == ["m1", "m2", "m3"]


def test_thread_filter_drops_single_message_threads(spark):
    rows = [("t1", "m1", ["a@x.example"]), ("t1", "m2", []), ("t2", "m3", ["a@x.example"]), ("t2", "m4", ["b@x.example"]), (None, "m5", ["c@x.example"]), (None, "m6", ["c@x.example"])]
    df = spark.createDataFrame(rows, "conversation_id string, message_id string, recipients array<string>")
    kept = messages.multi_message_threads(messages.drop_empty_recipients(df))
    assert sorted(r.message_id for r in kept.collect()) == ["m3", "m4", "m5", "m6"]


def test_lookup_collision_takes_greatest_group(spark):
    flat = spark.createDataFrame(
        [(9, "C1", "n", "po1", "T1", "A"), (10, "C2", "n", "PO1", "T2", "B"), (10, None, "n", "x", "T2", "B"), (10, "C2", "n", "x", "T2", "B")],
        "load_number long, party_code string, party_name string, refnum string, carrier_code string, carrier_name string",
    )
    got = {r.refnum: (r.load_number, r.party_code) for r in crosswalk.refnum_lookup(flat).collect()}
    assert got["PO1"] == ("10", "C2")
    assert got["X"] == ("10", None)


def test_propagation_takes_thread_first_customer_match(spark):
    rows = [
        ("t", "m1", _ts(9), ["1"], ["C1"], "T1", "A"),
        ("t", "m2", _ts(10), ["2"], ["C2"], "T2", "B"),
        ("t", "m3", _ts(11), [], [], None, None),
        (None, "m4", _ts(9), ["4"], ["C4"], "T4", "D"),
        (None, "m5", _ts(8), [], [], None, None),
        ("u", "m6", _ts(8), [], [], None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "conversation_id string, message_id string, time_sent_utc timestamp_ntz, load_numbers array<string>, party_codes array<string>, carrier_code string, carrier_name string",
    )
    got = {r.message_id: (r.load_numbers_final, r.party_codes_final) for r in linking.propagate_thread_match(df).collect()}
    assert got["m1"] == got["m2"] == got["m3"] == (["1"], ["C1"])
    # Null conversation ids form one thread.
    assert got["m4"] == got["m5"] == (["4"], ["C4"])
    assert got["m6"] == (None, None)


def test_match_source_and_counts(spark):
    lookup = spark.createDataFrame(
        [("400000001", "400000001", "C1", "T1", "A"), ("400000002", "400000002", "C2", None, None)],
        "refnum string, load_number string, party_code string, carrier_code string, carrier_name string",
    )
    rows = spark.createDataFrame(
        [("m1", ["400000001"], ["400000002"]), ("m2", ["X"], []), ("m3", ["400000002"], ["400000002"])],
        "message_id string, ids_subject array<string>, ids_body array<string>",
    )
    got = {r.message_id: r for r in linking.match_identifiers(rows, lookup).collect()}
    assert (got["m1"].match_count, got["m1"].match_source, got["m1"].carrier_code) == (2, "both", "T1")
    assert (got["m2"].match_count, got["m2"].match_source, got["m2"].load_numbers) == (0, None, [])
    assert (got["m3"].match_source, got["m3"].carrier_code) == ("both", None)


def test_distribution_order_and_totals(spark):
    rows = spark.createDataFrame(
        [("T1", "A", ["x@c.example"] * 31 + ["y@c.example"]), ("T1", "B", []), ("T2", "C", [])],
        "carrier_code string, carrier_name string, _addr array<string>",
    )
    d = {r.carrier_code: r for r in contacts.contact_distribution(rows, ["carrier_code"], "_addr").collect()}
    assert set(d) == {"T1"}
    assert (d["T1"].addresses, d["T1"].percentages, d["T1"].total, d["T1"].unique_addresses, d["T1"].carrier_name) == (
        ["x@c.example", "y@c.example"], [96.88, 3.12], 32, 2, "A",
    )


def test_external_addresses_keep_case_variants_separately(spark):
    got = one(spark, lambda c: T.external_addresses(c, HOME), ["Ops@C.example ", "ops@c.example", "me@haulmark.example", "none"], "v array<string>")
    assert got == ["ops@c.example", "ops@c.example"]


def test_thread_numbering_when_one_thread_dominates(spark):
    base = dt.datetime(2025, 3, 3)
    rows = [("hot", f"m{i:04d}", base + dt.timedelta(minutes=i % 50), base) for i in range(400)]
    rows += [("small", "a", base, base), ("small", "b", base, base), (None, "z", None, base)]
    df = spark.createDataFrame(rows, "conversation_id string, message_id string, time_sent_utc timestamp_ntz, time_received_utc timestamp_ntz")
    out = threads.number_thread_messages(df, partitions=8)
    hot = sorted((r.time_sent_utc, r.message_id, r.position) for r in out.filter(F.col("conversation_id") == "hot").collect())
    assert [p for _, _, p in hot] == list(range(1, 401))
    small = {r.message_id: r.position for r in out.filter(F.col("conversation_id") == "small").collect()}
    assert small == {"a": 1, "b": 2}
    assert out.filter(F.col("conversation_id").isNull()).first().position == 1


def test_connected_components_on_hard_shapes(spark):
    from freightlens.operators.components import connected_components

    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    edges += [("h", f"s{i:03d}") for i in range(200)]  # a hub with many spokes
    edges += [("x1", "y"), ("x2", "y"), ("y", "z0")]  # stars sharing a leaf
    edges += [("solo", "solo")]  # an isolated node
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got[f"c{i:03d}"] for i in range(61)} == {"c000"}
    assert {got[f"s{i:03d}"] for i in range(200)} | {got["h"]} == {"h"}
    assert {got["x1"], got["x2"], got["y"], got["z0"]} == {"x1"}
    assert got["solo"] == "solo"


def test_results_do_not_depend_on_the_session_time_zone(spark):
    import os

    from freightlens.plans.run import TrackingRun

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = TrackingRun(spark, root)
        a = (utc.extract().count(), utc.crosswalk.count())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = TrackingRun(spark, root)
        b = (la.extract().count(), la.crosswalk.count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b


def test_inventory_helpers(spark):
    from freightlens.config import DEFAULT_CONFIG

    df = spark.createDataFrame(
        [("m1", ["a@x.example", "b@x.example"], 1, 2), ("m2", [], 0, 0), ("m3", None, 1, 1)],
        "message_id string, recipients array<string>, sender_is_home int, match_count int",
    )
    assert [r.recipient for r in messages.explode_recipients(df).collect()] == ["a@x.example", "b@x.example"]
    assert [r.message_id for r in threads.find_by_key(df, "message_id", ["m2", "zz"]).collect()] == ["m2"]
    assert sorted(r.message_id for r in threads.filter_by_match(df, True).collect()) == ["m1", "m3"]
    assert [r.message_id for r in threads.filter_by_match(df, False).collect()] == ["m2"]
    assert [r.message_id for r in threads.filter_by_sender_side(df, home=False).collect()] == ["m2"]

    lookup = spark.createDataFrame(
        [("400000001", "400000001", "C1", "T1", "A"), ("400000002", "400000002", "C1", "T2", "B")],
        "refnum string, load_number string, party_code string, carrier_code string, carrier_name string",
    )
    msgs = spark.createDataFrame(
        [("m1", "Load 400000001", "<p>also 400000002</p>")], "message_id string, subject string, email_text string"
    )
    r = linking.link_all_carriers(msgs, lookup, DEFAULT_CONFIG).first()
    assert (r.carrier_codes, r.carrier_code, r.match_source) == (["T1", "T2"], "T1", "both")

    flat = spark.createDataFrame(
        [(1, "C1", "n", "a", "T1", "X"), (1, "C1", "n", "b", "T1", "X"), (1, None, None, None, "T1", "X")],
        "load_number long, party_code string, party_name string, refnum string, carrier_code string, carrier_name string",
    )
    got = sorted((r.party_code or "", r.refnums) for r in crosswalk.group_crosswalk(flat).collect())
    assert got == [("", []), ("C1", ["a", "b"])]
