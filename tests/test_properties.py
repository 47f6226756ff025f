"""Properties: partitioning and order independence, invariants, idempotence, empty inputs.

Rows are generated (made up) by hypothesis.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlens.functions import text as T
from freightlens.operators import contacts, crosswalk, linking, messages, threads
from freightlens.sources.tables import ORDER_TABLES, SCHEMAS

HOME = "haulmark.example"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

addresses = st.sampled_from(["a@c1.example", "b@c1.example", "A@C1.example", "ops@c2.example", "me@haulmark.example", "junk"])
dist_rows = st.lists(
    st.tuples(st.sampled_from(["T1", "T2", "T3"]), st.sampled_from(["N1", "N2", None]), st.lists(addresses, max_size=4)),
    max_size=40,
)


def _dist(spark, rows, parts):
    df = spark.createDataFrame(rows, "carrier_code string, carrier_name string, recipient array<string>").repartition(parts)
    df = contacts.with_recipient_addresses(df, HOME)
    return sorted((tuple(r) for r in contacts.contact_distribution(df, ["carrier_code"], "_addr").collect()), key=repr)


@SETTINGS
@given(rows=dist_rows, perm=st.randoms(use_true_random=False), parts=st.integers(1, 6))
def test_distribution_independent_of_order_and_partitioning(spark, rows, perm, parts):
    shuffled = list(rows)
    perm.shuffle(shuffled)
    assert _dist(spark, rows, 1) == _dist(spark, shuffled, parts)


@SETTINGS
@given(rows=dist_rows)
def test_distribution_invariants(spark, rows):
    for r in _dist(spark, rows, 2):
        _, _, addrs, pcts, total, unique = r
        assert pcts == sorted(pcts, reverse=True)
        assert abs(sum(pcts) - 100.0) <= 0.01 * len(pcts) + 1e-9
        assert unique == len(addrs) == len(set(addrs)) and total >= unique


@SETTINGS
@given(n=st.integers(0, 10**6), t=st.integers(1, 10**6))
def test_half_even_matches_integer_rule(spark, n, t):
    got = spark.range(1).select(T.half_even_pct(F.lit(n), F.lit(t)).alias("p")).first().p
    q, r = divmod(10000 * n, t)
    q += 1 if 2 * r > t or (2 * r == t and q % 2 == 1) else 0
    assert got == q / 100.0


@SETTINGS
@given(top=st.floats(0, 100), total=st.integers(0, 10**7))
def test_score_in_range(spark, top, total):
    s = spark.range(1).select(T.confidence_score(F.lit(top), F.lit(total)).alias("s")).first().s
    assert 0.0 <= s <= 100.0


thread_rows = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2", None]),
        st.sampled_from(["a@haulmark.example", "c@carrier.example", "A@HAULMARK.EXAMPLE"]),
        st.lists(st.sampled_from(["x@carrier.example", "b@haulmark.example", " "]), max_size=2),
        st.integers(0, 5),
    ),
    max_size=25,
)


@SETTINGS
@given(rows=thread_rows)
def test_first_response_cut_is_idempotent(spark, rows):
    base = dt.datetime(2025, 3, 3)
    data = [(c, f"m{i}", s, r, base + dt.timedelta(hours=h)) for i, (c, s, r, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "conversation_id string, message_id string, sender string, recipient array<string>, time_sent_utc timestamp_ntz")
    once = threads.until_first_response(df, HOME)
    twice = threads.until_first_response(once, HOME)
    assert sorted(r.message_id for r in once.collect()) == sorted(r.message_id for r in twice.collect())


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["m1", "m2", "m3"]), st.integers(0, 1), st.integers(0, 1), st.sampled_from(["a", "b", "c", None])), max_size=20))
def test_dedupe_keeps_the_least_row_of_each_message(spark, rows):
    base = dt.datetime(2025, 3, 3)
    data = [(m, base + dt.timedelta(hours=s), base + dt.timedelta(hours=r), t) for m, s, r, t in rows]
    df = spark.createDataFrame(data, "message_id string, time_sent_utc timestamp_ntz, time_received_utc timestamp_ntz, email_text string")
    hashed = df.withColumn("body_hash", messages.body_hash(F.col("email_text")))
    for c in ("conversation_id", "subject", "sender", "recipient"):
        hashed = hashed.withColumn(c, F.lit(None).cast("string"))
    got = linking.dedupe_messages(hashed.drop("email_text"), df)
    got = got.join(hashed.select("body_hash", "email_text").distinct(), got["body_hash"].eqNullSafe(hashed["body_hash"]), "left")
    found = {r.message_id: (r.time_sent_utc, r.time_received_utc, r.email_text) for r in got.collect()}
    least = {}
    for m, s, r, t in sorted(data, key=lambda x: (*x[:3], x[3] is None, x[3] or "")):
        least.setdefault(m, (s, r, t))
    assert found == least


def test_empty_inputs_give_empty_typed_outputs(spark):
    events = spark.createDataFrame([], SCHEMAS["message_events"])
    cal = spark.createDataFrame([], SCHEMAS["work_calendar"])
    ext = messages.extract_messages(events, cal)
    assert ext.count() == 0 and ext.columns == messages.EXTRACT_COLUMNS
    tables = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ORDER_TABLES}
    flat = crosswalk.build_crosswalk(tables)
    lookup = crosswalk.refnum_lookup(flat)
    assert flat.count() == 0 and lookup.count() == 0
    matched = linking.match_identifiers(linking.identified_messages(events, cal), lookup)
    linked = linking.propagate_thread_match(linking.dedupe_messages(matched, events))
    assert linked.count() == 0 and "load_numbers_final" in linked.columns
    dist = contacts.recipients_by_carrier(linked, HOME)
    assert dist.count() == 0 and dict(dist.dtypes)["percentages"] == "array<double>"
