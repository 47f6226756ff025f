"""Linking messages to loads through shipment identifiers.

Bodies are read and cleaned once, right behind the scan: identifiers and a hash
take their place, so no later shuffle or sort carries a body. Matching depends only on a row's two identifier lists, so it is computed once
per distinct ``(ids_subject, ids_body)`` pair rather than per row:

1. project the identifier pair of every row (a narrow step after cleaning);
2. explode the *distinct* pairs into (pair, identifier) rows and inner-join
   the lookup on the identifier (an equi-join; unmatched tokens drop out);
3. aggregate per pair, then left-join the per-pair result back.

Template mail that repeats the same identifiers collapses to one pair before
the join, and the bodies never travel through the match shuffle. The lookup
grows with the order book, so it is not forced into a broadcast; adaptive
execution broadcasts the per-pair result when it is small at run time and
splits skewed partitions of the row side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.functions.text import body_identifiers, clean_body, domain_of, home_flag, nulls_last, subject_identifiers
from freightlens.operators.common import least_row_per_key, null_safe_join, spread
from freightlens.operators.messages import body_hash, described_messages, several_messages, tracking_mail


def _empty():
    return F.array().cast("array<string>")


def clean_bodies(df: DataFrame, column: str = "email_text", keep_newlines: bool = False) -> DataFrame:
    """Adds ``email_text_clean``: the body as plain text (see :func:`clean_body`)."""
    return df.withColumn("email_text_clean", clean_body(F.col(column), keep_newlines))


def add_identifiers(df: DataFrame, config: TrackingConfig = DEFAULT_CONFIG, clean_col: str = "email_text_clean") -> DataFrame:
    """Adds ``ids_subject`` and ``ids_body``; cleans the body first when needed."""
    if clean_col not in df.columns:
        df = clean_bodies(df)
    return df.withColumn("ids_subject", subject_identifiers(F.col("subject"), config.id_prefixes)).withColumn(
        "ids_body", body_identifiers(F.col(clean_col), config.id_prefixes, config.body_id_limit)
    )


def match_identifiers(df: DataFrame, lookup: DataFrame, use_body: bool = True) -> DataFrame:
    """Match each row's identifiers against the lookup.

    Adds identifiers, matched_refnums, load_numbers, party_codes, carrier_code,
    carrier_name (each from the smallest matched id having it), carrier_codes and
    carrier_names (all non-null values), match_count and match_source.
    """
    body = F.col("ids_body") if use_body else _empty()
    keyed = df.withColumn("_ids", F.struct(F.col("ids_subject").alias("s"), body.alias("b")))
    pairs = keyed.select("_ids").distinct()
    tokens = pairs.select("_ids", F.explode(F.array_distinct(F.concat("_ids.s", "_ids.b"))).alias("refnum"))
    hits = tokens.join(lookup, "refnum")

    def first_with(col: str):
        return F.min(F.when(F.col(col).isNotNull(), F.struct(F.col("refnum"), F.col(col).alias("v"))))["v"]

    per_pair = hits.groupBy("_ids").agg(
        F.array_sort(F.collect_list("refnum")).alias("matched_refnums"),
        F.array_sort(F.collect_set("load_number")).alias("load_numbers"),
        F.array_sort(F.collect_set("party_code")).alias("party_codes"),
        first_with("carrier_code").alias("carrier_code"),
        first_with("carrier_name").alias("carrier_name"),
        F.array_sort(F.collect_set("carrier_code")).alias("carrier_codes"),
        F.array_sort(F.collect_set("carrier_name")).alias("carrier_names"),
        F.max(F.array_contains(F.col("_ids.s"), F.col("refnum"))).alias("_in_subject"),
        F.max(F.array_contains(F.col("_ids.b"), F.col("refnum"))).alias("_in_body"),
    )
    # Rows without any identifier cannot match; they bypass the join, so their
    # shared (empty) key never becomes one hot shuffle partition.
    has_ids = F.size(F.concat(F.col("ids_subject"), body)) > 0
    empty = per_pair.limit(0).drop("_ids")
    out = keyed.filter(has_ids).join(per_pair, "_ids", "left").unionByName(
        keyed.filter(~has_ids).select(
            *keyed.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema.fields]
        )
    )
    in_s = F.coalesce(F.col("_in_subject"), F.lit(False))
    in_b = F.coalesce(F.col("_in_body"), F.lit(False))
    return (
        out.withColumn("identifiers", F.array_sort(F.array_distinct(F.concat("ids_subject", body))))
        .withColumn("matched_refnums", F.coalesce("matched_refnums", _empty()))
        .withColumn("load_numbers", F.coalesce("load_numbers", _empty()))
        .withColumn("party_codes", F.coalesce("party_codes", _empty()))
        .withColumn("carrier_codes", F.coalesce("carrier_codes", _empty()))
        .withColumn("carrier_names", F.coalesce("carrier_names", _empty()))
        .withColumn("match_count", F.size("matched_refnums").cast("int"))
        .withColumn(
            "match_source",
            F.when(in_s & in_b, "both").when(in_s, "subject").when(in_b, "body"),
        )
        .drop("_ids", "_in_subject", "_in_body")
    )


def identified_messages(
    events: DataFrame, calendar: DataFrame, config: TrackingConfig = DEFAULT_CONFIG, home: bool | None = None
) -> DataFrame:
    """Extracted tracking mail with ``ids_subject``, ``ids_body`` and ``body_hash`` instead of the body.

    ``home`` keeps the mail of one side (True: sent from home). Only bodies of that side are cleaned; which threads
    have several messages is told from the mail of both.
    """
    mail = tracking_mail(events, config)
    wanted = mail if home is None else mail.filter(home_flag(domain_of(F.col("sender")), config.home_domain) == int(home))
    rows = add_identifiers(spread(wanted), config).withColumn("body_hash", body_hash(F.col("email_text")))
    rows = several_messages(rows.drop("email_text", "email_text_clean"), mail)
    return described_messages(rows, calendar, config, carried=("ids_subject", "ids_body"))


def dedupe_messages(df: DataFrame, bodies: DataFrame) -> DataFrame:
    """One row per message_id: the least by (time_sent_utc, time_received_utc, email_text), nulls last.

    Copies tied on all three are ordered further by thread, subject, sender and
    recipients, so the pick never depends on partitioning. ``df`` has a
    ``body_hash``; only if messages have different bodies at the same two times
    are those texts looked up in ``bodies`` (message_id, email_text).
    """
    versions = F.min("body_hash") != F.max("body_hash")
    tied = df.groupBy("message_id", "time_sent_utc", "time_received_utc").agg(versions.alias("_tied")).filter("_tied")
    if tied.isEmpty():
        rows = df.withColumn("_text", F.lit(None).cast("string"))
    else:
        wanted = null_safe_join(bodies.select("message_id", "email_text"), tied.select("message_id").distinct(), "message_id", "left_semi")
        texts = wanted.groupBy(body_hash(F.col("email_text")).alias("body_hash")).agg(F.any_value("email_text").alias("_text"))
        rows = df.join(texts, "body_hash", "left")
    order = ["time_sent_utc", "time_received_utc", "_no_body", "_text", "conversation_id", "subject", "sender", "recipient"]
    rows = rows.withColumn("_no_body", F.col("body_hash").isNull())
    return least_row_per_key(rows, ["message_id"], [F.col(c) for c in order]).select(*df.columns)


def first_match_per_thread(df: DataFrame) -> DataFrame:
    """Per thread, the loads, customers and carrier of its least row (by send time, id) with a customer.

    Null conversation ids form one thread.
    """
    order = nulls_last(F.col("time_sent_utc"), F.col("message_id"))
    payload = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.col("load_numbers").alias("load_numbers_final"),
        F.col("party_codes").alias("party_codes_final"),
        F.col("carrier_code").alias("carrier_code_final"),
        F.col("carrier_name").alias("carrier_name_final"),
    )
    firsts = df.filter(F.size("party_codes") > 0).groupBy("conversation_id").agg(F.min(payload).alias("_f"))
    return firsts.select(
        "conversation_id",
        *[F.col("_f")[c].alias(c) for c in ("load_numbers_final", "party_codes_final", "carrier_code_final", "carrier_name_final")],
    )


def propagate_thread_match(df: DataFrame) -> DataFrame:
    """Give every message of a thread the thread's first customer match as ``*_final``."""
    return null_safe_join(df, first_match_per_thread(df), "conversation_id")


def link_by_subject(messages: DataFrame, lookup: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row matched on its subject identifiers only (row count kept)."""
    rows = messages.withColumn("ids_subject", subject_identifiers(F.col("subject"), config.id_prefixes)).withColumn(
        "ids_body", _empty()
    )
    return match_identifiers(rows, lookup, use_body=False)


def link_by_subject_and_body(
    messages: DataFrame, lookup: DataFrame, config: TrackingConfig = DEFAULT_CONFIG, body_column: str = "email_text"
) -> DataFrame:
    """Every row matched on the union of subject and cleaned-body identifiers, with the match source."""
    return match_identifiers(add_identifiers(clean_bodies(messages, body_column), config), lookup)


def link_all_carriers(messages: DataFrame, lookup: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """As :func:`link_by_subject_and_body`; ``carrier_codes``/``carrier_names`` hold every matched carrier."""
    return link_by_subject_and_body(messages, lookup, config)


def expand_thread_loads(rows: DataFrame, flat: DataFrame) -> DataFrame:
    """Distinct (thread, load) named by the rows, each with its crosswalk carrier (null if absent)."""
    return thread_loads(rows, load_carriers(flat))


def attribute_multi_load(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Credit each row to every carrier of its thread's loads that is among its own carrier codes.

    Instead of pairing every row with every load of its thread, each row is
    exploded over its own (few) carrier codes and semi-joined with the distinct
    (thread, carrier) pairs of the thread's loads, so a thread with many rows
    and many loads never forms row-by-load pairs. Rows without carrier codes
    count nowhere. The carrier's name is the least crosswalk name of its loads.
    Null conversation ids form one thread.
    """
    thread_carriers = (
        loads.filter(F.col("carrier_code").isNotNull())
        .groupBy("conversation_id", "carrier_code")
        .agg(F.min("carrier_name").alias("carrier_name"))
        .withColumnsRenamed({"conversation_id": "_thread", "carrier_code": "_carrier"})
    )
    per_carrier = rows.drop("carrier_code", "carrier_name").withColumn("carrier_code", F.explode("carrier_codes"))
    same = F.col("conversation_id").eqNullSafe(F.col("_thread")) & (F.col("carrier_code") == F.col("_carrier"))
    return per_carrier.join(thread_carriers, same).drop("_thread", "_carrier")


def thread_loads(rows: DataFrame, load_carriers: DataFrame) -> DataFrame:
    """Distinct (thread, load) over the rows' load lists, each with its crosswalk carrier (null if absent)."""
    pairs = rows.select("conversation_id", F.explode("load_numbers").alias("load_number")).distinct()
    return pairs.join(load_carriers, "load_number", "left")


def credited_loads(rows: DataFrame, flat: DataFrame) -> DataFrame:
    """Distinct (thread, load) named by the rows, with the load's customer and carrier.

    The columns are prefixed with an underscore. Null conversation ids form one thread.
    """
    pairs = rows.select(F.col("conversation_id").alias("_thread"), F.explode("load_numbers").alias("_load")).distinct()
    loads = load_carriers(flat).toDF("_load", "_carrier", "_carrier_name", "_party")
    return pairs.join(loads, "_load", "left")


def message_load_credits(rows: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per (message, thread, load) that a row is credited with.

    A row is credited with the loads of its thread whose carrier is among its own carrier codes, or with
    all loads of its thread if it has none. ``named`` tells whether a copy of the message names the load.
    """
    loads = credited_loads(rows, flat)
    keys = ["message_id", "conversation_id"]
    own = rows.select(*keys, F.explode("carrier_codes").alias("_own")).distinct()
    thread = F.col("conversation_id").eqNullSafe(F.col("_thread"))
    by_carrier = own.join(loads, thread & (F.col("_own") == F.col("_carrier"))).drop("_own")
    anywhere = rows.filter(F.coalesce(F.size("carrier_codes"), F.lit(0)) <= 0).select(*keys).distinct().join(loads, thread)
    named = rows.select(*keys, F.explode("load_numbers").alias("load_number"), F.lit(True).alias("named"))
    credits = by_carrier.unionByName(anywhere).select(
        *keys,
        F.col("_load").alias("load_number"),
        F.col("_party").alias("party_code"),
        F.col("_carrier").alias("carrier_code"),
        F.col("_carrier_name").alias("carrier_name"),
        F.lit(False).alias("named"),
    )
    # A named load counts only where it is credited, which gives it its customer and carrier.
    every = credits.withColumn("credited", F.lit(True)).unionByName(named.withColumn("credited", F.lit(False)), allowMissingColumns=True)
    details = ["party_code", "carrier_code", "carrier_name"]
    merged = every.groupBy(*keys, "load_number").agg(*[F.max(c).alias(c) for c in (*details, "named", "credited")])
    return merged.filter("credited").select(*keys, "load_number", *details, "named")


def with_credited_loads(rows: DataFrame, flat: DataFrame, name: str) -> DataFrame:
    """``rows`` with the number of loads each is credited with (at least 1) in the column ``name``."""
    loads = credited_loads(rows, flat)
    per_carrier = loads.groupBy("_thread", "_carrier").agg(F.count(F.lit(1)).alias("_n"))
    # A map per thread over the carriers of its loads.
    known = F.map_from_entries(F.collect_list(F.when(F.col("_carrier").isNotNull(), F.struct("_carrier", "_n"))))
    per_thread = per_carrier.groupBy("_thread").agg(F.sum("_n").alias("_all"), known.alias("_by_carrier"))
    own = F.transform(F.array_distinct("carrier_codes"), lambda c: F.coalesce(F.try_element_at("_by_carrier", c), F.lit(0)))
    credited = F.when(F.size("carrier_codes") > 0, F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)).otherwise(F.col("_all"))
    out = rows.join(per_thread, F.col("conversation_id").eqNullSafe(F.col("_thread")), "left")
    return out.withColumn(name, F.greatest(F.coalesce(credited, F.lit(0)), F.lit(1))).drop("_thread", "_all", "_by_carrier")


def load_carriers(flat: DataFrame) -> DataFrame:
    """Per load (as text): carrier and customer of its least (party_code, carrier_code, carrier_name) crosswalk row."""
    order = nulls_last(F.col("party_code"), F.col("carrier_code"), F.col("carrier_name"))
    best = flat.groupBy("load_number").agg(
        F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])).alias("_b")
    )
    return best.select(
        F.col("load_number").cast("string").alias("load_number"),
        F.col("_b._o3").alias("carrier_code"),
        F.col("_b._o5").alias("carrier_name"),
        F.col("_b._o1").alias("party_code"),
    )


def missing_loads(linked: DataFrame, flat: DataFrame) -> DataFrame:
    """(thread, load) pairs named by linked messages whose load is absent from the crosswalk."""
    pairs = linked.select("conversation_id", F.explode("load_numbers").alias("load_number")).distinct()
    known = flat.select(F.col("load_number").cast("string").alias("load_number")).distinct()
    return pairs.join(known, "load_number", "left_anti").select("conversation_id", "load_number")


def audit_thread_loads(linked: DataFrame, flat: DataFrame) -> DataFrame:
    """For each thread's first matched message, each of its loads checked against the crosswalk."""
    order = nulls_last(F.col("time_sent_utc"), F.col("message_id"))
    firsts = (
        linked.filter(F.col("match_count") > 0)
        .groupBy("conversation_id")
        .agg(F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col("load_numbers"))).alias("_f"))
        .select("conversation_id", F.explode("_f.load_numbers").alias("load_number"))
    )
    corder = nulls_last(F.col("party_code"), F.col("carrier_code"), F.col("carrier_name"), F.col("refnum"))
    per_load = flat.groupBy(F.col("load_number").cast("string").alias("load_number")).agg(
        F.count(F.lit(1)).alias("crosswalk_rows"),
        F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(corder)])).alias("_c"),
    )
    return firsts.join(per_load, "load_number", "left").select(
        "conversation_id",
        "load_number",
        F.coalesce("crosswalk_rows", F.lit(0)).cast("long").alias("crosswalk_rows"),
        F.col("_c._o1").alias("party_code"),
        F.col("_c._o3").alias("carrier_code"),
    )
