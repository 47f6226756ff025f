"""Load crosswalk: every identifier string of a load with its customer and carrier.

Built from change-capture replicas of the order system. Each replica row is
live only when ``is_deleted = 0``. The chain activity -> order -> order party
-> customer party is built once and the three identifier kinds (customer
reference, order number, load number) come out of it with one union, so the
join chain is not repeated per kind.

All order-side tables grow with the business, so no side is forced into a
broadcast; adaptive execution picks broadcast joins at run time where a side is
small after filtering. Only ``party_types`` (a fixed code table) is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.functions.text import nulls_last
from freightlens.functions.timeparts import day_start

CROSSWALK_COLUMNS = ["load_number", "party_code", "party_name", "refnum", "carrier_code", "carrier_name"]
GROUP_KEYS = ["load_number", "party_code", "carrier_code", "carrier_name"]
LOOKUP_COLUMNS = ["refnum", "load_number", "party_code", "carrier_code", "carrier_name"]


def live_rows(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Replica rows whose delete flag is 0; a null flag is not live."""
    return df.filter(F.col(flag) == 0)


def load_customers(
    activity: DataFrame,
    orders: DataFrame,
    order_parties: DataFrame,
    parties: DataFrame,
    start: dt.date,
    customer_prefix: str = "C",
) -> DataFrame:
    """Live loads created on or after ``start`` with each live customer party of their order."""
    a = live_rows(activity).filter(
        F.col("created_at") >= day_start(start)
    ).select("load_number", "order_number")
    o = live_rows(orders).select("order_id", "order_number")
    op = live_rows(order_parties).select("order_party_id", "order_id", "party_number")
    p = (
        live_rows(parties)
        .filter(F.col("party_code").startswith(customer_prefix))
        .select("party_number", "party_code", F.col("name").alias("party_name"))
    )
    return a.join(o, "order_number").join(op, "order_id").join(p, "party_number")


def customer_identifiers(chain: DataFrame, references: DataFrame, entity_id: int = 2) -> DataFrame:
    """Distinct (load, customer, name, refnum) over references, order numbers and load numbers."""
    refs = live_rows(references).filter(F.col("entity_id") == entity_id).select(
        F.col("foreign_id").alias("order_party_id"), F.col("value").alias("refnum")
    )
    by_reference = chain.join(refs, "order_party_id").select("load_number", "party_code", "party_name", "refnum")
    # Order and load numbers: one pass over the chain, two rows per chained row.
    own_numbers = chain.select(
        "load_number",
        "party_code",
        "party_name",
        F.explode(
            F.array(F.col("order_number").cast("string"), F.col("load_number").cast("string"))
        ).alias("refnum"),
    )
    return by_reference.unionByName(own_numbers).distinct()


def attach_carrier(
    identifiers: DataFrame,
    bookings: DataFrame,
    parties: DataFrame,
    party_types: DataFrame,
    carrier_type: str = "Carriers",
) -> DataFrame:
    """Join live truckload bookings and the carrier's name.

    The carrier name comes from every party row with that exact code whose type is
    the carrier type, whatever its delete flag; repeated bookings or party rows
    repeat rows, and rows without a carrier party drop.
    """
    b = bookings.filter((F.col("bounced") == F.lit(False)) & (F.col("is_truckload") == F.lit(True))).select(
        "load_number", "carrier_code"
    )
    carrier_types = party_types.filter(F.col("description") == carrier_type).select("party_type_id")
    carriers = parties.join(F.broadcast(carrier_types), "party_type_id", "left_semi").select(
        F.col("party_code").alias("carrier_code"), F.col("name").alias("carrier_name")
    )
    return identifiers.join(b, "load_number").join(carriers, "carrier_code")


def single_carrier_loads(df: DataFrame) -> DataFrame:
    """Keep loads whose rows have exactly one distinct carrier code."""
    ok = (
        df.groupBy("load_number")
        .agg(F.min("carrier_code").alias("_lo"), F.max("carrier_code").alias("_hi"))
        .filter(F.col("_lo") == F.col("_hi"))
        .select("load_number")
    )
    return df.join(ok, "load_number", "left_semi")


def build_crosswalk(tables: dict[str, DataFrame], config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flat crosswalk: load_number, party_code, party_name, refnum, carrier_code, carrier_name."""
    chain = load_customers(
        tables["load_activity"],
        tables["customer_orders"],
        tables["order_parties"],
        tables["parties"],
        config.crosswalk_start,
        config.customer_prefix,
    )
    ids = customer_identifiers(chain, tables["reference_numbers"], config.customer_reference_entity)
    with_carrier = attach_carrier(ids, tables["load_bookings"], tables["parties"], tables["party_types"], config.carrier_type)
    return single_carrier_loads(with_carrier).filter(F.col("load_number").isNotNull()).select(*CROSSWALK_COLUMNS)


def group_crosswalk(flat: DataFrame) -> DataFrame:
    """Distinct non-null refnums per (load, customer, carrier code, carrier name); null keys kept."""
    return flat.groupBy(*GROUP_KEYS).agg(F.array_sort(F.collect_set("refnum")).alias("refnums"))


def lookup_keys(flat: DataFrame) -> DataFrame:
    """(key, group) pairs: each refnum of each group upper-cased, empty keys dropped.

    Equivalent to exploding the grouped crosswalk, without materialising lists.
    """
    return (
        flat.filter(F.col("refnum").isNotNull())
        .select(F.upper("refnum").alias("refnum"), *GROUP_KEYS)
        .filter(F.col("refnum") != "")
        .distinct()
    )


def refnum_lookup(flat: DataFrame) -> DataFrame:
    """One row per key; on collision the greatest group wins (nulls above values).

    ``max`` over a struct aggregates partially, so a junk reference shared by a
    huge number of orders costs one partial row per task, not one hot group.
    """
    keys = lookup_keys(flat)
    order = nulls_last(*[F.col(c) for c in GROUP_KEYS])
    best = keys.groupBy("refnum").agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])).alias("_w")
    )
    return best.select(
        "refnum",
        F.col("_w._o1").cast("string").alias("load_number"),
        F.col("_w._o3").alias("party_code"),
        F.col("_w._o5").alias("carrier_code"),
        F.col("_w._o7").alias("carrier_name"),
    )


def crosswalk_validation(tables: dict[str, DataFrame], flat: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """For every load, the first reason it misses the crosswalk, or 'in_crosswalk'.

    Reasons in pipeline order: 'deleted' (no live activity row), 'before_start'
    (live, but created before the window), 'no_customer' (no live order and
    customer party), 'no_booking' (no live, non-bounced truckload booking),
    'no_carrier_party' (booked carrier has no carrier-type party),
    'several_carriers' (more than one carrier remains). All measures are
    per-load aggregates joined on the load number.
    """
    start_ts = day_start(config.crosswalk_start)
    act = tables["load_activity"].filter(F.col("load_number").isNotNull()).groupBy("load_number").agg(
        F.count_if(F.col("is_deleted") == 0).alias("live_activity"),
        F.count_if((F.col("is_deleted") == 0) & (F.col("created_at") >= start_ts)).alias("in_window"),
    )
    chain = load_customers(
        tables["load_activity"], tables["customer_orders"], tables["order_parties"], tables["parties"],
        config.crosswalk_start, config.customer_prefix,
    )
    customers = chain.groupBy("load_number").agg(F.count_distinct("party_code").alias("customers"))
    b = tables["load_bookings"].filter((F.col("bounced") == F.lit(False)) & (F.col("is_truckload") == F.lit(True)))
    bookings = b.groupBy("load_number").agg(F.count(F.lit(1)).alias("bookings"))
    carrier_types = tables["party_types"].filter(F.col("description") == config.carrier_type).select("party_type_id")
    carrier_codes = tables["parties"].join(F.broadcast(carrier_types), "party_type_id", "left_semi").select(
        F.col("party_code").alias("carrier_code")
    ).distinct()
    carriers = b.join(carrier_codes, "carrier_code", "left_semi").groupBy("load_number").agg(
        F.count_distinct("carrier_code").alias("carriers")
    )
    kept = flat.select("load_number").distinct().withColumn("in_crosswalk", F.lit(True))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    out = act.join(customers, "load_number", "left").join(bookings, "load_number", "left").join(
        carriers, "load_number", "left"
    ).join(kept, "load_number", "left")
    status = (
        F.when(F.col("in_crosswalk"), "in_crosswalk")
        .when(z("live_activity") == 0, "deleted")
        .when(z("in_window") == 0, "before_start")
        .when(z("customers") == 0, "no_customer")
        .when(z("bookings") == 0, "no_booking")
        .when(z("carriers") == 0, "no_carrier_party")
        .when(z("carriers") > 1, "several_carriers")
        .otherwise("other")
    )
    return out.select(
        "load_number",
        status.alias("status"),
        z("live_activity").cast("long").alias("live_activity"),
        z("customers").cast("long").alias("customers"),
        z("bookings").cast("long").alias("bookings"),
        z("carriers").cast("long").alias("carriers"),
    )
