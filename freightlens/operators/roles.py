"""Which side an external address is on: a carrier's or a customer's.

An address is *certain* when its domain is the name of parties of one side only, as in
``dispatch@summithaulers.example`` for a carrier called Summit Haulers LLC. All others learn from what they have in common with
certain ones, by label propagation: addresses and their traits (domain, mailbox name, last letters of the
domain name, threads) form a graph with two kinds of nodes, and in every round each trait takes the mean
side of its addresses and each address that of its traits, every kind of trait with one vote. Loads have a
vote of their own: those of a carrier's mailbox share their carrier and vary in customers, those of a
customer's share their customer.

Sides are numbers from -1 (customer) to 1 (carrier). A round is two aggregations over the edge table, which
has a few rows per address and one per address and thread; means are built from partial sums, so a trait or thread that
everybody shares never gathers in one task. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.functions.text import domain_of, external_addresses
from freightlens.session import checkpoint_dir

ROUNDS = 8
CARRIER, CUSTOMER = 1.0, -1.0
#: A trait counts as if one more address without a side had it, so rare traits say little.
DOUBT = 1.0
#: Sides closer to the middle than this are not told.
LEAST_CONFIDENCE = 0.05
LEGAL_FORMS = r"(\s*&\s*sons)?(\s+(inc|llc|ltd|co|corp|gmbh|sa|lp)\b\.?)*(\s*\(old\))?\s*$"


def name_letters(name: Column) -> Column:
    """A party's name as domains write it: ASCII letters only, without its legal form."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(name)), LEGAL_FORMS, ""), "[^a-z]", "")


def domain_letters(address: Column) -> Column:
    """The letters of the domain's first label."""
    return F.regexp_replace(F.lower(F.substring_index(domain_of(address), ".", 1)), "[^a-z]", "")


def party_sides(parties: DataFrame, party_types: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """(letters, side) for every name that only carriers or only customers have."""
    carriers = party_types.filter(F.col("description") == config.carrier_type).select("party_type_id", F.lit(True).alias("_carrier"))
    customer = F.col("party_code").startswith(config.customer_prefix)
    side = F.when(customer, CUSTOMER).when(F.col("_carrier"), CARRIER)
    named = parties.join(F.broadcast(carriers), "party_type_id", "left").select(name_letters(F.col("name")).alias("letters"), side.alias("side"))
    known = named.filter("side is not null and letters != ''").groupBy("letters").agg(F.min("side").alias("side"), F.max("side").alias("_most"))
    return known.filter("side = _most").drop("_most")


def address_threads(linked: DataFrame, home_domain: str) -> DataFrame:
    """Distinct (address, conversation_id, load_numbers) of the external senders and recipients of linked mail."""
    entries = F.concat(F.array("sender"), F.coalesce("recipient", F.array().cast("array<string>")))
    return linked.select(F.explode(external_addresses(entries, home_domain)).alias("address"), "conversation_id", "load_numbers").distinct()


def _load_lean(seen: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per address: greatest share of one carrier among its loads, less that of one customer."""
    loads = seen.select("address", F.explode("load_numbers").alias("load")).distinct()
    known = crosswalk.select(F.col("load_number").cast("string").alias("load"), "carrier_code", "party_code").distinct()
    sides = F.explode(F.array(F.struct(F.lit("carrier").alias("kind"), F.col("carrier_code").alias("party")), F.struct(F.lit("customer").alias("kind"), F.col("party_code").alias("party"))))
    pairs = loads.join(known, "load").select("address", "load", sides.alias("s")).select("address", "load", "s.*").distinct()
    most = pairs.groupBy("address", "kind", "party").agg(F.count(F.lit(1)).alias("n")).groupBy("address").agg(
        F.max(F.when(F.col("kind") == "carrier", F.col("n"))).alias("carrier"), F.max(F.when(F.col("kind") == "customer", F.col("n"))).alias("customer")
    )
    total = loads.join(known.select("load").distinct(), "load").groupBy("address").agg(F.count(F.lit(1)).alias("loads"))
    return most.join(total, "address").select("address", "loads", ((F.col("carrier") - F.col("customer")) / F.col("loads")).alias("lean"))


def traits(seen: DataFrame) -> DataFrame:
    """Distinct (address, kind, trait) edges; traits of a single address say nothing and are left out."""
    mailbox = F.regexp_replace(F.substring_index("address", "@", 1), "[^a-z]", "")
    own = {"domain": domain_of(F.col("address")), "mailbox": mailbox, "ending": F.right(domain_letters(F.col("address")), F.lit(5))}
    pairs = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("trait")) for kind, value in own.items()]))
    per_address = seen.select("address").distinct().select("address", pairs.alias("t")).select("address", "t.*")
    threads = seen.filter("conversation_id is not null").select("address", F.lit("thread").alias("kind"), F.col("conversation_id").alias("trait")).distinct()
    edges = per_address.unionByName(threads)
    shared = edges.groupBy("kind", "trait").agg(F.min("address").alias("_lo"), F.max("address").alias("_hi")).filter("_lo != _hi")
    return edges.join(shared.select("kind", "trait"), ["kind", "trait"], "left_semi")


def propagate_sides(addresses: DataFrame, edges: DataFrame, certain: DataFrame, lean: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(address, side) after ``rounds`` rounds over ``edges`` (address, kind, trait).

    ``certain`` (address, side) never changes; ``lean`` (address, lean) is the vote of the loads.
    """
    checkpoint_dir(edges.sparkSession)
    base = addresses.select("address").join(certain.withColumnRenamed("side", "known"), "address", "left").join(lean.select("address", "lean"), "address", "left")
    base, edges = base.checkpoint(), edges.checkpoint()
    sides = base.select("address", F.coalesce("known", "lean", F.lit(0.0)).alias("side"))
    for _ in range(rounds):
        shared = edges.join(sides, "address").groupBy("kind", "trait").agg((F.sum("side") / (F.count(F.lit(1)) + DOUBT)).alias("side"))
        votes = edges.join(shared, ["kind", "trait"]).groupBy("address", "kind").agg(F.avg("side").alias("side"))
        heard = votes.groupBy("address").agg(F.sum("side").alias("sum"), F.count(F.lit(1)).alias("n"))
        cast = F.coalesce("n", F.lit(0)) + F.col("lean").isNotNull().cast("int")
        mean = F.when(cast > 0, (F.coalesce("sum", F.lit(0.0)) + F.coalesce("lean", F.lit(0.0))) / cast).otherwise(0.0)
        sides = base.join(heard, "address", "left").select("address", F.coalesce("known", mean).alias("side")).checkpoint()
    return sides


def address_roles(linked: DataFrame, crosswalk: DataFrame, sides: DataFrame, home_domain: str) -> DataFrame:
    """One row per external address of linked mail: address, role, confidence, certain, threads, loads.

    ``sides`` comes from :func:`party_sides`. role is 'carrier', 'customer' or, where nothing tells,
    'unknown'; confidence runs from 0 to 1 and is 1 for certain addresses.
    """
    checkpoint_dir(linked.sparkSession)
    seen = address_threads(linked, home_domain).checkpoint()
    addresses = seen.groupBy("address").agg(F.count_distinct("conversation_id").alias("threads"))
    certain = addresses.select("address", domain_letters(F.col("address")).alias("letters")).join(sides, "letters").select("address", "side")
    lean = _load_lean(seen, crosswalk).checkpoint()
    found = propagate_sides(addresses, traits(seen), certain, lean)
    role = F.when(F.abs("side") < LEAST_CONFIDENCE, "unknown").when(F.col("side") > 0, "carrier").otherwise("customer")
    rows = addresses.join(found, "address").join(certain.select("address", F.lit(True).alias("certain")), "address", "left").join(lean, "address", "left")
    return rows.select(
        "address", role.alias("role"), F.abs("side").alias("confidence"), F.coalesce("certain", F.lit(False)).alias("certain"), "threads", F.coalesce("loads", F.lit(0)).alias("loads")
    )
