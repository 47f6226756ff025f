"""Contact distributions: which addresses are written to (or write) per group.

All distributions share :func:`contact_distribution`. It counts occurrences per
(group, address) first, which aggregates partially on the map side, and only
then collects one list entry per distinct address of a group. The collected
list is bounded by a group's distinct addresses, not by its mail volume, so a
carrier with a third of all mail still produces one short list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import (
    confidence_score,
    external_addresses,
    first_external_address,
    half_even_pct,
    party_set_key,
)
from freightlens.operators.threads import filter_by_sender_side

DIST_TAIL = ["addresses", "percentages", "total", "unique_addresses"]


def contact_distribution(rows: DataFrame, keys: list[str], addresses: Column | str, name_col: str = "carrier_name") -> DataFrame:
    """Per group: least name, addresses by count desc (ties by address), shares, total, distinct count.

    ``addresses`` is an array column holding each row's address occurrences.
    Groups without any address are omitted.
    """
    addr = F.col(addresses) if isinstance(addresses, str) else addresses
    names = rows.groupBy(*keys).agg(F.min(name_col).alias(name_col))
    per_address = (
        rows.select(*keys, F.explode(addr).alias("address"))
        .groupBy(*keys, "address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = per_address.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("address"), F.col("n")))).alias("_l"),
        F.sum("n").alias("total"),
        F.count(F.lit(1)).cast("int").alias("unique_addresses"),
    )
    dist = per_group.select(
        *keys,
        F.transform("_l", lambda x: x["address"]).alias("addresses"),
        F.transform("_l", lambda x: half_even_pct(x["n"], F.col("total"))).alias("percentages"),
        F.col("total").cast("long").alias("total"),
        "unique_addresses",
    )
    return dist.join(names, keys, "left").select(*keys, name_col, *DIST_TAIL)


def with_recipient_addresses(df: DataFrame, home_domain: str) -> DataFrame:
    return df.withColumn("_addr", external_addresses(F.col("recipient"), home_domain))


def with_sender_address(df: DataFrame, home_domain: str) -> DataFrame:
    first = first_external_address(F.col("sender"), home_domain)
    return df.withColumn("_addr", F.filter(F.array(first), lambda a: a.isNotNull()))


def recipients_by_carrier(linked: DataFrame, home_domain: str, keys: list[str] | None = None) -> DataFrame:
    rows = with_recipient_addresses(linked.filter(F.col("carrier_code").isNotNull()), home_domain)
    return contact_distribution(rows, keys or ["carrier_code"], "_addr")


def senders_by_carrier(linked: DataFrame, home_domain: str, keys: list[str] | None = None) -> DataFrame:
    rows = with_sender_address(filter_by_sender_side(linked, home=False).filter(F.col("carrier_code").isNotNull()), home_domain)
    return contact_distribution(rows, keys or ["carrier_code"], "_addr")


def with_party_set(df: DataFrame, empty: str = "NO_PARTYCODE") -> DataFrame:
    return df.withColumn("party_set", party_set_key(F.col("party_codes_final"), empty))


def recipients_by_carrier_party_set(linked: DataFrame, home_domain: str, empty: str = "NO_PARTYCODE") -> DataFrame:
    """Recipient distribution per (carrier, sorted set of the thread's customers); each row counts once."""
    return recipients_by_carrier(with_party_set(linked, empty), home_domain, ["carrier_code", "party_set"])


def senders_by_carrier_party_set(linked: DataFrame, home_domain: str, empty: str = "NO_PARTYCODE") -> DataFrame:
    """Sender distribution per (carrier, sorted set of the thread's customers)."""
    return senders_by_carrier(with_party_set(linked, empty), home_domain, ["carrier_code", "party_set"])


def recipients_by_carrier_customer(rows: DataFrame, home_domain: str) -> DataFrame:
    """Recipient distribution per (carrier, customer); a row counts once per distinct thread customer."""
    return recipients_by_carrier(per_customer_rows(rows), home_domain, ["carrier_code", "party_code"])


def per_customer_rows(df: DataFrame) -> DataFrame:
    """One row per row and distinct customer of ``party_codes_final``; rows with none drop."""
    return df.withColumn("party_code", F.explode(F.array_distinct("party_codes_final")))


def top_contact(dist: DataFrame) -> DataFrame:
    """First address (null if none) and first percentage (0 if none)."""
    return dist.withColumn("top_address", F.try_element_at("addresses", F.lit(1))).withColumn(
        "top_pct", F.coalesce(F.try_element_at("percentages", F.lit(1)), F.lit(0.0))
    )


def select_candidates(dist: DataFrame, min_total: int = 10, min_pct: float = 70.0, min_unique: int = 1) -> DataFrame:
    """Groups meeting all three thresholds (inclusive), scored."""
    return (
        top_contact(dist)
        .filter((F.col("total") >= min_total) & (F.col("top_pct") >= min_pct) & (F.col("unique_addresses") >= min_unique))
        .withColumn("confidence_score", confidence_score(F.col("top_pct"), F.col("total")))
    )


def ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with ranks 1..n (a top-k, planned as TakeOrderedAndProject)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_volume(dist: DataFrame, n: int = 5) -> DataFrame:
    return ranked(dist, [F.col("total").desc(), F.col("carrier_code").asc()], n)


def top_by_concentration(dist: DataFrame, n: int = 20, keys: list[str] | None = None) -> DataFrame:
    """Groups by leading share, then volume, then key: the review list of a distribution."""
    order = [F.col("top_pct").desc(), F.col("total").desc(), *[F.col(k).asc() for k in (keys or ["carrier_code"])]]
    return ranked(top_contact(dist), order, n)


def top_candidates(candidates: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """The ``n`` best-scored candidates; scores that agree to four decimals tie."""
    return ranked(candidates, [F.round("confidence_score", 4).desc(), *[F.col(k).asc() for k in keys]], n)


def top_contacts_of_busiest(dist: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` (address, share) pairs of the group with the greatest total."""
    busiest = dist.orderBy(F.col("total").desc(), F.col("carrier_code").asc()).limit(1)
    return busiest.select(
        "carrier_code",
        F.posexplode(F.slice(F.arrays_zip("addresses", "percentages"), 1, n)).alias("pos", "pair"),
    ).select(
        "carrier_code",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.addresses").alias("address"),
        F.col("pair.percentages").alias("percentage"),
    )


def unique_recipient_domains(df: DataFrame, home_domain: str) -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty, non-home recipient domains."""
    return (
        df.select(F.explode("recipient_domain").alias("domain"))
        .select(F.lower(F.trim("domain")).alias("domain"))
        .filter((F.col("domain") != "") & (F.col("domain") != home_domain.lower()))
        .distinct()
    )


def domain_overlap(df: DataFrame, home_domain: str) -> DataFrame:
    """Per external recipient domain: rows from home senders, from external senders, and the side."""
    doms = F.filter(
        F.array_distinct(F.transform("recipient_domain", lambda d: F.lower(F.trim(d)))),
        lambda d: (d != "") & (d != home_domain.lower()),
    )
    per = df.select("sender_is_home", F.explode(doms).alias("domain"))
    agg = per.groupBy("domain").agg(
        F.count_if(F.col("sender_is_home") == 1).alias("home_rows"),
        F.count_if(F.col("sender_is_home") == 0).alias("external_rows"),
    )
    return agg.withColumn(
        "side",
        F.when((F.col("home_rows") > 0) & (F.col("external_rows") > 0), "both")
        .when(F.col("home_rows") > 0, "home")
        .otherwise("external"),
    )
