"""Thread-level filters and lookups over linked messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import domain_of, has_external_recipient
from freightlens.operators.common import null_safe_join, numbered


def drop_internal_only(df: DataFrame) -> DataFrame:
    """Drop mail from a home sender whose recipient flags hold a 1 and no 0.

    Null or empty flag lists are kept.
    """
    flags = F.col("recipient_is_home")
    internal = (
        (F.col("sender_is_home") == 1)
        & F.coalesce(F.array_contains(flags, 1), F.lit(False))
        & ~F.coalesce(F.array_contains(flags, 0), F.lit(False))
    )
    return df.filter(~internal)


def filter_by_sender_side(df: DataFrame, home: bool = True) -> DataFrame:
    """Keep home senders (``home=True``) or external senders."""
    return df.filter(F.col("sender_is_home") == (1 if home else 0))


def filter_by_match(df: DataFrame, matched: bool = True) -> DataFrame:
    return df.filter((F.col("match_count") > 0) if matched else (F.col("match_count") == 0))


def find_by_member(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose list column holds ``value`` exactly; null lists never match."""
    return df.filter(F.coalesce(F.array_contains(F.col(column), F.lit(value)), F.lit(False)))


def find_by_any_member(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose list column shares at least one value with ``values``."""
    if not values:
        return df.limit(0)
    wanted = F.array(*[F.lit(v) for v in values])
    return df.filter(F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False)))


def find_by_key(df: DataFrame, column: str, values: list) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def first_response_time(df: DataFrame, home_domain: str) -> DataFrame:
    """Per thread: send time of its earliest home-sent row with an external recipient."""
    cond = (domain_of(F.col("sender")) == F.lit(home_domain)) & has_external_recipient(F.col("recipient"), home_domain)
    return (
        df.filter(cond)
        .groupBy("conversation_id")
        .agg(F.min("time_sent_utc").alias("_cut"))
    )


def until_first_response(df: DataFrame, home_domain: str) -> DataFrame:
    """Keep each thread's rows sent at or before its first outbound response; ties stay.

    Threads without such a row drop; null conversation ids form one thread. The cut time is a per-thread aggregate joined
    back, which stays balanced when one thread is very large.
    """
    cut = first_response_time(df, home_domain)
    return null_safe_join(df, cut, "conversation_id", "inner").filter(F.col("time_sent_utc") <= F.col("_cut")).drop("_cut")


def message_order() -> list[Column]:
    """Message order: send time, message id, receive time (nulls last)."""
    return [F.col(c).asc_nulls_last() for c in ("time_sent_utc", "message_id", "time_received_utc")]


def number_thread_messages(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Position of each row in its thread by (send time, message id, receive time); 1..n, no gaps."""
    return numbered(df, "conversation_id", message_order(), "position", partitions)


def thread_timeline(df: DataFrame, conversation_id: str | Column) -> DataFrame:
    """One thread's rows in send order with positions 1..n."""
    c = conversation_id if isinstance(conversation_id, Column) else F.lit(conversation_id)
    return number_thread_messages(df.filter(F.col("conversation_id") == c))


def largest_threads(df: DataFrame, n: int = 25) -> DataFrame:
    """Threads (non-null) by distinct message count, descending, ties by id; top ``n`` ranked."""
    counts = (
        df.filter(F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count_distinct("message_id").alias("messages"))
    )
    top = counts.orderBy(F.col("messages").desc(), F.col("conversation_id").asc()).limit(n)
    w = Window.orderBy(F.col("messages").desc(), F.col("conversation_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
