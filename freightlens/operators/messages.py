"""Tracking-mail extraction: select, tag, thread-filter and regroup notifications.

The job reads raw notifications (one row per delivered copy) and returns one
row per distinct message copy with its recipient sets, domain flags, send-time
parts and the month's workday count. It is written so that

* the send-date window is a range on the timestamp column and reaches the
  Parquet scan as a pushed filter;
* recipients are never exploded: the regroup step merges copies that differ
  only in recipients with one aggregation and array functions;
* the thread filter aggregates per thread (partial aggregation, skew-safe)
  and semi-joins back instead of using a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.functions.text import domain_of, home_flag
from freightlens.functions.timeparts import day_start
from freightlens.operators.common import null_safe_join

EXTRACT_COLUMNS = [
    "conversation_id",
    "message_id",
    "subject",
    "email_text",
    "sender",
    "sender_domain",
    "sender_is_home",
    "recipient",
    "recipient_domain",
    "recipient_is_home",
    "time_sent_utc",
    "sent_date",
    "sent_hour",
    "time_received_utc",
    "mailboxes",
    "classification",
    "categories",
    "month_start",
    "workdays",
]


def _ts(d: dt.date) -> F.Column:
    return day_start(d)


def select_messages(df: DataFrame, start: dt.date, end: dt.date, topic: str = "tracking", exclude: str = "noreply") -> DataFrame:
    """Keep send dates in [start, end], senders without ``exclude``, classifications with ``topic``.

    Case-insensitive; a null in any of the three drops the row. The date test is
    a half-open timestamp range so Parquet row groups outside it are skipped.
    """
    sent = F.col("time_sent_utc")
    return df.filter(
        (sent >= _ts(start))
        & (sent < _ts(end + dt.timedelta(days=1)))
        & ~F.lower("sender").contains(exclude.lower())
        & F.lower("classification").contains(topic.lower())
    )


def explode_recipients(df: DataFrame) -> DataFrame:
    """One row per recipient (column ``recipient``); rows with a null or empty list disappear."""
    return df.withColumn("recipient", F.explode("recipients")).drop("recipients")


def drop_empty_recipients(df: DataFrame) -> DataFrame:
    """Rows with a null or empty recipient list carry no recipient and drop out."""
    return df.filter(F.size("recipients") > 0)


def several_messages(df: DataFrame, mail: DataFrame) -> DataFrame:
    """Rows of ``df`` whose thread has two or more distinct message ids in ``mail``; null ids form one thread."""
    threads = (
        mail.groupBy("conversation_id")
        .agg(F.min("message_id").alias("_lo"), F.max("message_id").alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
        .select("conversation_id")
    )
    return null_safe_join(df, threads, "conversation_id", "left_semi")


def multi_message_threads(df: DataFrame) -> DataFrame:
    """Keep threads holding two or more distinct message ids; null ids form one thread."""
    return several_messages(df, df)


def regroup_recipients(df: DataFrame, home_domain: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Merge rows equal in every column but ``recipients``.

    Adds the sorted distinct recipients as written, and their domains and home
    flags as two further independent sorted sets. Columns in ``carried`` follow
    from the others (a body from its hash), so they are taken along uncompared.
    """
    keys = [c for c in df.columns if c != "recipients" and c not in carried]
    # collect_set merges identical recipient lists (exact repeated rows) before the shuffle.
    merged = df.groupBy(*keys).agg(
        F.flatten(F.collect_set("recipients")).alias("_all"), *[F.any_value(c).alias(c) for c in carried]
    )
    recipient = F.array_sort(F.array_distinct("_all"))
    return (
        merged.withColumn("recipient", recipient)
        .withColumn("recipient_domain", F.array_sort(F.array_distinct(F.transform("recipient", domain_of))))
        .withColumn(
            "recipient_is_home",
            F.array_sort(F.array_distinct(F.transform("recipient", lambda r: home_flag(domain_of(r), home_domain)))),
        )
        .drop("_all")
    )


def tag_domains(df: DataFrame, home_domain: str) -> DataFrame:
    """Sender domain (text after the first '@') and its home flag."""
    return df.withColumn("sender_domain", domain_of(F.col("sender"))).withColumn(
        "sender_is_home", home_flag(F.col("sender_domain"), home_domain)
    )


def time_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("sent_date", F.to_date("time_sent_utc")).withColumn(
        "sent_hour", F.hour("time_sent_utc").cast("int")
    )


def workdays_per_month(calendar: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Workdays per month for ``since <= date < as_of``; months with none have no row."""
    return (
        calendar.filter((F.col("date") >= F.lit(since)) & (F.col("date") < F.lit(as_of)))
        .filter(F.col("workday_flag") == "TRUE")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("workdays"))
    )


def attach_calendar(df: DataFrame, calendar: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Month start of the send date and that month's workday count; unmatched rows keep nulls.

    The calendar is a date dimension (one row per day), so both sides built from
    it are bounded by the number of days and are broadcast.
    """
    days = calendar.select(F.col("date").alias("sent_date"), "month_start")
    workdays = workdays_per_month(calendar, since, as_of)
    return df.join(F.broadcast(days), "sent_date", "left").join(F.broadcast(workdays), "month_start", "left")


def body_hash(body: Column) -> Column:
    """Stands for a body wherever bodies are only compared; null for a null body."""
    return F.sha2(body, 256)


def tracking_mail(events: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Notifications of the window's tracking mail that name recipients."""
    return drop_empty_recipients(
        select_messages(events, config.start, config.end, config.topic, config.exclude_sender)
    )


def described_messages(
    rows: DataFrame, calendar: DataFrame, config: TrackingConfig = DEFAULT_CONFIG, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per distinct message copy with recipient sets, flags, time parts and workdays.

    See :func:`regroup_recipients` for ``carried``.
    """
    merged = regroup_recipients(rows, config.home_domain, carried)
    return attach_calendar(
        time_parts(tag_domains(merged, config.home_domain)), calendar, config.calendar_since, config.as_of
    )


def extract_messages(events: DataFrame, calendar: DataFrame, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracking mail of the window with recipient sets, flags, time parts and workdays.

    ``config.home_senders_only`` keeps only mail sent from the home domain (the
    outbound view); switch it off for analyses of inbound mail.
    """
    rows = multi_message_threads(tracking_mail(events, config)).withColumn("_body", body_hash(F.col("email_text")))
    out = described_messages(rows, calendar, config, carried=("email_text",))
    if config.home_senders_only:
        out = out.filter(F.col("sender_is_home") == 1)
    return out.select(*EXTRACT_COLUMNS)
