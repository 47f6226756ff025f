"""Staff directory and mailbox classification.

The directory is one row per worker. Mailbox classification joins the
distinct mailbox names seen in mail (a set that grows slowly) against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def worker_directory(workers: DataFrame, branches: DataFrame) -> DataFrame:
    """Workers with a job and a known branch, their rollup, and personal mailbox name.

    The mailbox is the login followed by the address from its first '@' on (the
    whole address when it has none); null when the address is null.
    """
    addr = F.col("email_address")
    at = F.instr(addr, "@")
    mailbox = F.when(addr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.col("login"), F.when(at > 0, addr.substr(at, F.lit(2**31 - 1))).otherwise(addr))
    )
    return (
        workers.filter(F.col("job_category").isNotNull())
        .join(branches.select("branch_code", "rollup_name"), "branch_code")
        .select(
            "worker_id",
            "login",
            "email_address",
            mailbox.alias("mailbox"),
            "job_category",
            "branch_code",
            "rollup_name",
            "remote_flag",
            "location_name",
        )
    )


def flatten_mailboxes(events: DataFrame) -> DataFrame:
    """One row per mailbox entry of each notification; entries with a null id drop."""
    return (
        events.select("message_id", "time_received_utc", "sender", F.inline("mailboxes"))
        .filter(F.col("id").isNotNull())
        .select(
            "message_id",
            "time_received_utc",
            "sender",
            F.col("id").alias("mailbox_id"),
            F.col("name").alias("mailbox_name"),
            F.col("type").alias("mailbox_type"),
        )
    )


def classify_mailboxes(events: DataFrame, directory: DataFrame) -> DataFrame:
    """Distinct mailbox names seen in mail: 'Individual' when a worker owns the name, else 'Shared'."""
    names = flatten_mailboxes(events).select("mailbox_name").distinct()
    owned = directory.filter(F.col("mailbox").isNotNull()).select(F.col("mailbox").alias("mailbox_name")).distinct()
    return names.join(owned.withColumn("_owned", F.lit(True)), "mailbox_name", "left").select(
        "mailbox_name", F.when(F.col("_owned"), "Individual").otherwise("Shared").alias("mailbox_type")
    )


def attach_workers(messages: DataFrame, directory: DataFrame, mailbox_types: DataFrame) -> DataFrame:
    """Sender login, mailbox and mailbox type, and the sorted logins of staff among the recipients.

    A sender matching several directory rows yields one row per match. Recipient
    logins are found by exploding (message row, recipient) pairs and joining the
    directory on the address, then collected per message row; the row key is the
    whole (narrow) input row, so pass only the columns the result needs.
    """
    d = directory.filter(F.col("email_address").isNotNull()).select(
        F.col("email_address").alias("_addr"), "login", "mailbox"
    )
    rows = messages.withColumn("_row", F.struct(*messages.columns))
    recips = (
        rows.select("_row", F.explode(F.array_distinct("recipient")).alias("_addr"))
        .join(d.select("_addr", "login"), "_addr")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("login")).alias("recipient_logins"))
    )
    senders = rows.join(
        d.select(F.col("_addr").alias("sender"), F.col("login").alias("sender_login"), F.col("mailbox").alias("sender_mailbox")),
        "sender",
        "left",
    )
    types = mailbox_types.select(F.col("mailbox_name").alias("sender_mailbox"), F.col("mailbox_type").alias("_t"))
    out = senders.join(types, "sender_mailbox", "left").join(recips, "_row", "left")
    return out.select(
        "message_id",
        "time_received_utc",
        "sender",
        "sender_login",
        "sender_mailbox",
        F.coalesce("_t", F.lit("Shared")).alias("sender_mailbox_type"),
        F.coalesce("recipient_logins", F.array().cast("array<string>")).alias("recipient_logins"),
    )
