"""Linked mail as tables sorted by what it is looked up by.

``index`` has a row per key (message, thread, carrier) of each message, ``texts`` the cleaned body per
message. Both are written in key order, so the statistics that Parquet keeps for each part of a file
tell a lookup which few parts to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.text import clean_body
from freightlens.operators.common import null_safe_join
from freightlens.operators.messages import body_hash
from freightlens.operators.threads import find_by_key

KEYS = {"message": "message_id", "thread": "conversation_id", "carrier": "carrier_code"}
#: Lookups that find at most so many messages read only their texts' parts of the table.
FEW = 1000


def write_lookup_tables(linked: DataFrame, events: DataFrame, folder: str) -> None:
    """Write both tables into ``folder``, which must not hold them yet."""
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in KEYS.items()])
    index = linked.select(F.explode(keys).alias("key"), "message_id", "conversation_id", "time_sent_utc", "load_numbers", "carrier_code")
    index = index.select("key.*", *index.columns[1:]).filter("value is not null")
    index.repartitionByRange("kind", "value", "message_id").sortWithinPartitions("kind", "value").write.parquet(f"{folder}/index")
    copies = events.select(F.col("message_id").alias("_id"), body_hash(F.col("email_text")).alias("_hash"), "email_text")
    own = linked.select("message_id", "body_hash").join(copies, (F.col("message_id") == F.col("_id")) & F.col("body_hash").eqNullSafe(F.col("_hash")))
    texts = own.groupBy("message_id").agg(F.any_value("email_text").alias("_text")).select("message_id", clean_body(F.col("_text")).alias("email_text_clean"))
    texts.repartitionByRange("message_id").sortWithinPartitions("message_id").write.parquet(f"{folder}/texts")


def find_linked_messages(index: DataFrame, texts: DataFrame, wanted: list[tuple[str, str]]) -> DataFrame:
    """Rows of the lookup tables for each distinct (kind, value) in ``wanted``; values are compared exactly."""
    found = index.limit(0)
    for kind in KEYS:
        values = sorted({value for k, value in wanted if k == kind and value is not None})
        if values:
            found = found.unionByName(find_by_key(index.filter(F.col("kind") == kind), "value", values))
    ids = [r.message_id for r in found.select("message_id").distinct().limit(FEW + 1).collect()]
    if len(ids) <= FEW:
        texts = find_by_key(texts, "message_id", ids)
    return null_safe_join(found, texts, "message_id").select(
        "kind", "value", "message_id", "conversation_id", "time_sent_utc", "load_numbers", "carrier_code", "email_text_clean"
    )
