"""Upkeep of the crosswalk from change batches of the order system's tables.

Two plain Parquet tables under one folder, both only appended to:

``changes/<table>``  every change row with the number of its batch; a table's
    current rows are each key's latest ones (the key is the first column);
``crosswalk``  the rows of every rebuilt load with the number of the batch, and
    one row without copies per such load, so that a load which no longer
    qualifies has a latest batch too. Equal rows are stored once, with their
    number.

Every rule of the crosswalk is per load. A batch therefore rebuilds only the
loads that its changed rows lead to, through any version of the rows between;
some of those loads may come out unchanged. Readers see a load's former rows
until the new ones are written. A batch that runs again appends equal rows,
which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.operators.common import least_row_per_key
from freightlens.operators.crosswalk import CROSSWALK_COLUMNS, build_crosswalk
from freightlens.session import checkpoint_dir
from freightlens.sources.tables import ORDER_TABLES, SCHEMAS


def _key(name: str) -> str:
    return SCHEMAS[name].fieldNames()[0]


def record_changes(spark: SparkSession, folder: str, batch_id: int, changes: dict[str, DataFrame]) -> None:
    """Append one batch of change rows; a table without changes gets no rows, but exists from then on."""
    for name in ORDER_TABLES:
        columns = SCHEMAS[name].fieldNames()
        rows = changes[name].select(*columns) if name in changes else spark.createDataFrame([], SCHEMAS[name])
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{folder}/changes/{name}")


def current_rows(changes: DataFrame, name: str) -> DataFrame:
    """Each key's row in its latest batch; of several there, the least one."""
    order = [-F.col("batch_id"), *[F.col(c) for c in SCHEMAS[name].fieldNames()[1:]]]
    return least_row_per_key(changes, [_key(name)], order).drop("batch_id")


def touched_loads(versions: dict[str, DataFrame], batch_id: int) -> DataFrame:
    """Distinct loads that the batch's changed rows lead to, through any version of the rows between.

    Changes are followed the way the crosswalk is built: from references and parties to order parties, orders and
    loads, and from carriers to bookings. Changed party types concern every load and are not looked at here.
    """

    def among(name: str, key: str, keys: DataFrame) -> DataFrame:
        return versions[name].join(keys.toDF(key), key, "left_semi")

    def changed(name: str) -> DataFrame:
        # With their former versions, which may have led to other loads.
        return among(name, _key(name), versions[name].filter(F.col("batch_id") == batch_id).select(_key(name)))

    parties = changed("parties")
    order_ids = (
        changed("order_parties").select("order_id")
        .unionByName(among("order_parties", "order_party_id", changed("reference_numbers").select("foreign_id")).select("order_id"))
        .unionByName(among("order_parties", "party_number", parties.select("party_number")).select("order_id"))
    )
    order_numbers = changed("customer_orders").select("order_number").unionByName(
        among("customer_orders", "order_id", order_ids).select("order_number")
    )
    loads = (
        changed("load_activity").select("load_number")
        .unionByName(among("load_activity", "order_number", order_numbers).select("load_number"))
        .unionByName(changed("load_bookings").select("load_number"))
        .unionByName(among("load_bookings", "carrier_code", parties.select("party_code")).select("load_number"))
    )
    return loads.filter(F.col("load_number").isNotNull()).distinct()


def apply_changes(
    spark: SparkSession, folder: str, batch_id: int, changes: dict[str, DataFrame], config: TrackingConfig = DEFAULT_CONFIG
) -> None:
    """Merge one batch of changed rows per table into the crosswalk under ``folder``.

    Batches have growing numbers; after a failure, the last one is applied again.
    """
    checkpoint_dir(spark)
    record_changes(spark, folder, batch_id, changes)
    versions = {n: spark.read.parquet(f"{folder}/changes/{n}") for n in ORDER_TABLES}
    if "party_types" in changes:
        touched = versions["load_activity"].select("load_number").filter(F.col("load_number").isNotNull()).distinct()
    else:
        touched = touched_loads(versions, batch_id)
    touched = touched.checkpoint()
    tables = {n: current_rows(df, n) for n, df in versions.items()}
    tables["load_activity"] = tables["load_activity"].join(touched, "load_number", "left_semi")
    rebuilt = build_crosswalk(tables, config).groupBy(*CROSSWALK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rows = rebuilt.unionByName(touched.withColumn("copies", F.lit(0).cast("long")), allowMissingColumns=True)
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{folder}/crosswalk")


def current_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The crosswalk after the batches applied so far (at least one)."""
    rows = spark.read.parquet(f"{folder}/crosswalk")
    latest = rows.groupBy("load_number").agg(F.max("batch_id").alias("batch_id"))
    current = rows.filter(F.col("copies") > 0).distinct().join(latest, ["load_number", "batch_id"], "left_semi")
    return current.select(*CROSSWALK_COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")
