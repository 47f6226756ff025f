"""Building blocks shared by the streaming jobs.

A Structured Streaming file source feeds one of two kinds of tables:

* appended tables, written by Spark's own file sink. Its log lists the files of
  each finished batch, and readers see only those, each exactly once;
* current tables, for running totals that Spark keeps in its state store. Each
  batch appends the totals it changed, and readers take each key's latest.
  Totals are absolute, so a batch that runs again repeats them and changes
  nothing.

The state store is RocksDB: on local disks, with its versions in the checkpoint
folder, so state grows neither in memory nor with the number of batches, and a
lost executor's part is loaded again elsewhere.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from freightlens.session import job_dir
from freightlens.sources.tables import SCHEMAS

# Version of the folder layout under the state folder; a new layout starts afresh.
STATE_LAYOUT = "layout-3"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source_pattern(root: str, name: str = "message_events") -> str:
    """A glob that matches exactly ``<root>/<name>.parquet`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, path: str, name: str = "message_events", max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream, with its declared schema and each row's stored position."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one source, on the shared checkpoint storage."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return job_dir(spark, "streams", STATE_LAYOUT, job, tag)


def _run_available(spark: SparkSession, writer: DataStreamWriter, base: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        # A query copies the settings when it starts.
        query = writer.option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def append_available(stream: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the stream's new rows to ``<base>/table``; returns all rows of that table."""
    spark = stream.sparkSession
    table = f"{base}/table"
    writer = stream.writeStream.format("parquet").option("path", table)
    _run_available(spark, writer.partitionBy(*partition_by) if partition_by else writer, base)
    return spark.read.schema(stream.schema).parquet(table).select(*stream.columns)


def update_available(totals: DataFrame, key: str, base: str) -> DataFrame:
    """Bring the running totals up to date in ``<base>/table``; returns each key's current row.

    ``totals`` is a streaming aggregation by ``key``.
    """
    spark = totals.sparkSession
    table = f"{base}/table"
    values = [c for c in totals.columns if c != key]

    def append_changed(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    # The table exists from the start, also if no input ever comes.
    spark.createDataFrame([], totals.schema).withColumn("batch_id", F.lit(0).cast("long")).write.mode("append").parquet(table)
    _run_available(spark, totals.writeStream.outputMode("update").foreachBatch(append_changed), base)
    latest = spark.read.parquet(table).groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest"))
    return latest.select(key, "_latest.*")
