"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import checkpoint_dir
from freightlens.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps reuse the written rows, also after an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def dealt_to_cells(placed: DataFrame, homes: DataFrame, cell: list[str], key: str, most: int) -> DataFrame:
    """``placed``, with all rows of a cell in one partition and its ``home`` rows first.

    A cell with more than ``most`` rows in ``homes`` is split into blocks, numbered in the new column
    ``block``: each home row is at home in one of them, by the hash of ``key``, and visits the others.
    """
    blocks = F.ceil(F.count(F.lit(1)) / most).cast("long")
    crowded = settled(homes.groupBy(*cell).agg(blocks.alias("blocks")).filter("blocks > 1"))
    if crowded.isEmpty():
        placed = placed.withColumn("block", F.lit(0).cast("long"))
    else:
        placed = placed.join(crowded, cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        placed = placed.withColumn("home", F.col("home") & (F.col("block") == F.pmod(F.xxhash64(key), F.col("blocks")))).drop("blocks")
    return placed.repartition(*cell, "block").sortWithinPartitions(*cell, "block", F.desc("home"))
