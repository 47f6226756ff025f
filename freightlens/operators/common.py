"""Small relational helpers shared by the operators.

They encode two scale rules used throughout the library:

* Per-key "pick one row" and per-group facts are computed with ``groupBy`` and
  ``min``/``max`` over structs, which aggregate partially on the map side, so a
  hot key (one thread or message with a third of all rows) never lands whole
  in one task the way a window partition would.
* Facts are then joined back on the key. Adaptive execution splits skewed
  partitions of the large side of that join and turns it into a broadcast
  join when the per-key side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import nulls_last
from freightlens.session import checkpoint_dir


def least_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the least by ``order`` (nulls last), then by all other columns."""
    rest = [c for c in df.columns if c not in keys]
    sort_fields = [f.alias(f"_o{i}") for i, f in enumerate(nulls_last(*order))]
    payload = F.struct(*sort_fields, *[F.col(c).isNull().alias(f"_n_{c}") for c in rest], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(payload).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on one key where null matches null, keeping a single key column."""
    r = right.withColumnRenamed(key, "_k")
    out = left.join(r, left[key].eqNullSafe(r["_k"]), how)
    return out.drop("_k") if how not in ("left_semi", "left_anti") else out


def with_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``.

    The row is a scalar subquery (evaluated once and shared by all its
    references), so no join is planned at all.
    """
    packed = one.select(F.struct(*one.columns).alias("_row")).scalar()
    return df.select("*", *[packed[c].alias(c) for c in one.columns])


def row_hash(columns: list[str]) -> Column:
    """SHA-256 of a complete row: rows have one hash exactly if they agree in every column.

    Times are written with microseconds, all that they hold.
    """
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*columns), {**micros, "ignoreNullFields": "false"}), 256)


def spread(df: DataFrame) -> DataFrame:
    """``df``, read from files, dealt over all cores if the files have fewer splits than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def numbered(df: DataFrame, group: str, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: each row's place 1..n within its ``group`` by ``order``, without gaps.

    A distributed rank that stays balanced when one group holds a large share
    of all rows: rows are range-partitioned on (group, order), so a big group
    spans several partitions; each partition numbers its part of every group,
    the numbered rows are checkpointed (one fixed partition assignment), and
    each part is shifted by the row counts of the same group in earlier
    partitions, taken from a small (partition, group) count table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie")
    keys = [F.col(group).asc_nulls_first(), *order, F.col("_tie").asc()]
    ranged = df.withColumn("_tie", tie).repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", group).orderBy(*keys)
    checkpoint_dir(spark)
    local = ranged.withColumn("_local", F.row_number().over(local_w)).checkpoint(eager=True)
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        "_part", F.col(group).alias("_g"), "_off"
    )
    joined = local.join(offsets, (local["_part"] == offsets["_part"]) & local[group].eqNullSafe(offsets["_g"]))
    return joined.select(*[local[c] for c in df.columns], (local["_local"] + F.col("_off")).cast("int").alias(name))
