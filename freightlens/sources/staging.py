"""Staging a folder of CSV exports: read every table with its header and count its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_NAME = r"([^/]+\.csv)(?:/[^/]+)?$"


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all exports ``<name>.csv`` of a folder in one read, each with the export's ``file_name``.

    An export is one file or a folder of part files, each with its own header,
    as Spark writes them. ``multiLine`` parsing reads a file as a whole, since a
    quoted field may hold CR and LF; large exports spread over their parts.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(f"{folder.rstrip('/')}/*.csv")
        .select(F.regexp_extract("_metadata.file_path", EXPORT_NAME, 1).alias("file_name"))
    )


def csv_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per export: its name and its number of data rows."""
    return read_csv_folder(spark, folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
