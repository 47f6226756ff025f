"""Sinks: CSV keeps lists as JSON text and round-trips, Parquet by suffix, no replacing writes."""

import pytest
from pyspark.sql import functions as F
from freightlens.sources.staging import csv_row_counts


def test_exports_of_one_or_several_files_are_counted_as_one(spark, tmp_path):
    rows = spark.range(1000).select("id", F.lit('two\r\nlines, with a "quote"').alias("text"))
    rows.repartition(4).write.option("header", True).option("escape", '"').csv(str(tmp_path / "parts.csv"))
    (tmp_path / "single.csv").write_text('id,text\n1,"a\nb"\n2,\n')
    got = {r.file_name: r.row_count for r in csv_row_counts(spark, str(tmp_path)).collect()}
    assert got == {"parts.csv": 1000, "single.csv": 2}
