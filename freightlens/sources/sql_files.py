"""Running SQL files with named parameters.

Files use ``{name}`` placeholders. They are rewritten to Spark's named
parameter markers (``:name``) and the values are bound by ``spark.sql`` rather
than pasted into the text, so a value can never change the statement.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.sinks import write_by_suffix
from freightlens.sources.tables import SCHEMAS, Tables

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def read_sql_file(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def bind_placeholders(text: str) -> str:
    return _PLACEHOLDER.sub(lambda m: ":" + m.group(1), text)


def register_tables(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register input tables as temporary views under their names."""
    t = Tables(spark, root)
    for n in names:
        t[n].createOrReplaceTempView(n)


def run_sql_file(spark: SparkSession, path: str, params: dict | None = None) -> DataFrame:
    """Run one SQL file with bound parameters; a missing file raises ``FileNotFoundError``."""
    text = bind_placeholders(read_sql_file(path)).strip().rstrip(";")
    return spark.sql(text, args=params or {})


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Cap a result at ``limit`` rows (a preview of a query's output)."""
    return df.limit(limit)


def export_sql(
    spark: SparkSession, sql_path: str, tables: str, params: dict, limit: int | None, out: str, mode: str = "errorifexists"
) -> DataFrame:
    """Run a SQL file over the table folder with bound parameters, cap it, write it by suffix."""
    register_tables(spark, tables, list(SCHEMAS))
    df = run_sql_file(spark, sql_path, params)
    if limit is not None:
        df = preview(df, limit)
    write_by_suffix(df, out, mode)
    return df
