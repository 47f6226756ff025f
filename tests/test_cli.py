"""Command line: jobs and SQL files written by suffix, parameters bound, rows capped."""

import os

import pytest
from conftest import tables

from freightlens import cli
from freightlens.plans import queries as q


def test_job_to_parquet_and_sql_to_csv(spark, tmp_path):
    root = tables("sf0.01")
    out = str(tmp_path / "dist.parquet")
    assert cli.main(["job", "carrier_recipient_contacts", "--tables", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == q.carrier_recipient_contacts(spark, root).count()

    sql = os.path.join(os.path.dirname(cli.__file__), "sources", "sql", "tracking_mail_by_classification.sql")
    csv_out = str(tmp_path / "by_class.csv")
    args = ["sql", sql, "--tables", root, "--out", csv_out, "--limit", "3"]
    args += ["--param", "home=haulmark.example", "--param", "start=2025-02-03", "--param", "end=2025-06-13"]
    assert cli.main(args) == 0
    got = spark.read.option("header", True).csv(csv_out)
    assert got.count() == 3 and "classification" in got.columns

    with pytest.raises(Exception):
        cli.main(["job", "carrier_recipient_contacts", "--tables", root, "--out", out])


def test_unknown_job_is_rejected(spark, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["job", "no_such_job", "--tables", tables("sf0.01"), "--out", str(tmp_path / "x.csv")])
