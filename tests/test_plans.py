"""Physical-plan checks: pushdown, pruning, no Cartesian products, Python only where intended."""

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from conftest import tables

from freightlens.operators import models
from freightlens.plans import queries as q


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df.limit(1).collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def root():
    return tables("sf0.01")


def test_send_window_reaches_the_scan(spark, root):
    p = plan_of(q.extract_tracking_messages(spark, root))
    pushed = " ".join(re.findall(r"PushedFilters: \[[^\]]*\]", p))
    assert "GreaterThanOrEqual(time_sent_utc" in pushed and "LessThan(time_sent_utc" in pushed


def test_crosswalk_scans_read_only_needed_columns(spark, root):
    p = plan_of(q.build_load_crosswalk(spark, root))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", p)
    booking = [s for s in schemas if "bounced" in s]
    assert booking and all("booking_id" not in s and "booked_at" not in s for s in booking)
    assert "PushedFilters: [IsNotNull(is_deleted), EqualTo(is_deleted,0)" in p


@pytest.mark.parametrize(
    "job",
    [
        "customer_automation_candidates",
        "carrier_automation_candidates",
        "carrier_recipient_contacts",
        "build_load_crosswalk",
        "refnum_ambiguity_components",
        "emails_per_thread",
    ],
)
def test_no_cartesian_products(spark, root, job):
    p = plan_of(getattr(q, job)(spark, root))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_cleaning_runs_before_the_linked_checkpoint_only(spark, root):
    # Downstream of the checkpointed identifier table no body is cleaned again.
    for job in ("customer_automation_candidates", "carrier_recipient_contacts", "propagation_gain"):
        p = plan_of(getattr(q, job)(spark, root))
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_more_mail_does_not_mean_more_training_tasks(spark, monkeypatch):
    # Made-up mail in many more partitions than there are cores.
    cores = spark.sparkContext.defaultParallelism
    sent = dt.datetime(2025, 5, 1)
    rows = [(f"m{i}", f"load {i}", "Tracking" if i % 2 else "Other", sent) for i in range(100)]
    mail = spark.createDataFrame(rows, "message_id string, text string, classification string, time_sent_utc timestamp")
    fitted = []
    monkeypatch.setattr(models, "classifier_pipeline", lambda: SimpleNamespace(fit=fitted.append))
    models.train_tracking_classifier(mail.repartition(5 * cores), dt.date(2025, 5, 20))
    assert fitted[0].count() == len(rows) and fitted[0].rdd.getNumPartitions() <= cores
