"""Named jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet`` and returns a lazy DataFrame with the job's documented
columns. Runs are shared per (session, root) so several jobs in one process
reuse the same stage plans.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.functions.text import clean_body, strip_tags
from freightlens.functions.timeparts import day_start
from freightlens.operators import (
    components,
    contacts,
    crosswalk,
    directory,
    linking,
    lookup,
    reports,
    roles,
    threads,
)
from freightlens.operators.common import numbered, spread
from freightlens.operators.models import (
    accuracy_report,
    message_text,
    predict_tracking,
    readiness_model,
    topic_clusters,
    train_tracking_classifier,
)
from freightlens.plans.run import TrackingRun
from freightlens.session import job_dir
from freightlens.sources.sql_files import export_sql
from freightlens.sources.tables import folder_state
from freightlens.streaming.common import source_pattern, state_dir

_RUNS: dict = {}


def run_for(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> TrackingRun:
    """The shared run for a session, table folder and configuration (stages are built once per run).

    A run is shared only while the folder's files keep their names, sizes and times.
    """
    key = (id(spark), root, config)
    state = folder_state(spark, root)
    run, before = _RUNS.get(key, (None, None))
    if run is None or run.spark is not spark or state != before:
        run = TrackingRun(spark, root, config)
        _RUNS[key] = run, state
    return run


DIST_COLUMNS = ["carrier_code", "carrier_name", "addresses", "percentages", "total", "unique_addresses"]

LINK_COLUMNS = [
    "message_id",
    "conversation_id",
    "sender",
    "recipient",
    "recipient_is_home",
    "time_sent_utc",
    "identifiers",
    "matched_refnums",
    "load_numbers",
    "party_codes",
    "carrier_code",
    "carrier_name",
    "match_count",
    "match_source",
    "load_numbers_final",
    "party_codes_final",
    "carrier_code_final",
    "carrier_name_final",
]


# -- extraction and crosswalk ----------------------------------------------


def extract_tracking_messages(spark: SparkSession, root: str) -> DataFrame:
    """Tracking mail sent from the home domain in the window, with recipient sets and workdays."""
    return run_for(spark, root).extract()


def build_load_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Flat crosswalk from the order-side replicas: identifier strings per load, customer, carrier."""
    return run_for(spark, root).crosswalk


def refnum_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One load, customer and carrier per upper-cased identifier string."""
    return run_for(spark, root).lookup


# -- text -------------------------------------------------------------------


def clean_message_bodies(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain-text body of every notification row (copies kept)."""
    ev = spread(run_for(spark, root, config).events.select("message_id", "time_received_utc", "email_text"))
    return ev.select("message_id", "time_received_utc", clean_body(F.col("email_text")).alias("email_text_clean"))


def message_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Identifier candidates from the subject and the cleaned body of every notification row."""
    run = run_for(spark, root)
    rows = spread(run.events.select("message_id", "time_received_utc", "subject", "email_text"))
    rows = linking.add_identifiers(rows, run.config)
    return rows.select("message_id", "time_received_utc", "ids_subject", "ids_body")


# -- linking ------------------------------------------------------------------


def link_messages_to_loads(spark: SparkSession, root: str) -> DataFrame:
    """One row per extracted message with its matched loads and its thread's first customer match."""
    return run_for(spark, root).linked().select(*LINK_COLUMNS)


def link_messages_by_subject(spark: SparkSession, root: str) -> DataFrame:
    """Subject-only matching of every extracted row (row count kept)."""
    run = run_for(spark, root)
    rows = run.extract().select("message_id", "time_received_utc", "conversation_id", "subject")
    return linking.link_by_subject(rows, run.lookup, run.config).select(
        "message_id",
        "time_received_utc",
        "ids_subject",
        "matched_refnums",
        "load_numbers",
        "party_codes",
        "carrier_code",
        "carrier_name",
        "match_count",
    )


# -- contact distributions -----------------------------------------------------


def carrier_recipient_contacts(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per carrier: the external addresses our staff write to, ranked with shares."""
    return run_for(spark, root, config).carrier_contacts("outbound").select(*DIST_COLUMNS)


def carrier_sender_contacts(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per carrier: the external addresses that write to us, ranked with shares."""
    return run_for(spark, root, config).carrier_contacts("inbound").select(*DIST_COLUMNS)


def carrier_party_set_recipient_contacts(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (carrier, set of the thread's customers): the external addresses our staff write to."""
    d = run_for(spark, root, config).carrier_party_contacts("outbound")
    return d.select("carrier_code", "party_set", "carrier_name", *contacts.DIST_TAIL)


def carrier_party_set_sender_contacts(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (carrier, set of the thread's customers): the external addresses that write to us."""
    d = run_for(spark, root, config).carrier_party_contacts("inbound")
    return d.select("carrier_code", "party_set", "carrier_name", *contacts.DIST_TAIL)


def customer_carrier_contacts(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (carrier, customer): first-outreach distribution before automation thresholds."""
    d = run_for(spark, root, config).customer_distribution()
    return d.select("carrier_code", "party_code", "carrier_name", *contacts.DIST_TAIL)


def customer_automation_candidates(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Carrier and customer pairs whose first outreach nearly always goes to one address, scored."""
    c = run_for(spark, root, config).customer_candidates()
    return c.select(
        "carrier_code",
        "carrier_name",
        "party_code",
        "party_name",
        "top_address",
        "top_pct",
        "total",
        "confidence_score",
        "unique_addresses",
    )


def carrier_automation_candidates(spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Carriers whose first outreach nearly always goes to one address (multi-load credit)."""
    c = run_for(spark, root, config).carrier_candidates()
    return c.select(
        "carrier_code", "carrier_name", "top_address", "top_pct", "total", "confidence_score", "unique_addresses"
    )


def top_automation_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The 20 carriers best suited to automated outreach, by score."""
    top = contacts.top_candidates(carrier_automation_candidates(spark, root), ["carrier_code"], 20)
    return top.select(
        "rank", "carrier_code", "carrier_name", "top_address", "top_pct", "total", "confidence_score", "unique_addresses"
    )


def contact_concentration_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Carriers ranked by their leading address's share, for mail we send and for mail we receive."""
    both = carrier_recipient_contacts(spark, root).withColumn("direction", F.lit("recipient")).unionByName(
        carrier_sender_contacts(spark, root).withColumn("direction", F.lit("sender"))
    )
    order = [F.desc("top_pct"), F.desc("total"), F.asc("carrier_code")]
    ranked = numbered(contacts.top_contact(both), "direction", order, "rank")
    return ranked.select("direction", "rank", "carrier_code", "carrier_name", "top_address", "top_pct", "total")


def message_load_credits(spark: SparkSession, root: str) -> DataFrame:
    """Loads, customers and carriers that each tracking message is credited to."""
    run = run_for(spark, root)
    return linking.message_load_credits(run.identified(), run.crosswalk)


def multi_load_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Message and load pairs left and removed by each filter of the multi-load candidate job."""
    run = run_for(spark, root)
    rows = linking.with_credited_loads(run.identified(), run.crosswalk, "units")
    external = threads.drop_internal_only(rows)
    cut = threads.until_first_response(external, run.config.home_domain)
    stages = [
        ("linked", rows),
        ("external_mail", external),
        ("first_response", cut),
        ("with_carrier", cut.filter(F.size("carrier_codes") > 0)),
    ]
    return reports.unit_funnel(stages)


# -- directory and raw-mail audits ----------------------------------------------

def worker_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with job, branch rollup, location and personal mailbox name."""
    t = run_for(spark, root).tables
    return directory.worker_directory(t.workers, t.branches)


def classify_mailboxes(spark: SparkSession, root: str) -> DataFrame:
    """Every receiving mailbox seen in mail, as an individual's or a shared one."""
    t = run_for(spark, root).tables
    return directory.classify_mailboxes(t.message_events, directory.worker_directory(t.workers, t.branches))


def flatten_mailboxes(spark: SparkSession, root: str) -> DataFrame:
    """One row per receiving mailbox of each notification."""
    return directory.flatten_mailboxes(run_for(spark, root).events)


def messages_with_workers(spark: SparkSession, root: str) -> DataFrame:
    """Extracted messages with the sender's login and mailbox type and the staff among recipients."""
    run = run_for(spark, root)
    t = run.tables
    d = directory.worker_directory(t.workers, t.branches)
    ext = run.extract().select("message_id", "time_received_utc", "sender", "recipient")
    return directory.attach_workers(ext, d, directory.classify_mailboxes(t.message_events, d))


def strip_tags_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Tag-stripping fallback text of every notification row."""

    ev = run_for(spark, root).events.select("message_id", "time_received_utc", "email_text")
    return ev.select("message_id", "time_received_utc", strip_tags(F.col("email_text")).alias("text_fallback"))


# -- extract-level reports --------------------------------------------------------


def profile_extract(spark: SparkSession, root: str) -> DataFrame:
    """Size and send-date span of the extracted tracking mail."""
    return reports.profile_extract(run_for(spark, root).extract())


def message_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows per message id, exposing repeated deliveries."""
    return reports.message_fanout(run_for(spark, root).extract())


def unique_recipient_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct outside domains our tracking mail was sent to."""
    run = run_for(spark, root)
    return contacts.unique_recipient_domains(run.extract(), run.config.home_domain)


def domain_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Outside domains written to by our staff, by outside senders, or both."""
    run = run_for(spark, root)
    return contacts.domain_overlap(run.extract(False), run.config.home_domain).select(
        "domain", "home_rows", "external_rows", "side"
    )


def number_thread_messages(spark: SparkSession, root: str) -> DataFrame:
    """Position of each extracted row in its thread, in send order."""
    ext = run_for(spark, root).extract().select("message_id", "time_received_utc", "conversation_id", "time_sent_utc")
    return threads.number_thread_messages(ext).select("message_id", "time_received_utc", "conversation_id", "position")


def largest_threads(spark: SparkSession, root: str) -> DataFrame:
    """The 25 threads with the most distinct messages, ranked."""
    return threads.largest_threads(run_for(spark, root).extract(), 25).select("conversation_id", "messages", "rank")


def thread_timeline(spark: SparkSession, root: str, conversation_id: str | None = None) -> DataFrame:
    """One thread's messages in send order; by default the thread with the most messages."""
    ext = run_for(spark, root).extract().select(
        "conversation_id", "message_id", "time_sent_utc", "time_received_utc", "sender", "subject"
    )
    if conversation_id is None:
        top = threads.largest_threads(ext, 1).select(F.col("conversation_id").alias("_c"))
        rows = ext.join(top, ext["conversation_id"] == top["_c"], "left_semi")
    else:
        rows = ext.filter(F.col("conversation_id") == F.lit(conversation_id))
    return threads.number_thread_messages(rows).select("position", "message_id", "time_sent_utc", "sender", "subject")


def cleaning_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean body length before and after cleaning over the extracted mail, and the reduction."""
    ext = run_for(spark, root).extract().select("email_text")
    return reports.cleaning_stats(ext.withColumn("email_text_clean", clean_body(F.col("email_text"))))


# -- crosswalk reports --------------------------------------------------------------


def crosswalk_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the flat crosswalk, its groups and the lookup."""
    run = run_for(spark, root)
    return reports.crosswalk_stats(run.crosswalk, run.lookup)


def refnum_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Reference strings held by groups of two or more loads, which the lookup resolves to one."""
    keys = crosswalk.lookup_keys(run_for(spark, root).crosswalk)
    return (
        keys.groupBy("refnum")
        .agg(F.count_distinct("load_number").alias("loads"), F.count_distinct("party_code").alias("customers"))
        .filter(F.col("loads") >= 2)
    )


# -- linking reports --------------------------------------------------------------------


def enrichment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Identifier extraction and matching over all extracted rows (copies kept)."""
    return reports.enrichment_summary(run_for(spark, root).identified())


def match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Matched and unmatched extracted rows, and the share matched through subject, body or both."""
    return reports.match_rate(run_for(spark, root).identified())


def match_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the ten smallest match counts among matched rows, with mean and maximum."""
    return reports.match_count_histogram(run_for(spark, root).identified())


def propagation_gain(spark: SparkSession, root: str) -> DataFrame:
    """How many more messages gain a customer once each thread's first match is spread."""
    return reports.propagation_gain(run_for(spark, root).linked())


def messages_by_match_status(spark: SparkSession, root: str) -> DataFrame:
    """Each linked message with whether it matched a load."""
    return run_for(spark, root).linked().select("message_id", (F.col("match_count") > 0).alias("matched"))


def messages_for_customer(spark: SparkSession, root: str, customer_code: str = "C0000000") -> DataFrame:
    """Linked messages whose thread's customers include the given code."""
    rows = threads.find_by_member(run_for(spark, root).linked(), "party_codes_final", customer_code)
    return rows.select("message_id", "conversation_id", "load_numbers_final")


def messages_for_loads(spark: SparkSession, root: str, loads: list[str] | None = None) -> DataFrame:
    """Linked messages naming any load of the given list."""
    wanted = ["400000000", "400000001", "400000002"] if loads is None else loads
    rows = threads.find_by_any_member(run_for(spark, root).linked(), "load_numbers", wanted)
    return rows.select("message_id", "conversation_id", "load_numbers")


def missing_thread_loads(spark: SparkSession, root: str) -> DataFrame:
    """Thread and load pairs named by linked messages but absent from the crosswalk (expected empty)."""
    run = run_for(spark, root)
    return linking.missing_loads(run.linked(), run.crosswalk)


def thread_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each thread's first matched message: each load's crosswalk rows and first customer and carrier."""
    run = run_for(spark, root)
    linked = run.linked().filter(F.col("conversation_id").isNotNull())
    return linking.audit_thread_loads(linked, run.crosswalk)


def multi_row_threads(spark: SparkSession, root: str) -> DataFrame:
    """Threads that keep more than one linked message: count, rows and mean rows."""
    return reports.multi_row_threads(run_for(spark, root).linked())


def unmatched_identifier_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Identifier tokens that match no known reference, with the number of messages carrying each."""
    linked = run_for(spark, root).linked()
    tokens = linked.select(F.explode(F.array_except("identifiers", "matched_refnums")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("messages"))


def crosswalk_loads_without_mail(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk loads that no linked tracking message mentions."""
    run = run_for(spark, root)
    linked = run.linked()
    mentioned = linked.select(
        F.explode(F.array_union("load_numbers", F.coalesce("load_numbers_final", F.array().cast("array<string>")))).alias("_l")
    )
    loads = run.crosswalk.groupBy("load_number").agg(
        F.min("carrier_code").alias("carrier_code"), F.array_sort(F.collect_set("party_code")).alias("party_codes")
    )
    return loads.join(mentioned, loads["load_number"].cast("string") == mentioned["_l"], "left_anti")


def load_message_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per load: messages, threads and send-time span of the mail that concerns it."""
    linked = run_for(spark, root).linked()
    per = linked.select(
        F.explode(F.array_distinct("load_numbers_final")).alias("load_number"), "conversation_id", "time_sent_utc"
    )
    return per.groupBy("load_number").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("conversation_id").alias("threads"),
        F.min("time_sent_utc").alias("first_sent"),
        F.max("time_sent_utc").alias("last_sent"),
    )


# -- candidate-job reports ----------------------------------------------------------------


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left and removed by each filter of the candidate job, stage by stage."""
    run = run_for(spark, root)
    stages = [
        ("linked", run.linked()),
        ("external_mail", run.outreach_rows()),
        ("first_response", run.first_response_rows()),
        ("with_customer", run.first_response_rows().filter(F.coalesce(F.size("party_codes_final"), F.lit(0)) > 0)),
    ]
    return reports.filter_funnel(stages)


def first_response_retention(spark: SparkSession, root: str) -> DataFrame:
    """Messages and threads kept by the cut at each thread's first outbound response."""
    run = run_for(spark, root)
    return reports.first_response_retention(run.outreach_rows(), run.first_response_rows())


def emails_per_thread(spark: SparkSession, root: str) -> DataFrame:
    """Rows per thread after the first-response cut: statistics and a ten-bin histogram."""
    return reports.emails_per_thread(run_for(spark, root).first_response_rows())


def distribution_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of carrier groups and total address occurrences of the recipient distribution."""
    return reports.distribution_totals(run_for(spark, root).recipient_distribution())


def high_concentration_groups(spark: SparkSession, root: str) -> DataFrame:
    """Carrier and customer groups whose leading address takes at least 80 percent, with mean volume."""
    run = run_for(spark, root)
    return reports.high_concentration(run.customer_distribution(), run.config.high_concentration_pct)


def candidate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Share of groups that qualify as candidates and their typical volume, share, score and spread."""
    run = run_for(spark, root)
    return reports.candidate_summary(run.customer_distribution(), run.customer_candidates())


def top_carriers_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The five carriers with the most outreach address occurrences, ranked."""
    d = run_for(spark, root).recipient_distribution()
    return contacts.top_by_volume(d, 5).select("carrier_code", "carrier_name", "total", "rank")


def top_contacts_of_busiest(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading addresses, with shares, of the busiest carrier."""
    return contacts.top_contacts_of_busiest(run_for(spark, root).recipient_distribution(), 10)


def carrier_external_domains(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: the external domains our staff write to about its loads, with occurrences."""
    run = run_for(spark, root)
    rows = contacts.with_recipient_addresses(run.outreach_rows().filter(F.col("carrier_code").isNotNull()), run.config.home_domain)
    doms = rows.select("carrier_code", F.explode("_addr").alias("a")).select(
        "carrier_code", F.substring_index(F.col("a"), "@", -1).alias("domain")
    )
    return doms.groupBy("carrier_code", "domain").agg(F.count(F.lit(1)).alias("occurrences"))


def carrier_monthly_outreach(spark: SparkSession, root: str) -> DataFrame:
    """Outreach messages per carrier and month, normalised by the month's workdays."""
    rows = run_for(spark, root).outreach_rows().filter(F.col("carrier_code").isNotNull())
    per = rows.groupBy("carrier_code", "month_start").agg(
        F.count(F.lit(1)).alias("messages"), F.max("workdays").alias("workdays")
    )
    return per.select(
        "carrier_code",
        "month_start",
        "messages",
        "workdays",
        F.when(F.col("workdays") > 0, F.col("messages") / F.col("workdays")).alias("per_workday"),
    )


def top_contact_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each carrier's leading outreach address month by month."""
    run = run_for(spark, root)
    rows = contacts.with_recipient_addresses(
        run.outreach_rows().filter(F.col("carrier_code").isNotNull()), run.config.home_domain
    )
    d = contacts.top_contact(contacts.contact_distribution(rows, ["carrier_code", "month_start"], "_addr"))
    return d.select("carrier_code", "month_start", "top_address", "top_pct", "total")


# -- graphs, timing and estimates -----------------------------------------------------

def refnum_ambiguity_components(spark: SparkSession, root: str) -> DataFrame:
    """Loads tied together by shared reference strings, with component id and size."""
    return components.refnum_ambiguity_components(run_for(spark, root).crosswalk)


def shipment_case_components(spark: SparkSession, root: str) -> DataFrame:
    """Threads grouped into shipment cases through the loads they share."""
    return components.shipment_case_components(run_for(spark, root).linked())


def crosswalk_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per load: why it does or does not reach the crosswalk."""
    run = run_for(spark, root)
    return crosswalk.crosswalk_validation(run.tables.orders(), run.crosswalk, run.config)


# -- streaming jobs ---------------------------------------------------------------------------


def _stream_args(spark: SparkSession, root: str, job: str) -> tuple[str, str]:

    src = source_pattern(root)
    return src, state_dir(spark, job, src)


# -- similarity and models ----------------------------------------------------------------------

CLASSIFIER_CUTOFF = "2025-05-20"


def automation_readiness_model(spark: SparkSession, root: str) -> DataFrame:
    """Readiness score per (carrier, customer) pair from a model of how concentration persists."""

    run = run_for(spark, root)
    c = run.config
    mid = c.start + (c.end - c.start) / 2
    cut = day_start(mid)
    rows = contacts.per_customer_rows(run.first_response_rows().filter(F.col("carrier_code").isNotNull()))
    rows = contacts.with_recipient_addresses(rows, c.home_domain)
    keys = ["carrier_code", "party_code"]
    early = contacts.contact_distribution(rows.filter(F.col("time_sent_utc") < cut), keys, "_addr")
    late = contacts.contact_distribution(rows.filter(F.col("time_sent_utc") >= cut), keys, "_addr")
    return readiness_model(early, late, run.customer_distribution(), max(1, c.min_total // 2), c.min_top_pct)


# -- SQL export ------------------------------------------------------------------------------------

EXPORT_SQL = "tracking_mail_by_classification.sql"
EXPORT_LIMIT = 1000


def sql_query_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the packaged SQL file with bound parameters, cap the rows, write CSV, return what was written."""

    cfg = run_for(spark, root).config
    path = os.path.join(os.path.dirname(os.path.dirname(__file__)), "sources", "sql", EXPORT_SQL)
    out = job_dir(spark, "sql_export", uuid.uuid4().hex, "result.csv")
    params = {"home": cfg.home_domain, "start": str(cfg.start), "end": str(cfg.end)}
    export_sql(spark, path, root, params, EXPORT_LIMIT, out)
    return spark.read.option("header", True).option("inferSchema", True).csv(out)


# -- added: contact changes ---------------------------------------------------------------------------


def carrier_contact_changes(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a carrier's leading outreach address differs from its previous month's.

    Built on the monthly leading-contact view; the window runs per carrier over
    its months, so its size is bounded by the number of months, not by mail
    volume. A change means automation aimed at the old address may go stale.
    """

    monthly = top_contact_by_month(spark, root)
    w = Window.partitionBy("carrier_code").orderBy("month_start")
    with_prev = monthly.select(
        "carrier_code",
        "month_start",
        "top_address",
        "top_pct",
        F.lag("month_start").over(w).alias("previous_month"),
        F.lag("top_address").over(w).alias("previous_address"),
        F.lag("top_pct").over(w).alias("previous_pct"),
    )
    changed = with_prev.filter(F.col("previous_month").isNotNull() & ~F.col("top_address").eqNullSafe(F.col("previous_address")))
    return changed.select(
        "carrier_code", "month_start", "previous_month", "previous_address", "previous_pct", "top_address", "top_pct"
    )


def worker_outreach_load(spark: SparkSession, root: str) -> DataFrame:
    """Per staff login and week: outreach messages, threads and distinct carriers.

    Outreach rows (linked home-sent mail without internal-only mail) are matched
    to the staff directory by sender address, whatever its case and outer spaces;
    senders outside the directory (shared mailboxes) are left out. Weeks start on Monday.
    """
    run = run_for(spark, root)
    staff = directory.worker_directory(run.tables.workers, run.tables.branches).filter(
        F.col("email_address").isNotNull()
    ).select(F.lower(F.trim("email_address")).alias("_address"), "login").distinct()
    rows = run.outreach_rows().join(staff, F.lower(F.trim("sender")) == F.col("_address"))
    week = F.to_date(F.date_trunc("week", F.col("time_sent_utc")))
    return rows.groupBy("login", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("conversation_id").alias("threads"),
        F.count_distinct("carrier_code").alias("carriers"),
    )


# -- follow-up and planning ---------------------------------------------------------------------------

BACKTEST_CUTOFF = dt.datetime(2025, 5, 20)
BACKTEST_RULES = [(10, 70.0), (5, 80.0), (20, 80.0)]


# -- who is who, and what the patterns miss ------------------------------------------------------------


def external_address_roles(spark: SparkSession, root: str) -> DataFrame:
    """Whether each external address belongs to a carrier or a customer, with a confidence."""
    run = run_for(spark, root)
    sides = roles.party_sides(run.tables.parties, run.tables.party_types, run.config)
    return roles.address_roles(run.linked(False), run.crosswalk, sides, run.config.home_domain)


# -- lookups, routing and training data ---------------------------------------------------------------


def find_linked_messages(spark: SparkSession, root: str, wanted: list[tuple[str, str]] | None = None) -> DataFrame:
    """Linked mail by message, thread or carrier: ``wanted`` lists (kind, value) pairs.

    The tables are written once per run. By default the first message, the longest thread and one carrier are shown.
    """
    run = run_for(spark, root)
    folder = run.lookup_tables()
    index, texts = (spark.read.parquet(f"{folder}/{name}") for name in ("index", "texts"))
    if wanted is None:
        first = run.linked().agg(F.min("message_id")).first()[0]
        longest = [r.conversation_id for r in largest_threads(spark, root).filter("rank = 1").collect()]
        wanted = [("message", first), *[("thread", c) for c in longest], ("carrier", "T0000000")]
    return lookup.find_linked_messages(index, texts, wanted)
