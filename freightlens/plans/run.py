"""One analysis run over a folder of input tables.

``TrackingRun`` builds each stage of the job once and hands the same
DataFrame to every report that needs it. The hub stages are checkpointed to
the shared checkpoint folder: the identifier table (bodies cleaned once, then
dropped), its matches and the linked messages. Downstream steps join these tables with
their own per-thread aggregates several times; reading a written copy keeps
those plans small, runs the body cleaning once, and means a lost executor
recomputes from the checkpoint rather than from the raw mail. Everything else
stays a lazy plan, and nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.config import DEFAULT_CONFIG, TrackingConfig
from freightlens.operators import contacts, crosswalk, linking, lookup, messages, threads
from freightlens.operators.common import least_row_per_key
from freightlens.operators.messages import tracking_mail
from freightlens.session import checkpoint_dir, job_dir
from freightlens.sources.tables import Tables


class TrackingRun:
    def __init__(self, spark: SparkSession, root: str, config: TrackingConfig = DEFAULT_CONFIG, source: str = "parquet"):
        self.spark = spark
        self.root = root
        self.config = config
        self.tables = Tables(spark, root, source)
        self._stages: dict = {}

    def _materialize(self, df: DataFrame) -> DataFrame:
        """Write a stage to the shared checkpoint folder and continue from the written copy."""
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def _stage(self, key, build):
        if key not in self._stages:
            self._stages[key] = build()
        return self._stages[key]

    # -- inputs -------------------------------------------------------------
    @property
    def events(self) -> DataFrame:
        return self.tables.message_events

    @property
    def calendar(self) -> DataFrame:
        return self.tables.work_calendar

    # -- message side -------------------------------------------------------
    def extract(self, home_only: bool | None = None) -> DataFrame:
        """Extracted tracking mail; ``home_only`` overrides the config switch."""
        home = self.config.home_senders_only if home_only is None else home_only
        cfg = self.config.with_(home_senders_only=home)
        return self._stage(("extract", home), lambda: messages.extract_messages(self.events, self.calendar, cfg))

    # -- order side ---------------------------------------------------------
    @cached_property
    def crosswalk(self) -> DataFrame:
        return crosswalk.build_crosswalk(self.tables.orders(), self.config)

    @cached_property
    def lookup(self) -> DataFrame:
        return crosswalk.refnum_lookup(self.crosswalk)

    # -- linking ------------------------------------------------------------
    def _matched(self, home: bool) -> DataFrame:
        """Extracted rows of one side's senders with identifiers and matches, without bodies.

        Every linking job starts here, so a run reads and cleans each body at most once, and only
        those of the sides that it needs.
        """

        def build():
            rows = self._materialize(linking.identified_messages(self.events, self.calendar, self.config, home))
            return self._materialize(linking.match_identifiers(rows, self.lookup))

        return self._stage(("matched", home), build)

    def identified(self, home_only: bool | None = None) -> DataFrame:
        """Extracted rows (copies kept) with identifiers and matches, before one row per message."""
        home = self.config.home_senders_only if home_only is None else home_only
        return self._matched(True) if home else self._matched(True).unionByName(self._matched(False))

    def linked(self, home_only: bool | None = None) -> DataFrame:
        """One row per message with matches and the thread's first customer match."""
        home = self.config.home_senders_only if home_only is None else home_only

        def build():
            rows = linking.dedupe_messages(self.identified(home), tracking_mail(self.events, self.config))
            return self._materialize(linking.propagate_thread_match(rows))

        return self._stage(("linked", home), build)

    def lookup_tables(self) -> str:
        """Folder with the linked messages as tables for lookups (see ``operators.lookup``)."""

        def build():
            folder = job_dir(self.spark, "linked_messages", uuid.uuid4().hex)
            lookup.write_lookup_tables(self.linked(), tracking_mail(self.events, self.config), folder)
            return folder

        return self._stage("lookup_tables", build)

    def outreach_rows(self) -> DataFrame:
        """Linked home-sent messages without internal-only mail."""
        return self._stage("outreach", lambda: threads.drop_internal_only(self.linked()))

    def first_response_rows(self) -> DataFrame:
        """Outreach rows cut at each thread's first outbound response."""
        return self._stage(
            "first_response",
            lambda: threads.until_first_response(self.outreach_rows(), self.config.home_domain),
        )

    def customer_distribution(self) -> DataFrame:
        """Per (carrier, customer): the first-response outreach distribution."""

        def build():
            return contacts.recipients_by_carrier_customer(self.first_response_rows(), self.config.home_domain)

        return self._stage("customer_dist", build)

    def party_names(self) -> DataFrame:
        return self.crosswalk.groupBy("party_code").agg(F.min("party_name").alias("party_name"))

    def customer_candidates(self) -> DataFrame:
        c = self.config

        def build():
            picked = contacts.select_candidates(self.customer_distribution(), c.min_total, c.min_top_pct, c.min_unique)
            return picked.join(self.party_names(), "party_code", "left")

        return self._stage("customer_candidates", build)

    def carrier_pairs(self) -> DataFrame:
        """Rows credited to every carrier of their thread's loads that they match.

        Rows keep all matched carriers (no one-row-per-message step). A row pairs
        with a thread load when the load's carrier is among the row's own carrier
        codes; each (message, carrier) pair counts once.
        """

        def build():
            rows = self.identified()
            loads = linking.expand_thread_loads(rows, self.crosswalk)
            cut = threads.until_first_response(threads.drop_internal_only(rows), self.config.home_domain)
            paired = linking.attribute_multi_load(cut, loads).select(
                "message_id", "carrier_code", "time_sent_utc", "time_received_utc", "recipient", "carrier_name"
            )
            return least_row_per_key(
                paired, ["message_id", "carrier_code"], [F.col("time_sent_utc"), F.col("time_received_utc")]
            )

        return self._stage("carrier_pairs", build)

    def carrier_distribution_multi(self) -> DataFrame:
        def build():
            rows = contacts.with_recipient_addresses(self.carrier_pairs(), self.config.home_domain)
            return contacts.contact_distribution(rows, ["carrier_code"], "_addr")

        return self._stage("carrier_dist_multi", build)

    def carrier_candidates(self) -> DataFrame:
        c = self.config
        return self._stage(
            "carrier_candidates",
            lambda: contacts.select_candidates(self.carrier_distribution_multi(), c.min_total, c.min_top_pct, c.min_unique),
        )

    # -- distributions ------------------------------------------------------
    def recipient_distribution(self) -> DataFrame:
        return self._stage(
            "recipient_dist",
            lambda: contacts.recipients_by_carrier(self.outreach_rows(), self.config.home_domain),
        )

    def sender_distribution(self) -> DataFrame:
        return self._stage(
            "sender_dist",
            lambda: contacts.senders_by_carrier(threads.drop_internal_only(self.linked(False)), self.config.home_domain),
        )

    def carrier_contacts(self, direction: str = "outbound") -> DataFrame:
        """Per carrier: addresses we write to (``outbound``) or that write to us (``inbound``)."""
        return self.recipient_distribution() if direction == "outbound" else self.sender_distribution()

    def carrier_party_contacts(self, direction: str = "outbound") -> DataFrame:
        """As :meth:`carrier_contacts`, per carrier and set of the thread's customers."""
        c = self.config
        if direction == "outbound":
            return contacts.recipients_by_carrier_party_set(self.outreach_rows(), c.home_domain, c.no_party_code)
        rows = threads.drop_internal_only(self.linked(False))
        return contacts.senders_by_carrier_party_set(rows, c.home_domain, c.no_party_code)
