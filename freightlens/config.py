"""Run configuration shared by every job.

All business constants live here so a deployment can point the jobs at another
mail domain, date window or threshold without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TrackingConfig:
    # The operator's own mail domain; mail to or from it is "home" mail.
    home_domain: str = "haulmark.example"
    # Inclusive send-date window of the extraction.
    start: dt.date = dt.date(2025, 2, 3)
    end: dt.date = dt.date(2025, 6, 13)
    # Day the run is taken; the workday count of its month is partial.
    as_of: dt.date = dt.date(2025, 6, 16)
    # First day counted by the workday calendar.
    calendar_since: dt.date = dt.date(2024, 1, 1)
    # Classification must contain this term; senders must not contain the other.
    topic: str = "tracking"
    exclude_sender: str = "noreply"
    # Keep only mail sent from the home domain at the end of the extraction.
    home_senders_only: bool = True
    # Crosswalk: loads created on or after this day; customer codes start with this.
    crosswalk_start: dt.date = dt.date(2025, 2, 3)
    customer_prefix: str = "C"
    customer_reference_entity: int = 2
    carrier_type: str = "Carriers"
    # House prefixes of load identifiers written as e.g. "HMK-123" or "L 123".
    id_prefixes: tuple[str, ...] = ("HMK", "L")
    # At most this many identifiers are taken from one body.
    body_id_limit: int = 20
    # Automation thresholds (all inclusive).
    min_total: int = 10
    min_top_pct: float = 70.0
    min_unique: int = 1
    # Share at or above which a group counts as highly concentrated.
    high_concentration_pct: float = 80.0
    # Sort value standing in for an empty customer set.
    no_party_code: str = "NO_PARTYCODE"

    def with_(self, **changes) -> "TrackingConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = TrackingConfig()
