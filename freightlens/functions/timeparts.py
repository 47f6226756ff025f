"""Time literals that do not depend on any time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_start(d: dt.date) -> Column:
    """Midnight of ``d`` as a TIMESTAMP_NTZ literal (cast from text, so no zone conversion applies)."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")
