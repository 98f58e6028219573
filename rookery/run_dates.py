"""Run dates: the as-of dates used for tenure, recency and future-date checks.

A job resolves its run date once and passes it down, so a run that crosses midnight stays consistent
and is reproducible. The built-in queries default to the date of the extract they read.
"""

from datetime import UTC, date, datetime

WAREHOUSE_RUN_DATE = date(2025, 6, 30)
PROCESSED_RUN_DATE = date(2025, 10, 6)
LANDED_RUN_DATE = date(2026, 2, 2)


def today() -> date:
    """Return the current UTC date, regardless of the system time zone."""
    return datetime.now(UTC).date()
