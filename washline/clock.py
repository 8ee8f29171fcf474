"""Run time and business date helpers. Jobs never read the system clock, so runs are reproducible."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

# The time zone the businesses operate in.
BUSINESS_ZONE = "America/Sao_Paulo"

# Default run time for jobs called from Python: 06:30 in the business time zone, when the daily run is scheduled.
# It is fixed so that results over an extract are reproducible. The CLI passes the current time.
DEFAULT_AS_OF = datetime(2025, 3, 15, 9, 30, tzinfo=UTC)


def to_business_time(as_of: datetime) -> datetime:
    """Convert a timezone-aware run time to the business time zone."""
    if as_of.tzinfo is None:
        raise ValueError(f"the run time needs a time zone, got {as_of.isoformat()}")
    return as_of.astimezone(ZoneInfo(BUSINESS_ZONE))


def run_day(as_of: datetime, offset_days: int = 0) -> date:
    """Return the run date in the business time zone, shifted by ``offset_days``."""
    return to_business_time(as_of).date() + timedelta(days=offset_days)


def day_start(day: date) -> datetime:
    """Return the start of ``day`` in the business time zone as a UTC timestamp.

    A filter comparing a raw timestamp to this value is pushed down to the Parquet scan; one on the local date is not.
    """
    return datetime.combine(day, time.min, ZoneInfo(BUSINESS_ZONE)).astimezone(UTC)


def end_of_run_day(as_of: datetime) -> datetime:
    """Return the exclusive upper bound of the run date as a UTC timestamp."""
    return day_start(run_day(as_of, 1))
