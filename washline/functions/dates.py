"""Date and time expressions that take timestamp column names.

Three time zone conventions apply: birth dates use UTC, registration dates use a fixed offset, and everything
else uses the business time zone, including historical daylight saving time (DST). The expressions use epoch
arithmetic instead of casts, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, trunc

from washline.clock import BUSINESS_ZONE

# Registration dates use UTC-3 all year, even during DST.
REGISTRATION_OFFSET_HOURS = -3


def local_day(column: str, zone: str = BUSINESS_ZONE) -> Column:
    """Return the date of a timestamp in ``zone``."""
    return _seconds_to_date(_local_seconds_sql(column, zone))


def local_month(column: str) -> Column:
    """Return the first day of a timestamp's month in the business time zone."""
    return trunc(local_day(column), "month")


def local_hour(column: str) -> Column:
    """Return the hour of day (0 to 23) in the business time zone."""
    return expr(
        f"int(pmod({_local_seconds_sql(column, BUSINESS_ZONE)}, 86400) div 3600)"
    )


def utc_day(column: str, offset_hours: int = 0) -> Column:
    """Return the date of a timestamp in UTC, or at a fixed UTC offset."""
    return _seconds_to_date(f"unix_seconds({column}) + {offset_hours * 3600}")


def registration_day(column: str = "registered_ts") -> Column:
    """Return a customer's registration date, using the fixed registration offset."""
    return utc_day(column, REGISTRATION_OFFSET_HOURS)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return expr(f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)")


def add_hours(column: str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return expr(f"timestamp_micros(unix_micros({column}) + {hours * 3_600_000_000}L)")


def iso_text(column: str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as ``2024-12-16T02:59:59.123Z``.

    Values are truncated to milliseconds, and nulls are preserved.
    """

    def part_sql(unit_ms: int, modulus: int, width: int = 2) -> str:
        return f"lpad(pmod(unix_millis({column}), {unit_ms * modulus}) div {unit_ms}, {width}, '0')"

    hour = part_sql(3_600_000, 24)
    minute = part_sql(60_000, 60)
    second = part_sql(1000, 60)
    ms = part_sql(1, 1000, 3)
    time = expr(f"concat('T', {hour}, ':', {minute}, ':', {second}, '.', {ms}, 'Z')")
    return concat(utc_day(column).cast("string"), time)


def _local_seconds_sql(column: str, zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp({column}, '{zone}'))"


def _seconds_to_date(seconds_sql: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(({seconds_sql}) / 86400)))")
