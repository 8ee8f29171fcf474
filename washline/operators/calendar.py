"""Derive business calendar columns from timestamps."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit

from washline.clock import BUSINESS_ZONE, run_day
from washline.functions.dates import iso_text, local_day


def with_run_date(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run date as ``today``. It is a literal, so predicates on it can be pushed down to the scan."""
    return df.withColumn("today", lit(run_day(as_of)))


def with_local_dates(
    df: DataFrame, columns: Mapping[str, str], zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Add local date columns; ``columns`` maps each output column to its source timestamp column."""
    return df.withColumns(
        {name: local_day(source, zone) for name, source in columns.items()}
    )


def with_days_since(
    df: DataFrame, columns: Mapping[str, str], as_of: datetime
) -> DataFrame:
    """Add the days since each timestamp, in local calendar days rather than 24-hour spans (negative if future)."""
    today = lit(run_day(as_of))
    return df.withColumns(
        {
            name: datediff(today, local_day(source)).cast("long")
            for name, source in columns.items()
        }
    )


def with_iso_timestamps(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add timestamps formatted as the ISO 8601 UTC strings used in target payloads."""
    return df.withColumns({name: iso_text(source) for name, source in columns.items()})
