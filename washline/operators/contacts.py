"""Prepare customer contacts and filter them by phone validity, birthday and registration date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth, expr, month

from washline.functions.columns import alias_expressions
from washline.functions.dates import REGISTRATION_OFFSET_HOURS, utc_day
from washline.functions.identifiers import (
    MIN_PHONE_DIGITS,
    dialling_number,
    is_dialable,
)
from washline.operators.calendar import with_run_date
from washline.schemas import CUSTOMER_KEY


def project_contacts(customers: DataFrame) -> DataFrame:
    """Select contact columns with a string ``customer_id``, so malformed IDs in message history cannot break joins."""
    return customers.selectExpr(
        "cnpj",
        "string(id) AS customer_id",
        "name",
        "cpf",
        "phone",
        "birth_ts",
        "registered_ts",
    )


def customer_identities(customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer, keeping the minimum CPF and the earliest registration timestamp."""
    contacts = project_contacts(customers.filter("id IS NOT NULL"))
    return contacts.groupBy(*CUSTOMER_KEY).agg(
        *alias_expressions(cpf="min(cpf)", registered_ts="min(registered_ts)")
    )


def reachable_customers(
    customers: DataFrame, min_digits: int = MIN_PHONE_DIGITS
) -> DataFrame:
    """Filter to customers whose phone number has at least ``min_digits`` digits. There is no upper limit."""
    return customers.filter("phone IS NOT NULL").filter(
        is_dialable("phone", min_digits)
    )


def normalize_phones(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalize ``phone`` to dialling format and split contacts into valid and invalid (number too short) rows.

    Both DataFrames keep the original value as ``raw_phone``; ``phone`` is null in the invalid rows.
    """
    normalized_df = contacts.withColumnRenamed("phone", "raw_phone").withColumn(
        "phone", dialling_number("raw_phone")
    )
    is_valid = is_dialable("raw_phone")
    return normalized_df.filter(is_valid), normalized_df.filter(~is_valid)


def has_birthday() -> Column:
    """Check whether the row's ``today`` is the customer's birthday.

    Birth dates are read in UTC, since a date stored as midnight UTC would shift to the previous day in local time.
    Customers born on 29 February match in leap years only.
    """
    birth_date = utc_day("birth_ts")
    return (dayofmonth(birth_date) == dayofmonth("today")) & (
        month(birth_date) == month("today")
    )


def has_registered(
    days_ago: int = 1, offset_hours: int = REGISTRATION_OFFSET_HOURS
) -> Column:
    """Check whether the customer registered exactly ``days_ago`` days before ``today``, at a fixed UTC offset."""
    midnight_epoch_sql = (
        f"(unix_date(today) - {days_ago}) * 86400L - ({offset_hours * 3600})"
    )
    return expr(
        f"registered_ts >= timestamp_seconds({midnight_epoch_sql}) AND registered_ts < timestamp_seconds({midnight_epoch_sql} + 86400)"
    )


def birthday_today(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to customers whose birthday falls on the run date."""
    return with_run_date(customers, as_of).filter(has_birthday()).drop("today")


def registered_days_ago(
    customers: DataFrame,
    as_of: datetime,
    days: int = 1,
    offset_hours: int = REGISTRATION_OFFSET_HOURS,
) -> DataFrame:
    """Filter to customers who registered ``days`` days before the run date."""
    return (
        with_run_date(customers, as_of)
        .filter(has_registered(days, offset_hours))
        .drop("today")
    )
