"""Suppress customers who are still within a campaign's cooldown period.

Suppression applies per campaign and ignores status: a pending or failed message blocks like a delivered one.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from washline.clock import day_start, run_day
from washline.functions.columns import any_of, alias_expressions
from washline.operators.skew import lookup
from washline.schemas import CUSTOMER_KEY, RECIPIENT_KEY

# Cooldown in days by campaign name. None means the campaign only ever messages each customer once.
Cooldowns = Mapping[str, int | None]


def history_for(history: DataFrame, *campaigns: str) -> DataFrame:
    """Filter the history to the given campaigns, regardless of message status."""
    return history.filter(col("campaign_type").isin(*campaigns))


def last_message(history: DataFrame) -> DataFrame:
    """Return each customer's latest send time per campaign; null if none of their rows has one."""
    return (
        history.filter("customer_id IS NOT NULL")
        .groupBy(*RECIPIENT_KEY)
        .agg(*alias_expressions(last_message_sent="max(sent_at)"))
    )


def join_last_message(
    contacts: DataFrame, history: DataFrame, campaign: str
) -> DataFrame:
    """Add ``last_message_sent`` for the given campaign; null for customers it has not messaged."""
    return lookup(
        contacts,
        last_message(history_for(history, campaign)).drop("campaign_type"),
        CUSTOMER_KEY,
        "left",
    )


def never_messaged(contacts: DataFrame, history: DataFrame, campaign: str) -> DataFrame:
    """Return contacts with no history rows for the campaign. A row with a null send time still excludes a contact."""
    return lookup(
        contacts,
        last_message(history_for(history, campaign)),
        CUSTOMER_KEY,
        "left_anti",
    )


def in_cooldown(sent_at_col: str, as_of: datetime, cooldown_days: int) -> Column:
    """Return whether a send time is at most ``cooldown_days`` local calendar days old, or in the future."""
    return col(sent_at_col) >= day_start(run_day(as_of, -cooldown_days))


def past_cooldown(
    contacts: DataFrame, as_of: datetime, cooldown_days: int
) -> DataFrame:
    """Return contacts whose ``last_message_sent`` is null or whose cooldown has expired."""
    return contacts.filter(
        isnull("last_message_sent")
        | ~in_cooldown("last_message_sent", as_of, cooldown_days)
    )


def is_blocking(
    cooldowns: Cooldowns, as_of: datetime, sent_at_col: str = "sent_at"
) -> Column:
    """Return whether a history row suppresses its customer for its campaign on the run date. Treat null as false."""
    campaign = col("campaign_type")
    return any_of(
        (
            campaign == name
            if days is None
            else (campaign == name) & in_cooldown(sent_at_col, as_of, days)
        )
        for name, days in cooldowns.items()
    )


def blocked_recipients(
    history: DataFrame, cooldowns: Cooldowns, as_of: datetime
) -> DataFrame:
    """Return each campaign's suppressed customers. Predicate pushdown skips messages whose cooldown has expired."""
    return last_message(history.filter(is_blocking(cooldowns, as_of))).select(
        *RECIPIENT_KEY
    )


def exclude_blocked(
    candidates: DataFrame, history: DataFrame, cooldowns: Cooldowns, as_of: datetime
) -> DataFrame:
    """Exclude candidates who are suppressed for their ``campaign_type`` on the run date."""
    return lookup(
        candidates,
        blocked_recipients(history, cooldowns, as_of),
        RECIPIENT_KEY,
        "left_anti",
    )
