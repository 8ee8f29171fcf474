"""Standalone jobs for each step of audience selection and history recording.

Use them to inspect intermediate results when a customer is unexpectedly included in or missing from an audience.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import flatten
from washline.operators import (
    accounts,
    calendar,
    contacts,
    feed,
    purchases,
    suppression,
    targets,
)
from washline.plans.audiences import select_audiences
from washline.plans.campaigns import COOLDOWN_DAYS, STANDARD_CAMPAIGNS, names
from washline.schemas import BUYER_KEY
from washline.sources.inputs import InputSource, Inputs


def scan_customers_job(
    spark: SparkSession, data: InputSource, *, cnpjs: Sequence[str] | None = None
) -> DataFrame:
    """Read the customers of all businesses, or of ``cnpjs``."""
    return Inputs.of(spark, data).of_businesses(cnpjs).customers()


def scan_sales_job(
    spark: SparkSession, data: InputSource, *, cnpjs: Sequence[str] | None = None
) -> DataFrame:
    """Read the sales of all businesses, or of ``cnpjs``."""
    return Inputs.of(spark, data).of_businesses(cnpjs).sales()


def scan_history_job(
    spark: SparkSession, data: InputSource, *, cnpjs: Sequence[str] | None = None
) -> DataFrame:
    """Read the message history of all businesses, or of ``cnpjs``."""
    return flatten(Inputs.of(spark, data).of_businesses(cnpjs).history(), "metadata")


def project_contacts_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Project customers to contacts, keyed by the string ID used in messages."""
    return contacts.project_contacts(Inputs.of(spark, data).customers())


def reachable_customers_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the customer rows whose phone number has at least the minimum number of digits."""
    return contacts.reachable_customers(Inputs.of(spark, data).customers())


def birthday_today_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the customer rows with a birthday today, reachable or not."""
    return contacts.birthday_today(Inputs.of(spark, data).customers(), as_of)


def registered_days_ago_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 1,
) -> DataFrame:
    """List the customer rows registered ``days`` days ago (yesterday by default)."""
    return contacts.registered_days_ago(Inputs.of(spark, data).customers(), as_of, days)


def with_run_date_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show every customer row with the run date in the business time zone."""
    return calendar.with_run_date(Inputs.of(spark, data).customers(), as_of)


def with_iso_timestamps_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Show every customer's birth and registration timestamps as the ISO strings used in targets."""
    dates = {"birth_date": "birth_ts", "registration_date": "registered_ts"}
    return calendar.with_iso_timestamps(Inputs.of(spark, data).customers(), dates)


def with_local_dates_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Show every sale with its date in the business time zone."""
    return calendar.with_local_dates(
        Inputs.of(spark, data).sales(), {"sale_day": "sold_at"}
    )


def with_days_since_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show every sale with its age in calendar days, in the business time zone."""
    return calendar.with_days_since(
        Inputs.of(spark, data).sales(), {"age_days": "sold_at"}, as_of
    )


def successful_sales_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the sales with a successful payment."""
    return purchases.successful_sales(Inputs.of(spark, data).sales())


def sales_in_period_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the sales dated within the loyalty period, successful or not."""
    return purchases.sales_in_period(Inputs.of(spark, data).sales(), as_of)


def recent_voucher_sales_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the voucher payments that are recent enough to exclude their buyer."""
    return purchases.recent_voucher_sales(Inputs.of(spark, data).sales(), as_of)


def recent_voucher_users_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the buyers who recently paid with a voucher."""
    return purchases.recent_voucher_users(Inputs.of(spark, data).sales(), as_of)


def purchase_profile_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the buyer metrics used by the reactivation and loyalty rules.

    Returns one row per buyer, selected or not: the latest purchase and its age, purchase count and spend in the
    loyalty period, and whether a recent voucher excludes them.
    """
    return purchases.purchase_profile(Inputs.of(spark, data).sales(), as_of).select(
        *BUYER_KEY,
        "last_purchase_ts",
        "days_since_last_purchase",
        "purchase_count",
        "total_spent",
        "period_last_ts",
        purchases.has_used_voucher().alias("recent_voucher"),
    )


def purchase_recency_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show each buyer's latest purchase and its age in days."""
    return purchases.purchase_recency(Inputs.of(spark, data).sales(), as_of)


def purchase_stats_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the purchase count, spend and latest purchase of each buyer in the loyalty period."""
    return purchases.purchase_stats(Inputs.of(spark, data).sales(), as_of)


def inactive_buyers_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the buyers who have been inactive for 90 days or more, whether or not they are known customers."""
    return purchases.inactive_buyers(purchase_recency_job(spark, data, as_of=as_of))


def frequent_buyers_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the buyers with five or more purchases in the loyalty period, whether or not they are known customers."""
    return purchases.frequent_buyers(purchase_stats_job(spark, data, as_of=as_of))


def join_purchases_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the contacts with purchases in the loyalty period, joined to their purchase totals on tax ID."""
    stats = purchase_stats_job(spark, data, as_of=as_of)
    return purchases.join_purchases(project_contacts_job(spark, data), stats)


def exclude_voucher_users_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the contacts, excluding those with a recent voucher payment."""
    voucher_users = recent_voucher_users_job(spark, data, as_of=as_of)
    return purchases.exclude_voucher_users(
        project_contacts_job(spark, data), voucher_users
    )


def history_for_job(
    spark: SparkSession, data: InputSource, *, campaign: str = "loyalty"
) -> DataFrame:
    """List the history rows that ``campaign`` uses for suppression."""
    return flatten(
        suppression.history_for(Inputs.of(spark, data).history(), campaign), "metadata"
    )


def join_last_message_job(
    spark: SparkSession, data: InputSource, *, campaign: str = "loyalty"
) -> DataFrame:
    """Show every contact with the timestamp of their latest message from ``campaign``."""
    history = Inputs.of(spark, data).history()
    return suppression.join_last_message(
        project_contacts_job(spark, data), history, campaign
    )


def past_cooldown_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    campaign: str = "loyalty",
    days: int = COOLDOWN_DAYS,
) -> DataFrame:
    """List the contacts who are not suppressed by the cooldown for ``campaign``."""
    return suppression.past_cooldown(
        join_last_message_job(spark, data, campaign=campaign), as_of, days
    )


def never_messaged_job(
    spark: SparkSession, data: InputSource, *, campaign: str = "welcome"
) -> DataFrame:
    """List the contacts who have never been messaged by ``campaign``."""
    history = Inputs.of(spark, data).history()
    return suppression.never_messaged(
        project_contacts_job(spark, data), history, campaign
    )


def to_targets_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show all four audiences in the target schema, before deduplication."""
    return flatten(_audiences_as_targets(spark, data, as_of), "data")


def dedupe_targets_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the row that deduplication keeps for each selected customer of each business."""
    return flatten(
        targets.dedupe_targets(_audiences_as_targets(spark, data, as_of)), "data"
    )


def mark_pending_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Show the final targets of every business, including businesses with no account to publish them."""
    deduped = targets.dedupe_targets(_audiences_as_targets(spark, data, as_of))
    return flatten(targets.mark_pending(deduped, as_of), "data")


def audience_sizes_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the matched rows and resulting targets per account and campaign, without publishing."""
    inputs = Inputs.of(spark, data)
    runnable, _ = accounts.split_runnable(
        accounts.resolve_all_accounts(inputs.tenants())
    )
    return targets.audience_sizes(
        select_audiences(inputs, STANDARD_CAMPAIGNS, as_of),
        accounts.for_campaigns(runnable, names()),
    )


def status_changes_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the change feed updates that modify a message's status."""
    return feed.flatten_changes(feed.status_changes(_message_changes(spark, data)))


def created_to_history_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Show the history rows derived from create events in the change feed."""
    return flatten(feed.created_to_history(_message_changes(spark, data)), "metadata")


def status_change_to_history_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Show the history rows derived from status updates in the change feed."""
    return flatten(
        feed.status_change_to_history(_message_changes(spark, data)), "metadata"
    )


def _audiences_as_targets(
    spark: SparkSession, data: InputSource, as_of: datetime
) -> DataFrame:
    return targets.to_targets(
        select_audiences(Inputs.of(spark, data), STANDARD_CAMPAIGNS, as_of)
    )


def _message_changes(spark: SparkSession, data: InputSource) -> DataFrame:
    return feed.message_changes(Inputs.of(spark, data).feed())
