"""Audience selection diagnostics and what-if analysis of campaign settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, isnotnull, lit

from washline.clock import DEFAULT_AS_OF, run_day
from washline.functions.columns import by_campaign, alias_expressions
from washline.functions.dates import registration_day
from washline.functions.identifiers import is_dialable
from washline.operators.accounts import for_campaigns
from washline.operators.calendar import with_days_since
from washline.operators.contacts import project_contacts, reachable_customers
from washline.operators.messages import messages
from washline.operators.purchases import (
    has_used_voucher,
    join_purchases,
    purchase_profile,
)
from washline.operators.skew import lookup
from washline.operators.suppression import (
    blocked_recipients,
    history_for,
    is_blocking,
    last_message,
    never_messaged,
)
from washline.operators.targets import dedupe_targets, to_targets
from washline.plans.audiences import (
    select_candidates,
    select_eligible_rows,
    run_all_campaigns,
)
from washline.plans.campaigns import (
    STANDARD_CAMPAIGNS,
    Campaign,
    cooldowns_by_campaign,
    names,
)
from washline.schemas import CAMPAIGN, CUSTOMER_KEY, MESSAGE_KEY, RECIPIENT_KEY
from washline.sources.inputs import InputSource, Inputs

# Parameter grid for the sweep: inactive days for reactivation, purchase counts for loyalty, and cooldown days for both.
SWEEP_THRESHOLDS = {
    "reactivation": [30, 60, 90, 120, 180],
    "loyalty": [3, 5, 8, 12, 20],
}
SWEEP_COOLDOWNS = (15, 30, 60)


def customer_funnel_counts(
    inputs: Inputs, campaigns: Sequence[Campaign], as_of: datetime
) -> DataFrame:
    """Return funnel counts for each customer who matches a campaign's rule.

    Counts the customer's rows that match the rule (``n_rule``), are also reachable (``n_reachable``) and also pass
    the voucher check (``n_clear``). ``blocked`` indicates whether message history suppresses the customer.
    """
    counts = (
        select_candidates(inputs, campaigns, as_of)
        .withColumn("reachable", isnotnull("customer_id") & is_dialable())
        .groupBy(*RECIPIENT_KEY)
        .agg(
            *alias_expressions(
                n_rule="count(*)",
                n_reachable="count_if(reachable)",
                n_clear="count_if(reachable AND NOT recent_voucher)",
            )
        )
    )
    blocked = blocked_recipients(
        inputs.history(), cooldowns_by_campaign(campaigns), as_of
    ).selectExpr("*", "true AS blocked")
    return counts.join(blocked, RECIPIENT_KEY, "left").fillna(False, ["blocked"])


def audience_funnel(
    inputs: Inputs, as_of: datetime, campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS
) -> DataFrame:
    """Count the customer rows left after each funnel stage, and the resulting targets, per business and campaign."""
    stage_exprs = {
        "n_rule": "sum(n_rule)",
        "n_reachable": "sum(n_reachable)",
        "n_unblocked": "sum(n_reachable) FILTER (WHERE NOT blocked)",
        "n_selected": "sum(n_clear) FILTER (WHERE NOT blocked)",
        "n_targets": "count_if(n_clear > 0 AND NOT blocked)",
    }
    funnel = (
        customer_funnel_counts(inputs, campaigns, as_of)
        .groupBy(*CAMPAIGN)
        .agg(*alias_expressions(**stage_exprs))
    )
    row_counts = (
        inputs.customers().groupBy("cnpj").agg(*alias_expressions(n_rows="count(*)"))
    )
    return (
        for_campaigns(row_counts, names(campaigns))
        .join(funnel, CAMPAIGN, "left")
        .fillna(0, list(stage_exprs))
    )


def exclusion_reasons(
    inputs: Inputs, as_of: datetime, campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS
) -> DataFrame:
    """Return the first applicable reason for each excluded candidate: ``no_phone``, ``messaged`` or ``voucher``."""
    excluded = customer_funnel_counts(inputs, campaigns, as_of).filter(
        "customer_id IS NOT NULL AND (blocked OR n_clear = 0)"
    )
    reason = "CASE WHEN n_reachable = 0 THEN 'no_phone' WHEN blocked THEN 'messaged' ELSE 'voucher' END AS reason"
    return excluded.selectExpr(*RECIPIENT_KEY, reason)


def audience_overlap(targets: DataFrame) -> DataFrame:
    """Count each account's customers by the exact combination of campaigns that target them."""
    per_customer = targets.groupBy("tenant_id", "customer_id").agg(
        *alias_expressions(
            campaigns="array_join(sort_array(collect_set(campaign_type)), '+')",
            n_campaigns="int(count(*))",
        )
    )
    return per_customer.groupBy("tenant_id", "campaigns", "n_campaigns").agg(
        *alias_expressions(n_customers="count(*)")
    )


def threshold_sweep(
    inputs: Inputs,
    as_of: datetime,
    thresholds: Mapping[str, Sequence[int]] = SWEEP_THRESHOLDS,
    cooldown_days: Sequence[int] = SWEEP_COOLDOWNS,
) -> DataFrame:
    """Compute each business's reactivation and loyalty audience sizes for every threshold and cooldown.

    Customers are pre-aggregated by the two values that determine eligibility: ``level`` (inactive days or purchase
    count) and the age of their latest message. The grid is evaluated on those counts, so extra settings are cheap.
    """
    contacts = reachable_customers(
        project_contacts(inputs.customers().filter("id IS NOT NULL"))
    )
    levels = (
        join_purchases(
            contacts,
            purchase_profile(inputs.sales(), as_of).filter(~has_used_voucher()),
        )
        .selectExpr(
            *CUSTOMER_KEY,
            "days_since_last_purchase AS reactivation",
            "purchase_count AS loyalty",
        )
        .unpivot(CUSTOMER_KEY, list(thresholds), "campaign_type", "level")
        .filter(
            col("level")
            >= by_campaign({name: min(values) for name, values in thresholds.items()})
        )
        .groupBy(*RECIPIENT_KEY)
        .agg(*alias_expressions(level="max(level)"))
    )
    recent_history = inputs.history().filter(
        is_blocking(dict.fromkeys(thresholds, max(cooldown_days)), as_of)
    )
    message_ages = with_days_since(
        last_message(recent_history), {"message_age": "last_message_sent"}, as_of
    )
    counts = (
        levels.join(message_ages, RECIPIENT_KEY, "left")
        .groupBy(*CAMPAIGN, "level", "message_age")
        .agg(*alias_expressions(n="count(*)"))
    )
    business_campaigns = for_campaigns(
        inputs.customers().select("cnpj").distinct(), list(thresholds)
    )
    is_eligible = "level >= threshold AND (message_age <= cooldown_days) IS NOT TRUE"
    return (
        business_campaigns.join(counts, CAMPAIGN, "left")
        .withColumn(
            "threshold",
            explode(
                by_campaign(
                    {name: lit(list(values)) for name, values in thresholds.items()}
                )
            ),
        )
        .withColumn("cooldown_days", explode(lit(list(cooldown_days))))
        .groupBy(*CAMPAIGN, "threshold", "cooldown_days")
        .agg(*alias_expressions(n_targets=f"sum(IF({is_eligible}, n, 0))"))
    )


def missed_welcomes(
    customers: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return reachable customers who registered before yesterday and have no welcome message, with days overdue."""
    yesterday = lit(run_day(as_of, -1))
    earlier_registrations = (
        reachable_customers(project_contacts(customers.filter("id IS NOT NULL")))
        .withColumn("day", registration_day())
        .filter(col("day") < yesterday)
        .groupBy(*CUSTOMER_KEY)
        .agg(*alias_expressions(registration_day="min(day)"))
    )
    missed = never_messaged(earlier_registrations, history, "welcome")
    return missed.withColumn("days_late", datediff(yesterday, "registration_day"))


def failed_send_retries(
    inputs: Inputs, as_of: datetime, campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS
) -> DataFrame:
    """Return eligible customers suppressed only by failed messages, with the phone to retry and the failure count."""
    history = history_for(inputs.history(), *names(campaigns))
    failed_messages = (
        messages(history)
        .filter("outcome = 'failed'")
        .selectExpr(*MESSAGE_KEY, "true AS failed")
    )
    recipient_messages = (
        history.filter("customer_id IS NOT NULL")
        .select(
            *RECIPIENT_KEY,
            "metadata.message_id",
            is_blocking(cooldowns_by_campaign(campaigns), as_of).alias("blocks"),
        )
        .groupBy(*RECIPIENT_KEY, "message_id")
        .agg(*alias_expressions(blocks="bool_or(blocks IS TRUE)"))
    )
    blocked_by_failures = (
        lookup(recipient_messages, failed_messages, MESSAGE_KEY, "left")
        .groupBy(*RECIPIENT_KEY)
        .agg(
            *alias_expressions(
                n_failed="count(failed)",
                all_failed="bool_and(failed IS TRUE) FILTER (WHERE blocks)",
            )
        )
        .filter("all_failed")
    )
    eligible_targets = dedupe_targets(
        to_targets(select_eligible_rows(inputs, campaigns, as_of))
    )
    return eligible_targets.join(blocked_by_failures, RECIPIENT_KEY).select(
        *RECIPIENT_KEY, "phone", "n_failed"
    )


def audience_funnel_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report each campaign's selection funnel, from the full customer list to the final targets.

    Returns one row per business and campaign, with the counts remaining after the campaign rule, phone validation,
    cooldown, voucher check and deduplication.
    """
    return audience_funnel(Inputs.of(spark, data), as_of)


def exclusion_reasons_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report why customers who match a campaign's rule are excluded from today's audience.

    Returns one row per campaign and excluded customer, with the reason: ``no_phone`` (unreachable), ``messaged``
    (suppressed by an earlier message) or ``voucher`` (recent voucher use).
    """
    return exclusion_reasons(Inputs.of(spark, data), as_of)


def audience_overlap_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the overlap between today's campaign audiences.

    Returns one row per account and campaign combination, such as ``birthday+loyalty``, with its customer count.
    """
    return audience_overlap(run_all_campaigns(Inputs.of(spark, data), as_of))


def threshold_sweep_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Evaluate alternative reactivation and loyalty settings without publishing anything.

    Returns one row per business, campaign, threshold and cooldown, with the resulting target count.
    """
    return threshold_sweep(Inputs.of(spark, data), as_of)


def missed_welcomes_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List registered customers who were never sent a welcome message.

    The welcome campaign considers each customer on one day only and does not backfill. Returns one row per missed
    reachable customer, with the days overdue in ``days_late``.
    """
    inputs = Inputs.of(spark, data)
    return missed_welcomes(inputs.customers(), inputs.history(), as_of)


def failed_send_retries_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List customers to retry because their recent messages failed to deliver.

    Failed messages still trigger a cooldown. Returns one row per campaign and otherwise eligible customer, with the
    phone and failure count.
    """
    return failed_send_retries(Inputs.of(spark, data), as_of)
