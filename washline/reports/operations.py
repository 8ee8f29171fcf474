"""Daily operational checks: campaign run coverage per account and pre-send target validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    when,
)

from washline.clock import DEFAULT_AS_OF, day_start
from washline.functions.columns import by_campaign, alias_expressions
from washline.functions.dates import local_day
from washline.operators.accounts import (
    resolve_all_accounts,
    requested_campaigns,
    split_runnable,
    with_account_settings,
)
from washline.operators.calendar import with_days_since
from washline.operators.skew import distinct_businesses, lookup
from washline.operators.suppression import in_cooldown, is_blocking
from washline.plans.campaigns import cooldowns_by_campaign, names
from washline.plans.replay import DateRange, audience_backfill
from washline.reports.compliance import PRESSURE_DAYS
from washline.reports.delivery import dead_phones
from washline.schemas import RECIPIENT_KEY, SNAPSHOT_KEY, TARGET_KEY
from washline.sources.inputs import InputSource, Inputs
from washline.sources.workspace import Workspace

# A target is valid on its publication day and the next, provided the customer is below the weekly frequency cap.
MAX_AGE_DAYS = 1
WEEKLY_CAP = 2


def run_coverage(inputs: Inputs, date_range: DateRange) -> DataFrame:
    """Return audience size, request count and a ``missed`` flag per account, campaign and day with customers due."""
    recent_requests = inputs.requests().filter(
        col("requested_at") >= day_start(date_range.first)
    )
    request_counts = (
        requested_campaigns(recent_requests, names())
        .groupBy(*SNAPSHOT_KEY, local_day("requested_at").alias("run_date"))
        .agg(*alias_expressions(n_requests="count(*)"))
    )
    accounts, _ = split_runnable(resolve_all_accounts(inputs.tenants()))
    return (
        audience_backfill(inputs, date_range)
        .join(accounts, "cnpj")
        .join(request_counts, [*SNAPSHOT_KEY, "run_date"], "left")
        .fillna(0, ["n_requests"])
        .selectExpr(
            *SNAPSHOT_KEY,
            "run_date",
            "n_targets AS n_due",
            "n_requests",
            "n_requests = 0 AS missed",
        )
    )


def screen_targets(
    inputs: Inputs,
    as_of: datetime,
    max_age_days: int = MAX_AGE_DAYS,
    weekly_cap: int = WEEKLY_CAP,
) -> DataFrame:
    """Return each pending target with the first matching ``verdict``.

    ``no_business``: the account no longer has a business. ``messaged``: the campaign has messaged the customer since
    the target was published. ``expired``: the target is older than ``max_age_days``. ``cooldown``: an earlier message
    from the campaign still blocks it. ``dead_phone``: the number has repeated delivery failures. ``duplicate``: another
    account of the business sends the same message. ``capped``: sends in the last seven days plus the targets approved
    here, in campaign priority order, already reach ``weekly_cap``. Otherwise ``send``.
    """
    pending = with_account_settings(
        inputs.stored_targets().filter("status = 'pending'"), inputs.tenants()
    )
    history = inputs.of_businesses(distinct_businesses(pending)).in_view(
        inputs.history()
    )
    targets = lookup(pending, dead_phones(history), ["cnpj", "phone"], "left")
    targets = with_days_since(targets, {"age_days": "created_at"}, as_of)

    # Compute each recipient's latest send and seven-day send count in a single pass over the history.
    recent_sent_at = when(
        in_cooldown("sent_at", as_of, PRESSURE_DAYS - 1), col("sent_at")
    )
    history_by_recipient = history.filter("customer_id IS NOT NULL").groupBy(
        *RECIPIENT_KEY
    )
    recipient_stats = history_by_recipient.agg(
        F.max("sent_at").alias("last_sent"),
        count_distinct(recent_sent_at).alias("n_sends"),
        bool_or(is_blocking(cooldowns_by_campaign(), as_of)).alias("blocks"),
    )
    # A customer has one row per campaign and account here, so these windows are small and share one shuffle.
    customer_window = "PARTITION BY customer_id, cnpj"
    recipient_window = "PARTITION BY customer_id, cnpj, campaign_type"
    priority = coalesce(
        by_campaign({name: rank for rank, name in enumerate(names())}),
        lit(len(names())),
    )
    return (
        targets.select(
            "tenant_id",
            *RECIPIENT_KEY,
            "phone",
            "created_at",
            "age_days",
            "failing_since",
        )
        .unionByName(recipient_stats, allowMissingColumns=True)
        .withColumns(
            {
                "n_sends": expr(f"coalesce(sum(n_sends) OVER ({customer_window}), 0)"),
                "priority": priority,
            }
        )
        .selectExpr(
            "*",
            f"""CASE WHEN coalesce(cnpj, '') = '' THEN 'no_business'
                     WHEN max(last_sent) OVER ({recipient_window}) >= created_at THEN 'messaged'
                     WHEN age_days > {max_age_days} THEN 'expired'
                     WHEN bool_or(blocks) OVER ({recipient_window}) THEN 'cooldown'
                     WHEN failing_since IS NOT NULL THEN 'dead_phone' END AS refusal""",
        )
        .filter("tenant_id IS NOT NULL")
        .selectExpr(
            "*",
            f"refusal IS NULL AND tenant_id = min(IF(refusal IS NULL, tenant_id, NULL)) OVER ({recipient_window}) AS fit",
        )
        .selectExpr(
            *TARGET_KEY,
            "phone",
            f"""CASE WHEN NOT fit THEN coalesce(refusal, 'duplicate')
                     WHEN n_sends + count_if(fit) OVER ({customer_window} ORDER BY priority, campaign_type) > {weekly_cap}
                         THEN 'capped'
                     ELSE 'send' END AS verdict""",
        )
    )


def run_coverage_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Report daily campaign run coverage per account, flagging missed runs and counting the customers due."""
    return run_coverage(Inputs.of(spark, data), DateRange.of_past_runs(as_of, days))


def screen_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate pending targets just before sending, and report the reason for each rejection."""
    return screen_targets(Workspace.at(spark, data, out_dir).inputs, as_of)
