"""Compliance reports: audits of past sends against campaign rules, contact pressure and campaign reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, unix_date

from washline.clock import day_start
from washline.functions.columns import by_campaign, alias_expressions, partition_window
from washline.functions.dates import local_day, local_month
from washline.operators.messages import buyer_sends, project_sends, distinct_sends
from washline.operators.purchases import LOYALTY_START, purchases
from washline.operators.running import KeyGrouping, as_of_join, earlier
from washline.operators.skew import lookup
from washline.operators.suppression import Cooldowns, history_for
from washline.plans import campaigns
from washline.schemas import BUYER_KEY, CAMPAIGN, CUSTOMER_KEY, RECIPIENT_KEY, SEND_KEY
from washline.sources.inputs import InputSource, Inputs

PRESSURE_DAYS = 7

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def cooldown_violations(history: DataFrame, cooldowns: Cooldowns) -> DataFrame:
    """Return sends within the cooldown of the customer's previous send (allowed or not) for the same campaign."""
    campaign_history = history_for(history, *cooldowns)
    grouping = KeyGrouping.measure(project_sends(campaign_history), RECIPIENT_KEY)
    return (
        grouping.running(
            distinct_sends(campaign_history),
            ["sent_at"],
            previous_sent_at=earlier("max", "sent_at"),
        )
        .filter("previous_sent_at IS NOT NULL")
        .withColumn(
            "days_apart", datediff(local_day("sent_at"), local_day("previous_sent_at"))
        )
        .filter(coalesce(col("days_apart") <= by_campaign(cooldowns), lit(True)))
    )


def cooldown_replay(history: DataFrame, cooldowns: Cooldowns) -> DataFrame:
    """Replay sends with strictly enforced cooldowns, marking each as ``allowed`` or ``blocked_by`` an earlier send.

    A blocked send starts no cooldown, so each result depends on all previous ones. Only the first send of a day can
    be allowed, so the sequential step iterates over a customer's send days and is bounded by the date range.
    """
    campaign_history = history_for(history, *cooldowns)
    day = local_day("sent_at").alias("day")
    last_allowed_sends_sql = """
        aggregate(slice(days, 2, size(days)), array(struct(days[0].day AS day, days[0] AS governing)), (done, next) ->
            array_append(done, struct(
                next.day AS day,
                IF(datediff(next.day, element_at(done, -1).governing.day) > cooldown,
                   next, element_at(done, -1).governing) AS governing)))
    """
    sends = distinct_sends(campaign_history).select("*", day)
    last_allowed_by_day = (
        sends.groupBy(*RECIPIENT_KEY, "day")
        .agg(*alias_expressions(sent_at="min(sent_at)"))
        .groupBy(*RECIPIENT_KEY)
        .agg(*alias_expressions(days="sort_array(collect_list(struct(day, sent_at)))"))
        .withColumn("cooldown", by_campaign(cooldowns).cast("int"))
        .selectExpr(*RECIPIENT_KEY, f"inline({last_allowed_sends_sql})")
    )
    return lookup(sends, last_allowed_by_day, [*RECIPIENT_KEY, "day"]).selectExpr(
        *SEND_KEY,
        "sent_at = governing.sent_at AS allowed",
        "nullif(governing.sent_at, sent_at) AS blocked_by",
    )


def send_eligibility_audit(inputs: Inputs, start: date = LOYALTY_START) -> DataFrame:
    """Check each reactivation and loyalty send against its campaign's rule, using purchases strictly before it."""
    audited_campaigns = (campaigns.reactivation(), campaigns.loyalty())
    sends_with_stats = as_of_join(
        buyer_sends(
            history_for(inputs.history(), *campaigns.names(audited_campaigns)),
            inputs.customers(),
        ),
        purchases(inputs.sales()).withColumn(
            "in_period", col("sold_at") >= day_start(start)
        ),
        BUYER_KEY,
        ("sent_at", "sold_at"),
        ties="later",
        last_purchase_ts=earlier("max", "sold_at"),
        purchase_count=earlier("sum", "int(in_period)"),
    )
    sends_with_stats = sends_with_stats.fillna(0, ["purchase_count"]).withColumn(
        "days_since_last_purchase",
        datediff(local_day("sent_at"), local_day("last_purchase_ts")),
    )
    return sends_with_stats.withColumn(
        "due", by_campaign({c.name: c.rule() for c in audited_campaigns})
    ).selectExpr(
        *SEND_KEY,
        "days_since_last_purchase AS days_idle",
        "purchase_count",
        "CASE WHEN cpf IS NULL THEN 'no_buyer' WHEN due THEN 'due' ELSE 'not_due' END AS verdict",
    )


def contact_pressure(history: DataFrame, days: int = PRESSURE_DAYS) -> DataFrame:
    """Return each customer's total sends across campaigns, rolling ``days``-day peak and first day at that peak."""
    daily_sends = (
        distinct_sends(history)
        .groupBy(*RECIPIENT_KEY, local_day("sent_at").alias("day"))
        .agg(*alias_expressions(n_sends="count(*)"))
    )
    rolling_window = (
        partition_window(CUSTOMER_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        daily_sends.withColumn("in_stretch", F.sum("n_sends").over(rolling_window))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *alias_expressions(
                n_sends="sum(n_sends)",
                n_campaigns="count(DISTINCT campaign_type)",
                peak_sends="max(in_stretch)",
                peak_day="min(struct(-in_stretch, day)).day",
            )
        )
    )


def campaign_reach(history: DataFrame) -> DataFrame:
    """Estimate distinct customers messaged per month and campaign, per campaign, and per business.

    Only sketches are shuffled, never customer ids, and the coarser grains are unions of the monthly sketches.
    """
    # Hash the ids first because the sketch ignores empty strings.
    monthly_sketches = (
        project_sends(history)
        .groupBy(*CAMPAIGN, local_month("sent_at").alias("send_month"))
        .agg(
            *alias_expressions(
                sketch=f"hll_sketch_agg(xxhash64(customer_id), {_HLL_LG_CONFIG_K})"
            )
        )
    )
    monthly_grain = [*CAMPAIGN, "send_month"]
    return (
        monthly_sketches.groupingSets(
            [monthly_grain, CAMPAIGN, ["cnpj"]], *monthly_grain
        )
        .agg(
            *alias_expressions(
                grain="""CASE WHEN grouping(campaign_type) = 1 THEN 'business'
                              WHEN grouping(send_month) = 1 THEN 'campaign' ELSE 'month' END""",
                reach="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select("grain", *monthly_grain, "reach")
    )


def cooldown_violations_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report sends that violated their campaign's cooldown.

    Campaigns only select targets, so a sender can still retry or use a stale list. Returns one row per violation,
    with the previous send and the number of days between them.
    """
    return cooldown_violations(
        Inputs.of(spark, data).history(), campaigns.cooldowns_by_campaign()
    )


def cooldown_replay_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Replay the reactivation and loyalty history with strictly enforced cooldowns.

    Returns one row per send, showing whether it would have been ``allowed`` or ``blocked_by`` an earlier send. Unlike
    in ``cooldown_violations``, a blocked send starts no cooldown.
    """
    cooldowns = campaigns.cooldowns_by_campaign(
        [campaigns.reactivation(), campaigns.loyalty()]
    )
    return cooldown_replay(Inputs.of(spark, data).history(), cooldowns)


def send_eligibility_audit_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Audit past reactivation and loyalty sends against the buyer's purchase history at send time.

    Returns one row per send with the point-in-time inactive days and purchase count, and a verdict of ``due``,
    ``not_due`` or ``no_buyer``.
    """
    return send_eligibility_audit(Inputs.of(spark, data))


def contact_pressure_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report contact frequency to identify customers who are messaged too often.

    Each campaign enforces only its own cooldown. Returns one row per customer with total sends and the seven-day peak.
    """
    return contact_pressure(Inputs.of(spark, data).history())


def approx_campaign_reach_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the number of distinct customers reached.

    Returns rows at three grains: ``month``, ``campaign`` and ``business``. The counts are approximate, with a
    standard error below 1%.
    """
    return campaign_reach(Inputs.of(spark, data).history())
