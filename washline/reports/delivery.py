"""Message delivery reports: status history, delivery rates, latency and unreachable phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washline.functions.columns import alias_expressions, approx_quantiles_sql
from washline.functions.dates import local_day
from washline.operators.feed import STATUS_CHANGE_SOURCE
from washline.operators.messages import LOGGED_AT, message_rows, messages
from washline.operators.running import KeyGrouping, earlier, next_value
from washline.operators.skew import lookup
from washline.schemas import CAMPAIGN, MESSAGE_KEY
from washline.session import stored
from washline.sources.inputs import InputSource, Inputs

# Expected status order for a successfully delivered message.
_STATUS_ORDER_SQL = "array('pending', 'sent', 'delivered')"

DEAD_PHONE_MIN_FAILURES = 2


def message_status_timeline(history: DataFrame) -> DataFrame:
    """Return each message's status intervals, numbered from 1. The current interval has a null ``valid_to``."""
    status_log = message_rows(history).selectExpr(
        *MESSAGE_KEY, f"{LOGGED_AT} AS valid_from", "status"
    )
    status_log = status_log.filter("valid_from IS NOT NULL")
    grouping = KeyGrouping.measure(status_log, MESSAGE_KEY)
    order_cols = ["valid_from", "status"]
    with_previous = grouping.running(
        status_log, order_cols, previous=earlier("max", "struct(valid_from, status)")
    )
    changes = with_previous.filter("previous IS NULL OR NOT previous.status <=> status")
    intervals = grouping.running(
        changes,
        order_cols,
        n_before=earlier("sum", "1L"),
        valid_to=next_value("valid_from"),
    )
    return intervals.selectExpr(
        *MESSAGE_KEY,
        "int(coalesce(n_before, 0) + 1) AS seq",
        "status",
        "valid_from",
        "valid_to",
    )


def delivery_rates(history: DataFrame) -> DataFrame:
    """Count messages by first attempt date and outcome. ``n_recovered`` counts those delivered despite a failure."""
    return (
        messages(history)
        .filter("sent_at IS NOT NULL")
        .groupBy(*CAMPAIGN, local_day("sent_at").alias("send_day"))
        .agg(
            *alias_expressions(
                n_messages="count(*)",
                n_delivered="count_if(outcome = 'delivered')",
                n_failed="count_if(outcome = 'failed')",
                n_open="count_if(outcome = 'open')",
                n_recovered="count_if(outcome = 'delivered' AND ever_failed)",
            )
        )
        .selectExpr("*", "n_delivered / n_messages AS delivery_rate")
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Return each status transition's message count, share within its source status, and whether it is backwards."""
    changes = message_rows(
        history.filter(f"metadata.source = '{STATUS_CHANGE_SOURCE}'")
    ).selectExpr(
        *MESSAGE_KEY,
        "coalesce(previous_status, '') AS from_status",
        "coalesce(status, '') AS to_status",
    )
    counts = changes.groupBy(*CAMPAIGN, "from_status", "to_status").agg(
        *alias_expressions(n_messages="count(DISTINCT message_id)")
    )
    to_position = f"array_position({_STATUS_ORDER_SQL}, to_status)"
    from_position = f"array_position({_STATUS_ORDER_SQL}, from_status)"
    return counts.selectExpr(
        "*",
        "n_messages / sum(n_messages) OVER (PARTITION BY cnpj, campaign_type, from_status) AS share",
        f"{to_position} > 0 AND {to_position} < {from_position} AS backwards",
    )


def dead_phones(
    history: DataFrame, min_failures: int = DEAD_PHONE_MIN_FAILURES
) -> DataFrame:
    """Return phone numbers with at least ``min_failures`` failed messages since their last successful delivery."""
    phone_key = ["cnpj", "phone"]
    completed = messages(history).filter(
        "sent_at IS NOT NULL AND phone IS NOT NULL AND outcome != 'open'"
    )
    outcomes = stored(completed.select(*phone_key, "sent_at", "outcome"))
    last_deliveries = (
        outcomes.filter("outcome = 'delivered'")
        .groupBy(*phone_key)
        .agg(*alias_expressions(last_delivered_at="max(sent_at)"))
    )
    return (
        lookup(
            outcomes.filter("outcome = 'failed'"), last_deliveries, phone_key, "left"
        )
        .filter("last_delivered_at IS NULL OR sent_at > last_delivered_at")
        .groupBy(*phone_key)
        .agg(
            *alias_expressions(
                n_failed="count(*)",
                failing_since="min(sent_at)",
                last_delivered_at="max(last_delivered_at)",
            )
        )
        .filter(f"n_failed >= {min_failures}")
    )


def delivery_latency(history: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 latency from a message's first attempt to its delivery."""
    return (
        messages(history)
        .filter("delivered_at >= sent_at")
        .selectExpr(
            *CAMPAIGN,
            "(unix_micros(delivered_at) - unix_micros(sent_at)) div 1000 AS latency_ms",
        )
        .groupBy(*CAMPAIGN)
        .agg(
            *alias_expressions(
                n_messages="count(*)",
                ms=approx_quantiles_sql("latency_ms", 0.5, 0.9, 0.99),
            )
        )
        .selectExpr(
            *CAMPAIGN,
            "n_messages",
            "ms[0] AS p50_ms",
            "ms[1] AS p90_ms",
            "ms[2] AS p99_ms",
        )
    )


def message_status_timeline_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Collapse each message's log rows into status intervals.

    Returns one row per interval with its start and end, to show where messages are delayed. The open-ended interval
    holds the message's current status.
    """
    return message_status_timeline(Inputs.of(spark, data).history())


def delivery_rates_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report daily message delivery rates.

    Returns one row per business, campaign and first attempt date. Each message is counted once, regardless of its
    number of log rows and retries.
    """
    return delivery_rates(Inputs.of(spark, data).history())


def status_transitions_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarize message status transitions.

    Returns one row per business, campaign and transition, with its share of all transitions from that status. A
    transition flagged ``backwards``, such as delivered to sent, indicates a fault in the sender or the feed.
    """
    return status_transitions(Inputs.of(spark, data).history())


def dead_phones_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report phone numbers with repeated delivery failures.

    Returns one row per business and phone with two or more failed messages since the last successful delivery,
    including when the failures began.
    """
    return dead_phones(Inputs.of(spark, data).history())


def approx_delivery_latency_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate message delivery latency.

    Returns one row per business and campaign with the p50, p90 and p99 in milliseconds, each with a rank error of at
    most 0.05%.
    """
    return delivery_latency(Inputs.of(spark, data).history())
