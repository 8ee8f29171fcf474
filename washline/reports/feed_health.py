"""Completeness and timeliness checks for the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from washline.functions.columns import alias_expressions
from washline.functions.dates import add_hours, local_day
from washline.operators.feed import (
    IS_CHANGE,
    IS_STATUS_UNCHANGED,
    REJECT_REASON,
    is_message_path,
    message_events,
)
from washline.operators.running import KeyGrouping, earlier
from washline.schemas import MESSAGE_KEY
from washline.sources.inputs import InputSource, Inputs

LATE_AFTER_HOURS = 1


def feed_outcome_report(feed: DataFrame) -> DataFrame:
    """Count deliveries, distinct events by ingestion outcome, and late-arriving events per arrival date."""
    outcome = when(~(expr(IS_CHANGE) & is_message_path()), "ignored").otherwise(
        expr(
            f"IF({IS_STATUS_UNCHANGED}, 'unchanged', IF({REJECT_REASON} IS NULL, 'recorded', 'rejected'))"
        )
    )
    events = feed.groupBy(
        "event_id",
        local_day("received_at").alias("received_day"),
        outcome.alias("outcome"),
        (col("received_at") > add_hours("changed_at", LATE_AFTER_HOURS)).alias("late"),
    ).agg(*alias_expressions(n_deliveries="count(*)"))
    return events.groupBy("received_day").agg(
        *alias_expressions(
            n_rows="sum(n_deliveries)",
            n_events="count(*)",
            n_ignored="count_if(outcome = 'ignored')",
            n_unchanged="count_if(outcome = 'unchanged')",
            n_recorded="count_if(outcome = 'recorded')",
            n_rejected="count_if(outcome = 'rejected')",
            n_late="count_if(late)",
        )
    )


def feed_sequence_gaps(feed: DataFrame) -> DataFrame:
    """Return events that follow a gap: a message's non-create first event, or a status mismatch with the prior one."""
    deliveries = message_events(feed).selectExpr(
        *MESSAGE_KEY,
        "changed_at",
        "event_id",
        "op",
        "before.status AS found_status",
        "after.status AS left_status",
    )
    with_previous = KeyGrouping.measure(deliveries, MESSAGE_KEY).running(
        deliveries.distinct(),
        ["changed_at", "event_id"],
        previous=earlier("max", "struct(changed_at, event_id, left_status)"),
    )
    gaps = with_previous.filter(
        "IF(previous IS NULL, op != 'create', NOT found_status <=> previous.left_status)"
    )
    return gaps.selectExpr(
        "event_id",
        *MESSAGE_KEY,
        "IF(previous IS NULL, 'no_create', 'broken_chain') AS problem",
        "previous.event_id AS previous_event_id",
        "previous.left_status AS expected_status",
        "found_status",
    )


def feed_outcome_report_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Reconcile each day's feed events by their ingestion outcome in the message history.

    Returns one row per arrival date. Ignored, unchanged, recorded and rejected events sum to ``n_events``;
    ``n_rows - n_events`` is the number of redeliveries.
    """
    return feed_outcome_report(Inputs.of(spark, data).feed())


def feed_sequence_gaps_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect sequence gaps that indicate missing feed events.

    Returns one row per event that is its message's first but not a create (``no_create``), or whose ``before.status``
    differs from the previous event's ``after.status`` (``broken_chain``).
    """
    return feed_sequence_gaps(Inputs.of(spark, data).feed())
