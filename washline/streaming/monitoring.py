"""Monitor the sender: current message state, hourly delivery counts and overdue message alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import alias_expressions
from washline.functions.dates import hour_start, add_hours
from washline.operators.feed import message_events, recordable_events
from washline.schemas import CAMPAIGN, MESSAGE_KEY
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace
from washline.streaming.redelivery import deduplicate_events
from washline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch,
    run_streams,
)
from washline.streaming.sinks import UpsertTable

OVERDUE_HOURS = 24


def track_message_state(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> UpsertTable:
    """Upsert each message's current document. Deletes are kept as tombstones, so late events cannot undo them."""
    changes_df = message_events(
        feed_df.filter("op IN ('create', 'update', 'delete')")
    ).selectExpr(
        *MESSAGE_KEY, "after.*", "event_id", "changed_at", "op = 'delete' AS deleted"
    )
    table = UpsertTable(
        workspace.folder / "message_state",
        changes_df.schema,
        MESSAGE_KEY,
        ["changed_at", "event_id"],
    )
    run_streams(
        workspace, pace, message_state=changes_df.writeStream.foreachBatch(table.write)
    )
    return table


def track_delivery_counts(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> UpsertTable:
    """Maintain hourly counts of deduplicated recordable events. Late events update the hour in which they occurred."""
    counts_df = (
        deduplicate_events(
            recordable_events(feed_df).select(
                "event_id", *CAMPAIGN, "op", "after.status", "changed_at"
            )
        )
        .groupBy(*CAMPAIGN, hour_start("changed_at").alias("hour_start"))
        .agg(
            *alias_expressions(
                n_events="count(*)",
                n_created="count_if(op = 'create')",
                n_sent="count_if(status = 'sent')",
                n_delivered="count_if(status = 'delivered')",
                n_failed="count_if(status = 'failed')",
            )
        )
    )
    table = UpsertTable(
        workspace.folder / "delivery_counts",
        counts_df.schema,
        [*CAMPAIGN, "hour_start"],
    )
    run_streams(
        workspace,
        pace,
        delivery_counts=foreach_batch(counts_df, table.write).outputMode("update"),
    )
    return table


def track_alerts(
    workspace: Workspace,
    feed_df: DataFrame,
    pace: TriggerConfig = AVAILABLE_NOW,
    overdue_hours: int = OVERDUE_HOURS,
) -> UpsertTable:
    """Maintain alerts for messages with no delivered, failed or delete event within ``overdue_hours`` of creation.

    No event signals that a message is overdue, so its alert is written immediately and takes effect at its
    ``deadline``. A resolution that occurred by the deadline deletes the alert, even if the event arrives late.
    """
    is_resolved = "op = 'delete' OR after.status IN ('delivered', 'failed')"
    alerts_df = (
        message_events(feed_df)
        .groupBy(*MESSAGE_KEY)
        .agg(
            *alias_expressions(
                opened_at="min(IF(op = 'create', changed_at, NULL))",
                resolved_at=f"min(IF({is_resolved}, changed_at, NULL))",
            )
        )
        .filter("opened_at IS NOT NULL")
        .withColumn("deadline", add_hours("opened_at", overdue_hours))
        .selectExpr("*", "(resolved_at <= deadline) IS TRUE AS deleted")
    )
    table = UpsertTable(workspace.folder / "alerts", alerts_df.schema, MESSAGE_KEY)
    run_streams(
        workspace,
        pace,
        alerts=foreach_batch(alerts_df, table.write).outputMode("update"),
    )
    return table


def stream_message_state_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate the sender's message documents to a table.

    Creates, updates and deletes are applied to the ``message_state`` table in event-time order rather than arrival
    order. Returns one row per non-deleted message.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return track_message_state(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    ).read()


def stream_delivery_counts_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live throughput and failure counts for the sender.

    The ``delivery_counts`` table has one row per business, campaign and hour, which is updated when late events
    arrive. Returns its current rows.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return track_delivery_counts(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    ).read()


def stream_overdue_messages_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flag messages that were not resolved within 24 hours.

    Returns the rows of the ``alerts`` table whose deadline is at or before ``as_of``. An alert is deleted if a late
    event shows that its message was resolved on time.
    """
    workspace = Workspace.at(spark, data, out_dir)
    alerts_df = track_alerts(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    ).read()
    return alerts_df.filter(col("deadline") <= as_of).drop("deadline")
