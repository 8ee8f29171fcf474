"""Write message events to the history so later runs can suppress recently contacted customers."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from washline.functions.columns import flatten
from washline.operators.feed import (
    flatten_changes,
    with_reject_reason,
    message_changes,
    recordable_events,
    to_history,
    with_business,
)
from washline.operators.suppression import last_message
from washline.schemas import TIMESTAMP, RECIPIENT_KEY, STRING, struct
from washline.session import run_concurrently
from washline.sources.batches import INITIAL_BATCH, BatchLog
from washline.sources.inputs import InputSource
from washline.sources.tables import Table
from washline.sources.workspace import Workspace
from washline.streaming.redelivery import deduplicate_events
from washline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch,
    run_streams,
)
from washline.streaming.sinks import UpsertTable

LAST_MESSAGES_SCHEMA = struct(
    cnpj=STRING, campaign_type=STRING, customer_id=STRING, last_message_sent=TIMESTAMP
)


def record_history(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> BatchLog:
    """Append valid create and status change events to the history, and quarantine rejected events.

    The stream is stateless, so redelivered events produce duplicate rows. These do not affect audiences, which only
    query the latest send or whether any send exists.
    """
    return _write_history_and_quarantine(
        workspace, with_reject_reason(message_changes(feed_df)), "", pace
    )


def record_deduplicated_history(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> BatchLog:
    """Deduplicate events by ``event_id``, append the valid ones to the history, and quarantine the rest."""
    return _write_history_and_quarantine(
        workspace,
        deduplicate_events(with_reject_reason(message_changes(feed_df))),
        "_once",
        pace,
    )


def record_rekeyed_history(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> BatchLog:
    """Like :func:`record_history`, but first resolve the business identifier in each event's path to its CNPJ.

    Events that match no known business are also rejected, with reason ``unknown_business``.
    """
    validated_df = with_reject_reason(
        with_business(message_changes(feed_df), workspace.inputs.tenants())
    )
    reject_reason = expr(
        "coalesce(reject_reason, IF(cnpj IS NULL, 'unknown_business', NULL))"
    )
    return _write_history_and_quarantine(
        workspace,
        validated_df.withColumn("reject_reason", reject_reason),
        "_rekeyed",
        pace,
    )


def track_last_messages(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> UpsertTable:
    """Upsert each customer's latest send time per campaign, seeded from the history. Late events never decrease it."""
    table = UpsertTable(
        workspace.folder / "last_messages",
        LAST_MESSAGES_SCHEMA,
        RECIPIENT_KEY,
        ["last_message_sent"],
    )
    table.write(last_message(workspace.inputs.history()), INITIAL_BATCH)
    sent_df = to_history(recordable_events(feed_df)).filter("customer_id IS NOT NULL")
    changes_df = sent_df.selectExpr(*RECIPIENT_KEY, "sent_at AS last_message_sent")
    run_streams(
        workspace, pace, last_messages=changes_df.writeStream.foreachBatch(table.write)
    )
    return table


def summarise_history(workspace: Workspace) -> DataFrame:
    """Incrementally update the ``history_summary`` table and return each customer's latest send per campaign.

    Reads the history rather than the feed, so it includes rows from every stream, backfill and repair. The merge is
    idempotent, so the update can safely be interrupted at any point.
    """
    history = workspace.history
    checkpoints = workspace.versions("history_summary/_positions")
    table = UpsertTable(
        workspace.folder / "history_summary",
        LAST_MESSAGES_SCHEMA,
        RECIPIENT_KEY,
        ["last_message_sent"],
    )
    history.open()
    position = history.position()
    checkpoint = checkpoints.latest()
    new_df = (
        history.added_since(json.loads((checkpoint / "position").read_bytes()))
        if checkpoint
        else history.read()
    )
    table.write(last_message(new_df), table.log.batches.last() + 1)
    with checkpoints.publishing() as version:
        (version / "position").write_bytes(json.dumps(position).encode())
    return table.read()


def read_message_changes_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Log all message create and update events, including invalid ones, keyed by their path segments."""
    workspace = Workspace.at(spark, data, out_dir)
    changes_df = flatten_changes(
        message_changes(workspace.inputs.feed_stream(pace.files_per_batch))
    )
    table = Table(workspace.folder / "message_changes", changes_df.schema)
    run_streams(workspace, pace, message_changes=table.stream_writer(changes_df))
    return table.read()


def record_history_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the sender's message events into the history.

    These rows start the cooldown periods. Every valid create or status change adds a row, even if redelivered;
    rejected events go to ``rejected_stream``. Returns all rows the stream has recorded so far.
    """
    workspace = Workspace.at(spark, data, out_dir)
    history_log = record_history(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    )
    return flatten(history_log.read().drop("event_id", "batch"), "metadata")


def stream_history_once_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Like ``record_history``, but deduplicate redelivered events.

    Use only one of the two jobs per output folder. This one keeps the history free of duplicates, at the cost of
    retaining every event ID in state. Rejected events go to ``rejected_stream_once``. Returns all rows the stream has
    recorded, including ``event_id``.
    """
    workspace = Workspace.at(spark, data, out_dir)
    history_log = record_deduplicated_history(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    )
    return flatten(history_log.read().drop("batch"), "metadata")


def stream_last_message_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest send time per customer and campaign for cooldown checks.

    The ``last_messages`` table is seeded once from the history, then updated from the feed. Returns its current rows.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return track_last_messages(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    ).read()


def _write_history_and_quarantine(
    workspace: Workspace, validated_df: DataFrame, suffix: str, pace: TriggerConfig
) -> BatchLog:
    """Read the stream once, routing each batch's valid events to the history and rejected events to quarantine."""
    history = workspace.history.streams[f"streamed{suffix}"]
    quarantine = BatchLog(
        Table(workspace.folder / f"rejected_stream{suffix}", validated_df.schema)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            workspace.spark,
            lambda: history.write(
                to_history(batch_df.filter("reject_reason IS NULL")), batch_id
            ),
            lambda: quarantine.write(
                batch_df.filter("reject_reason IS NOT NULL"), batch_id
            ),
        )

    run_streams(
        workspace,
        pace,
        **{f"history{suffix}": foreach_batch(validated_df, process_batch)},
    )
    return history
