"""Daily jobs that process the streaming backlog before publishing campaigns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import flatten
from washline.plans.campaigns import STANDARD_CAMPAIGNS
from washline.plans.publisher import Publisher
from washline.session import run_concurrently
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace
from washline.streaming.buyers import get_profiles_as_of, track_purchase_totals
from washline.streaming.history import (
    record_history,
    record_rekeyed_history,
    summarise_history,
)


def ingest_then_publish_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest pending feed events into the message history, then publish the daily campaigns.

    Ingesting first avoids retargeting customers whose messages are still pending in the feed. Returns the new targets.
    """
    workspace = Workspace.at(spark, data, out_dir)
    feed_df = workspace.inputs.feed_stream()
    run_concurrently(
        spark, workspace.history.open, lambda: record_history(workspace, feed_df)
    )
    return flatten(
        Publisher.for_accounts(workspace, as_of).publish_all(
            STANDARD_CAMPAIGNS, reuse_targets=True
        ),
        "data",
    )


def rekey_then_publish_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Like ``ingest_then_publish``, but for a sender that keys messages by account or by ``CNPJ_<number>``.

    These events would not trigger a cooldown as is. They are rekeyed by business, so a send from one account applies
    to all accounts of that business. Incomplete events and events with no matching business are quarantined in
    ``rejected_stream_rekeyed``. Returns the new targets.
    """
    workspace = Workspace.at(spark, data, out_dir)
    feed_df = workspace.inputs.feed_stream()
    run_concurrently(
        spark,
        workspace.history.open,
        lambda: record_rekeyed_history(workspace, feed_df),
    )
    return flatten(
        Publisher.for_accounts(workspace, as_of).publish_all(
            STANDARD_CAMPAIGNS, reuse_targets=True
        ),
        "data",
    )


def publish_incrementally_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish all campaigns from incrementally maintained purchase totals and latest messages.

    Produces the same targets and history as ``ingest_then_publish``. After the first run on an output directory, the
    daily cost scales with the number of customers and that day's sales and events, rather than all sales and history.
    """
    workspace = Workspace.at(spark, data, out_dir)
    totals_df, _, _ = run_concurrently(
        spark,
        lambda: track_purchase_totals(
            workspace, workspace.inputs.sales_stream(), as_of
        ).read(),
        lambda: record_history(workspace, workspace.inputs.feed_stream()),
        workspace.history.open,
    )
    last_messages_df = summarise_history(workspace)
    # Suppression only needs each customer's latest message, so the summary can replace the full history.
    inputs = workspace.inputs.reading(
        message_history=lambda: last_messages_df.withColumnRenamed(
            "last_message_sent", "sent_at"
        )
    )
    publisher = Publisher.for_accounts(workspace, as_of, inputs=inputs)
    return flatten(
        publisher.publish_all(STANDARD_CAMPAIGNS, get_profiles_as_of(totals_df, as_of)),
        "data",
    )
