"""Ingest app payments, which arrive through a separate feed and are not included in machine sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import flatten
from washline.operators.purchases import purchase_profile
from washline.plans.campaigns import STANDARD_CAMPAIGNS
from washline.plans.publisher import Publisher
from washline.schemas import APP_SALES_SCHEMA, SALES_SCHEMA
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace
from washline.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_streams
from washline.streaming.sinks import UpsertTable


def record_app_sales(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Keep each sale's earliest delivery by ``received_at``, then ``delivery_id``, regardless of processing order.

    The upsert table deduplicates redeliveries, so the stream is stateless.
    """
    deliveries_df = feed_df.selectExpr(
        "*", "struct(-unix_micros(received_at), ~delivery_id) AS seniority"
    )
    table = UpsertTable(
        workspace.folder / "app_sales", deliveries_df.schema, ["sale_id"], ["seniority"]
    )
    run_streams(
        workspace, pace, app_sales=deliveries_df.writeStream.foreachBatch(table.write)
    )
    return table.read().select(*APP_SALES_SCHEMA.names, "received_at")


def stream_app_sales_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest app payments, deduplicating redeliveries by ``sale_id``.

    Machines started together produce sales that differ only in ``sale_id``; these are not duplicates. Returns the
    ``app_sales`` table, including the time each sale was first received.
    """
    workspace = Workspace.at(spark, data, out_dir)
    return record_app_sales(
        workspace, workspace.inputs.app_sales_stream(pace.files_per_batch), pace
    )


def publish_with_app_sales_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the daily campaigns using both app and machine sales.

    With machine sales alone, a regular customer who switched to the app appears inactive, gets a win-back message and
    never earns a loyalty reward. Ingests pending app payments first. Returns the new targets.
    """
    workspace = Workspace.at(spark, data, out_dir)
    app_sales_df = record_app_sales(
        workspace, workspace.inputs.app_sales_stream()
    ).select(*SALES_SCHEMA.names)
    profiles_df = purchase_profile(
        workspace.inputs.sales().unionByName(app_sales_df), as_of
    )
    return flatten(
        Publisher.for_accounts(workspace, as_of).publish_all(
            STANDARD_CAMPAIGNS, profiles_df
        ),
        "data",
    )
