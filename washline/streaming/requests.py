"""Process accounts' campaign requests as they arrive instead of once a day."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import by_campaign, flatten
from washline.operators.accounts import (
    requested_scopes,
    resolve_tenants,
    split_runnable,
)
from washline.plans.campaigns import STANDARD_CAMPAIGNS, Campaign, names
from washline.plans.publisher import CampaignPublishError, Publisher, error_summary
from washline.schemas import TIMESTAMP, REQUESTS_SCHEMA, STRING, struct
from washline.sources.batches import BatchLog
from washline.sources.inputs import InputSource
from washline.sources.tables import Table
from washline.sources.workspace import Workspace
from washline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch,
    run_streams,
)

OUTCOMES_SCHEMA = struct(
    REQUESTS_SCHEMA, cnpj=STRING, outcome=STRING, error=STRING, handled_at=TIMESTAMP
)


def request_outcomes(workspace: Workspace) -> BatchLog:
    """Return the outcome log, which has one row per request received.

    ``outcome`` is ``served``, ``failed`` (see ``error``), ``unknown_campaign``, or the reason the account cannot run.
    """
    return BatchLog(Table(workspace.folder / "request_outcomes", OUTCOMES_SCHEMA))


def serve_requests(
    workspace: Workspace,
    requests_df: DataFrame,
    clock: Callable[[], datetime],
    pace: TriggerConfig = AVAILABLE_NOW,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> None:
    """Publish the campaigns requested in each micro-batch, in a single run scoped to the requesting businesses.

    Audiences are computed as of processing time, not request time. A campaign failure is recorded on the affected
    requests and does not stop the stream. Customer rows that cannot be converted to targets are quarantined in
    ``unserved_rows/<batch>``.
    """
    outcome_log = request_outcomes(workspace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if outcome_log.has(batch_id):
            return
        now, errors = clock(), {}
        resolved_df = resolve_tenants(batch_df, workspace.inputs.tenants())
        scopes_df = requested_scopes(split_runnable(resolved_df)[0], names(campaigns))
        requested_names = {
            name for (name,) in scopes_df.select("campaign_type").distinct().collect()
        }
        try:
            if requested_names:
                publisher = replace(
                    Publisher.for_scopes(workspace, scopes_df, now),
                    set_aside=f"unserved_rows/{batch_id}",
                )
                publisher.publish_all(
                    [
                        campaign
                        for campaign in campaigns
                        if campaign.name in requested_names
                    ]
                )
        except CampaignPublishError as exc:
            errors = {
                "all": str(exc),
                **{name: error_summary(error) for name, error in exc.errors.items()},
            }
        error = when(col("outcome") == "ok", by_campaign(errors).cast("string"))
        outcome = (
            when(col("outcome") != "ok", col("outcome"))
            .when(
                ~col("campaign_type").isin("all", *names(campaigns)), "unknown_campaign"
            )
            .when(error.isNotNull(), "failed")
            .otherwise("served")
        )
        outcome_log.write(
            resolved_df.withColumns(
                {"outcome": outcome, "error": error, "handled_at": lit(now)}
            ),
            batch_id,
        )

    run_streams(workspace, pace, run_requests=foreach_batch(requests_df, process_batch))


def stream_run_requests_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    pace: TriggerConfig = AVAILABLE_NOW,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Publish each account's campaigns on request and return the updated targets table.

    The ``request_outcomes`` table records whether each request was served and, if not, why.
    """
    workspace = Workspace.at(spark, data, out_dir)
    requests_df = workspace.inputs.requests_stream(pace.files_per_batch)
    serve_requests(workspace, requests_df, pace.clock(as_of), pace, campaigns)
    return flatten(workspace.inputs.stored_targets(), "data")
