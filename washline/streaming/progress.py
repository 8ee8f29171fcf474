"""Update the targets table with statuses and attempt counts from the sender's events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washline.functions.columns import alias_expressions
from washline.operators.accounts import with_account_settings
from washline.operators.feed import recordable_events
from washline.operators.skew import lookup
from washline.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    RECIPIENT_KEY,
    SNAPSHOT_KEY,
    TARGET_KEY,
    STRING,
    struct,
)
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

# Republishing a target resets its progress, so progress is keyed by publication.
PUBLICATION_KEY = [*TARGET_KEY, "created_at"]

PROGRESS_SCHEMA = struct(
    tenant_id=STRING,
    campaign_type=STRING,
    customer_id=STRING,
    created_at=TIMESTAMP,
    total_attempts=INT,
    latest=struct(changed_at=TIMESTAMP, event_id=LONG, new_status=STRING),
)


def advance_progress(
    events_df: DataFrame,
    targets_df: DataFrame,
    tenants_df: DataFrame,
    previous_df: DataFrame,
) -> DataFrame:
    """Return updated progress for targets matching ``events_df``. Each create since publication is one attempt."""
    updates_df = (
        lookup(events_df, with_account_settings(targets_df, tenants_df), RECIPIENT_KEY)
        .filter("changed_at >= created_at")
        .groupBy(*PUBLICATION_KEY)
        .agg(
            *alias_expressions(
                attempts="max(attempts)",
                n_creates="count_if(op = 'create')",
                newest="max(struct(changed_at, event_id, new_status))",
            )
        )
    )
    return updates_df.join(previous_df, PUBLICATION_KEY, "left").selectExpr(
        *PUBLICATION_KEY,
        "int(coalesce(total_attempts, attempts, 0) + n_creates) AS total_attempts",
        "greatest(latest, newest) AS latest",
    )


def apply_progress(targets_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Return all rows of the affected snapshots, with status and attempts updated from ``progress_df``."""
    affected_df = lookup(
        targets_df,
        progress_df.select(*SNAPSHOT_KEY).distinct(),
        SNAPSHOT_KEY,
        "left_semi",
    )
    return affected_df.join(progress_df, PUBLICATION_KEY, "left").selectExpr(
        *PUBLICATION_KEY,
        "name",
        "phone",
        "data",
        "IF(latest IS NULL, status, latest.new_status) AS status",
        "coalesce(total_attempts, attempts) AS attempts",
    )


def track_target_progress(
    workspace: Workspace, feed_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
) -> UpsertTable:
    """Update the targets table from the feed and return the underlying progress table.

    Each batch reads only the snapshots for its events' businesses and campaigns, and rewrites only those it changes.
    The targets table supports only one writer at a time, so do not run this concurrently with publishing.
    """
    events_df = recordable_events(feed_df).selectExpr(
        "event_id",
        "cnpj",
        "campaign_type",
        "after.customer_id",
        "op",
        "changed_at",
        "after.status AS new_status",
    )
    targets = workspace.open_targets()
    progress = UpsertTable(
        workspace.folder / "target_progress",
        PROGRESS_SCHEMA,
        PUBLICATION_KEY,
        bucket_by=TARGET_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tenants_df = workspace.inputs.tenants()
        target_keys_df = (
            batch_df.select(*RECIPIENT_KEY)
            .distinct()
            .join(tenants_df, "cnpj")
            .select(*TARGET_KEY)
        )
        snapshots_df = targets.read_snapshots(target_keys_df)
        # Progress is committed before the targets are updated, so a replayed batch is not double-counted.
        previous_df = progress.read(before=batch_id, only=target_keys_df)
        progress.write(
            advance_progress(batch_df, snapshots_df, tenants_df, previous_df), batch_id
        )
        targets.rewrite(apply_progress(snapshots_df, progress.changed_by(batch_id)))

    run_streams(
        workspace,
        pace,
        target_progress=foreach_batch(deduplicate_events(events_df), process_batch),
    )
    return progress


def stream_target_progress_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each target's status and attempt count from the sender's events.

    A target takes the status of its customer's latest event since publication, and each new message counts as an
    attempt. Updates the targets table and returns every target's progress.
    """
    workspace = Workspace.at(spark, data, out_dir)
    progress_df = track_target_progress(
        workspace, workspace.inputs.feed_stream(pace.files_per_batch), pace
    ).read()
    joined_df = workspace.inputs.stored_targets().join(
        progress_df, PUBLICATION_KEY, "left"
    )
    return joined_df.selectExpr(
        *TARGET_KEY,
        "status",
        "coalesce(attempts, 0) AS attempts",
        "latest.changed_at AS last_event_at",
    )
