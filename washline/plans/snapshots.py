"""Inspect, diff, merge, clear and purge snapshots of published targets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import flatten, alias_expressions
from washline.operators.accounts import (
    requested_scopes,
    requests_on_run_date,
    resolve_tenants,
    split_runnable,
    with_account_settings,
)
from washline.operators.calendar import with_days_since
from washline.operators.skew import lookup
from washline.plans.audiences import run_all_campaigns
from washline.plans.campaigns import names
from washline.schemas import SNAPSHOT_KEY, TARGET_KEY
from washline.session import run_concurrently
from washline.sources.inputs import InputSource
from washline.sources.targets import scan_targets
from washline.sources.workspace import Workspace

_KIND_BY_TYPE = {
    "string": "text",
    "byte": "integer",
    "short": "integer",
    "long": "integer",
}


def snapshot_progress(targets: DataFrame, as_of: datetime) -> DataFrame:
    """Return each snapshot's size, delivery progress and age in days."""
    counts = targets.groupBy(*SNAPSHOT_KEY).agg(
        *alias_expressions(
            n_targets="count(*)",
            n_pending="count_if(status = 'pending')",
            n_sent="count_if(status = 'sent')",
            n_delivered="count_if(status = 'delivered')",
            n_failed="count_if(status = 'failed')",
            n_other="count_if((status IN ('pending', 'sent', 'delivered', 'failed')) IS NOT TRUE)",
            total_attempts="coalesce(sum(attempts), 0)",
            published_at="max(created_at)",
        )
    )
    with_age = with_days_since(counts, {"age_days": "published_at"}, as_of)
    return with_age.selectExpr(*counts.columns, "int(age_days) AS age_days")


def explode_payload_fields(targets: DataFrame) -> DataFrame:
    """Explode each target's payload into one row per non-null ``field``, with its ``kind`` and string ``value``."""
    entries = (
        struct(
            lit(field.name).alias("field"),
            lit(
                _KIND_BY_TYPE.get(field.dataType.typeName(), field.dataType.typeName())
            ).alias("kind"),
            col("data")[field.name].cast("string").alias("value"),
        )
        for field in targets.schema["data"].dataType
    )
    return targets.select(*TARGET_KEY, inline(array(*entries))).filter(
        "value IS NOT NULL"
    )


def target_snapshot_diff(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each target in either table as ``added``, ``removed``, ``changed`` (name or phone) or ``same``."""
    old = stored.selectExpr(
        *TARGET_KEY, "struct(name, phone) AS old", "status AS old_status"
    )
    new = incoming.selectExpr(*TARGET_KEY, "struct(name, phone) AS new")
    return old.join(new, TARGET_KEY, "full").selectExpr(
        *TARGET_KEY,
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'same' ELSE 'changed' END AS change""",
        "old.phone AS old_phone",
        "new.phone AS new_phone",
        "old_status",
    )


def preserve_progress(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh targets, of which those already stored keep their creation time, status and attempts, even nulls."""
    progress = "struct(created_at, status, attempts)"
    joined = incoming.join(
        stored.selectExpr(*TARGET_KEY, f"{progress} AS stored"), TARGET_KEY, "left"
    )
    merged = joined.selectExpr(
        *TARGET_KEY,
        "name",
        "phone",
        "data",
        f"coalesce(stored, {progress}) AS progress",
    )
    return flatten(merged, "progress")


def find_stale_targets(
    stored: DataFrame, incoming: DataFrame, tenants: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the stored targets that publishing ``incoming`` would not overwrite, with the reason and their age."""
    stale = lookup(
        stored, incoming.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"
    )
    return with_days_since(
        with_account_settings(stale, tenants), {"age_days": "created_at"}, as_of
    ).selectExpr(
        *TARGET_KEY,
        "status",
        """CASE WHEN NOT configured THEN 'no_config' WHEN coalesce(cnpj, '') = '' THEN 'no_cnpj'
                ELSE 'empty_audience' END AS reason""",
        "int(age_days) AS age_days",
    )


def scan_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
    campaign: str | None = None,
) -> DataFrame:
    """Report the delivery progress of each snapshot.

    Returns one row per account and campaign with target counts by status, total attempts and age in days. Use
    ``tenant_id`` and ``campaign`` to filter the result.
    """
    stored = Workspace.at(spark, data, out_dir).inputs.stored_targets()
    return snapshot_progress(scan_targets(stored, tenant_id, campaign), as_of)


def target_snapshot_diff_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare a dry run of the daily campaigns with the currently published targets.

    Returns one row per target on either side, marked ``added``, ``removed``, ``changed`` or ``same``. Writes nothing.
    """
    inputs = Workspace.at(spark, data, out_dir).inputs
    return target_snapshot_diff(
        inputs.stored_targets(), run_all_campaigns(inputs, as_of)
    )


def merge_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the snapshots while preserving delivery progress.

    Unlike in the daily run, customers who remain in the audience keep their status, attempts and creation time, which
    prevents duplicate messages. Returns the targets table, read back after the write.
    """
    workspace = Workspace.at(spark, data, out_dir)
    table = workspace.open_targets()
    table.rewrite(
        preserve_progress(run_all_campaigns(workspace.inputs, as_of), table.read())
    )
    return flatten(table.read(), "data")


def clear_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Clear the snapshots specified by today's valid requests.

    No messages are sent for those snapshots until they are republished. Returns the remaining targets.
    """
    workspace = Workspace.at(spark, data, out_dir)
    inputs = workspace.inputs
    runnable, _ = split_runnable(
        resolve_tenants(
            requests_on_run_date(inputs.requests(), as_of), inputs.tenants()
        )
    )
    table = workspace.open_targets()
    table.clear(requested_scopes(runnable, names()))
    return flatten(table.read(), "data")


def purge_stale_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete stale targets that the daily run would never overwrite.

    Runs skip empty audiences and misconfigured accounts, so their old targets would stay pending indefinitely. Returns
    the deleted targets with reason and age, and saves them to the ``purged_targets`` output.
    """
    workspace = Workspace.at(spark, data, out_dir)
    inputs = workspace.inputs
    stale = find_stale_targets(
        inputs.stored_targets(),
        run_all_campaigns(inputs, as_of),
        inputs.tenants(),
        as_of,
    )
    purged, table = run_concurrently(
        spark,
        lambda: workspace.save("purged_targets", stale).read(),
        workspace.open_targets,
    )
    table.clear(purged)
    return purged
