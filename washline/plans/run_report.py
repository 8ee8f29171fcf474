"""Run the daily campaigns and persist a report that lets a restart resume the unfinished work."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, lit

from washline.functions.columns import by_campaign, alias_expressions
from washline.operators.accounts import for_campaigns, of_campaigns
from washline.operators.skew import collect_distinct_if_small
from washline.operators.targets import audience_sizes
from washline.plans.audiences import select_accounts, select_audiences
from washline.plans.campaigns import STANDARD_CAMPAIGNS, Campaign, names
from washline.plans.publisher import (
    Publisher,
    error_summary,
    run_with_failure_isolation,
)
from washline.schemas import CAMPAIGN, BOOLEAN, LONG, SNAPSHOT_KEY, STRING, struct
from washline.sources.batches import BatchLog
from washline.sources.businesses import PartitionErrors
from washline.sources.inputs import Inputs
from washline.sources.tables import Table
from washline.sources.workspace import Workspace

log = logging.getLogger(__name__)

_SIZES_SCHEMA = struct(
    tenant_id=STRING, campaign_type=STRING, n_found=LONG, n_targets=LONG
)
_OUTCOME_SCHEMA = struct(
    tenant_id=STRING, cnpj=STRING, campaign_type=STRING, success=BOOLEAN, error=STRING
)
SUMMARY_SCHEMA = struct(_OUTCOME_SCHEMA, n_found=LONG, n_targets=LONG, n_replaced=LONG)
REPORT_SCHEMA = struct(SUMMARY_SCHEMA, n_stored=LONG, cause=STRING)


class RunReport:
    """A run's report, stored in ``runs/<run time>/report`` with one row per attempt, account and campaign."""

    def __init__(self, workspace: Workspace, as_of: datetime) -> None:
        run_dir = f"runs/{as_of.astimezone(UTC):%Y%m%dT%H%M%SZ}"
        self._workspace = workspace
        self._log = BatchLog(
            Table(workspace.folder / f"{run_dir}/report", REPORT_SCHEMA)
        )
        # Save the initial sizes only once, because snapshots may already have been replaced before a restart.
        self._before = workspace.save_once(
            f"{run_dir}/stored_before", self._snapshot_sizes("n_before")
        ).read()

    def is_started(self) -> bool:
        return self._log.has(0)

    def attempts(self) -> DataFrame:
        """Return all report rows with their 1-based ``attempt``, failure ``cause`` and resulting ``n_stored``."""
        return self._log.read().selectExpr(
            "int(batch + 1) AS attempt", *REPORT_SCHEMA.names
        )

    def summary(self) -> DataFrame:
        """Return the result of the latest attempt for each account and campaign."""
        latest = f"max_by(struct({', '.join(SUMMARY_SCHEMA.names)}), attempt)"
        return (
            self.attempts()
            .groupBy(*SNAPSHOT_KEY)
            .agg(*alias_expressions(latest=latest))
            .select("latest.*")
        )

    def left_to_do(self, work_items: DataFrame) -> DataFrame:
        """Return the ``work_items`` that have neither succeeded nor already been rejected for the same reason."""
        reported = self.attempts().selectExpr(
            *SNAPSHOT_KEY, "coalesce(error, 'ok') AS outcome"
        )
        return work_items.join(reported, [*SNAPSHOT_KEY, "outcome"], "left_anti")

    def record(
        self, work_items: DataFrame, sizes: DataFrame, errors: Mapping[str, Exception]
    ) -> None:
        """Append an attempt: its ``work_items`` with any read failure ``cause``, published sizes and errors."""
        failure = by_campaign(
            {name: error_summary(error) for name, error in errors.items()}
        ).cast("string")
        error = coalesce(
            expr(
                "CASE WHEN outcome != 'ok' THEN outcome WHEN cause IS NOT NULL THEN 'unreadable' END"
            ),
            failure,
        )
        results = work_items.withColumns(
            {
                "success": error.isNull(),
                "error": error,
                "cause": coalesce("cause", error),
            }
        )
        for counts in (sizes, self._before, self._snapshot_sizes("n_stored")):
            results = results.join(counts, SNAPSHOT_KEY, "left")
        report_rows = results.fillna(0).selectExpr(
            "*", "IF(n_targets > 0, n_before, 0) AS n_replaced"
        )
        self._log.write(report_rows, self._log.last() + 1)

    def _snapshot_sizes(self, name: str) -> DataFrame:
        return (
            self._workspace.inputs.stored_targets()
            .groupBy(*SNAPSHOT_KEY)
            .agg(count("*").alias(name))
        )


def publish_campaigns(
    workspace: Workspace,
    as_of: datetime,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
    tenant_id: str | None = None,
    cnpjs: Sequence[str] | None = None,
) -> RunReport:
    """Publish campaigns for one account, selected businesses or all businesses, reporting failures instead of raising.

    A corrupt partition fails only the affected business's campaigns that depend on that table. Any other failure is
    isolated to one campaign. Restarting the same run leaves published snapshots unchanged, since the sender may be
    processing them, and reads only the businesses that have pending work according to the report.
    """
    report = RunReport(workspace, as_of)
    inputs, accounts = select_accounts(workspace.inputs.of_businesses(cnpjs), tenant_id)
    work_items = for_campaigns(accounts, names(campaigns))
    if report.is_started():
        work_items = report.left_to_do(work_items)
        if (pending := collect_distinct_if_small(work_items, CAMPAIGN)) is not None:
            campaigns = [
                campaign
                for campaign in campaigns
                if any(campaign.name == name for _, name in pending)
            ]
            inputs = inputs.of_businesses(sorted({cnpj for cnpj, _ in pending if cnpj}))
    if campaigns:
        _run_attempt(workspace, inputs, work_items, campaigns, as_of, report)
    return report


def _run_attempt(
    workspace: Workspace,
    inputs: Inputs,
    work_items: DataFrame,
    campaigns: Sequence[Campaign],
    as_of: datetime,
    report: RunReport,
) -> None:
    tables = workspace.business_tables()
    sizes = [Table(workspace.folder, _SIZES_SCHEMA).empty()]
    attempted = {}

    def publish_group(
        partition_errors: PartitionErrors, group: Sequence[Campaign]
    ) -> None:
        group_items = _with_failure_cause(
            of_campaigns(work_items, names(group)), partition_errors, group
        )
        attempted.update(
            {name: of_campaigns(group_items, [name]) for name in names(group)}
        )
        scopes = group_items.filter("outcome = 'ok' AND cause IS NULL").select(
            "tenant_id", *CAMPAIGN
        )
        publisher = Publisher(
            workspace,
            tables.read_by(inputs, partition_errors),
            partial(of_campaigns, scopes),
            as_of,
        )
        audience = publisher.publish(
            select_audiences(publisher.inputs, group, as_of), names(group)
        ).audience
        sizes.append(audience_sizes(audience, scopes).select(*_SIZES_SCHEMA.names))

    partition_errors = tables.missing_rows(inputs)
    errors = {}
    try:
        publish_group(partition_errors, campaigns)
    except Exception as error:
        log.warning("looking for damaged businesses after %s", error_summary(error))
        # Nothing is published until a full audience is computed, so it is safe to retry without the corrupt partitions.
        errors = run_with_failure_isolation(
            campaigns,
            partial(
                publish_group, {**partition_errors, **tables.unreadable_files(inputs)}
            ),
        )
    report.record(
        reduce(DataFrame.unionByName, attempted.values()),
        reduce(DataFrame.unionByName, sizes),
        errors,
    )


def _with_failure_cause(
    work_items: DataFrame,
    partition_errors: PartitionErrors,
    campaigns: Sequence[Campaign],
) -> DataFrame:
    """Add a ``cause`` column with the error of a partition the work item depends on, or null if all are readable."""
    causes = {
        (cnpj, campaign.name): cause
        for (table, cnpj), cause in sorted(partition_errors.items())
        for campaign in campaigns
        if table != "shop_sales" or campaign.needs_sales
    }
    if not causes:
        return work_items.withColumn("cause", lit(None).cast("string"))
    rows = [(*key, cause) for key, cause in causes.items()]
    affected = work_items.sparkSession.createDataFrame(
        rows, struct(cnpj=STRING, campaign_type=STRING, cause=STRING)
    )
    return work_items.join(affected, CAMPAIGN, "left")
