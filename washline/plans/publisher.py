"""Publish audiences as snapshots of pending targets.

Publishing writes no history, so it is idempotent: a rerun with the same inputs and run time selects the same
customers and produces the same table. To recover from an interrupted run, rerun it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from urllib.parse import quote_plus

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from washline.functions.columns import flatten, quoted
from washline.operators.accounts import (
    for_campaigns,
    of_campaigns,
    requested_scopes,
    requests_on_run_date,
    resolve_tenants,
    split_runnable,
)
from washline.operators.skew import distinct_businesses
from washline.operators.targets import (
    build_targets,
    payload_expressions,
    invalid_audience_rows,
)
from washline.plans.audiences import select_accounts, select_audiences
from washline.plans.campaigns import Campaign, names
from washline.schemas import CAMPAIGN
from washline.session import run_concurrently, checkpoint_to_storage
from washline.sources.inputs import Inputs
from washline.sources.targets import OnEmpty
from washline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Given the inputs, the campaign's name and the run time, returns cnpj, customer_id, name, phone and any payload.
AudienceRule = Callable[[Inputs, str, datetime], DataFrame]


class CampaignPublishError(RuntimeError):
    """Raised when one or more campaigns fail to publish, after all the others have been published."""

    def __init__(self, errors: Mapping[str, Exception]) -> None:
        super().__init__(
            "; ".join(
                f"{name}: {error_summary(error)}" for name, error in errors.items()
            )
        )
        self.errors = dict(errors)


@dataclass(frozen=True)
class PublishResult:
    """The checkpointed audience and the targets built from it."""

    audience: DataFrame
    targets: DataFrame


@dataclass(frozen=True)
class Publisher:
    """Publishes targets for a single run, given its workspace, inputs and run time.

    ``scopes`` maps campaign names to the snapshots that the run covers. Invalid audience rows are written to the
    ``<set_aside>/<campaigns>`` output.
    """

    workspace: Workspace
    inputs: Inputs
    scopes: Callable[[Sequence[str]], DataFrame]
    as_of: datetime
    on_empty: OnEmpty = "keep"
    set_aside: str = "set_aside"

    @classmethod
    def for_accounts(
        cls,
        workspace: Workspace,
        as_of: datetime,
        tenant_id: str | None = None,
        *,
        inputs: Inputs | None = None,
        on_empty: OnEmpty = "keep",
    ) -> Publisher:
        """Create a publisher for one or all accounts. Non-runnable accounts are written to ``skipped_accounts``."""
        inputs, accounts = select_accounts(inputs or workspace.inputs, tenant_id)
        runnable, skipped = split_runnable(accounts)
        workspace.save("skipped_accounts", skipped)
        inputs = workspace.business_tables().read_by(inputs)
        return cls(workspace, inputs, partial(for_campaigns, runnable), as_of, on_empty)

    @classmethod
    def for_requests(
        cls, workspace: Workspace, requests: DataFrame, as_of: datetime
    ) -> Publisher:
        """Create a publisher for the run date's requests. Non-runnable requests are written to ``refused_requests``."""
        inputs = workspace.inputs
        runnable, rejected = split_runnable(
            resolve_tenants(requests_on_run_date(requests, as_of), inputs.tenants())
        )
        scopes, _ = run_concurrently(
            workspace.spark,
            lambda: workspace.save(
                "served_requests", requested_scopes(runnable, names())
            ).read(),
            lambda: workspace.save("refused_requests", rejected),
        )
        return cls.for_scopes(workspace, scopes, as_of)

    @classmethod
    def for_scopes(
        cls, workspace: Workspace, scopes: DataFrame, as_of: datetime
    ) -> Publisher:
        """Create a publisher for the snapshots in ``scopes``, with inputs filtered to their businesses."""
        inputs = workspace.business_tables().read_by(
            workspace.inputs.of_businesses(distinct_businesses(scopes))
        )
        return cls(workspace, inputs, partial(of_campaigns, scopes), as_of)

    def publish(
        self,
        audience: DataFrame,
        campaigns: Sequence[str],
        *,
        reuse_targets: bool = False,
    ) -> PublishResult:
        """Replace the named campaigns' snapshots with targets built from ``audience``.

        Set ``reuse_targets`` if the returned targets will be read again: it checkpoints them to avoid recomputation.
        """
        workspace = self.workspace
        scopes = self.scopes(campaigns)
        checkpointed, table = run_concurrently(
            workspace.spark,
            lambda: checkpoint_to_storage(audience),
            workspace.open_targets,
        )
        invalid_rows = invalid_audience_rows(checkpointed).join(
            scopes, CAMPAIGN, "left_semi"
        )
        targets = build_targets(checkpointed, scopes, self.as_of)
        if reuse_targets:
            targets = checkpoint_to_storage(targets)
        run_concurrently(
            workspace.spark,
            lambda: table.replace(targets, scopes, self.on_empty),
            lambda: workspace.save(
                f"{self.set_aside}/{quote_plus(' '.join(campaigns))}", invalid_rows
            ),
        )
        log.info("published %s for %s", ", ".join(campaigns), self.as_of.isoformat())
        return PublishResult(checkpointed, targets)

    def publish_all(
        self,
        campaigns: Sequence[Campaign],
        profile: DataFrame | None = None,
        *,
        reuse_targets: bool = False,
    ) -> DataFrame:
        """Select and :meth:`publish` the campaigns' audiences, and return the new targets.

        Raises:
            CampaignPublishError: If any campaign fails, after all the others have been published.
        """
        published = []

        def publish_group(group: Sequence[Campaign]) -> None:
            audience = select_audiences(self.inputs, group, self.as_of, profile)
            published.append(
                self.publish(
                    audience, names(group), reuse_targets=reuse_targets
                ).targets
            )

        if errors := run_with_failure_isolation(campaigns, publish_group):
            raise CampaignPublishError(errors) from next(iter(errors.values()))
        return reduce(DataFrame.unionByName, published)

    def run_campaign(self, name: str, rule: AudienceRule) -> DataFrame:
        """Publish a custom campaign from an audience rule and return its targets with the rule's payload fields.

        A payload field whose name collides with a target column is returned as ``data_<name>``.
        """
        if not name:
            raise ValueError("a campaign needs a name")
        audience = rule(self.inputs, name, self.as_of).withColumn(
            "campaign_type", lit(name)
        )
        targets = self.publish(audience, [name]).targets
        aliases = {
            field: f"data_{field}" if field.lower() in targets.columns else field
            for field in payload_expressions(audience)
        }
        return flatten(
            targets,
            "data",
            [f"{quoted(field)} AS {quoted(alias)}" for field, alias in aliases.items()],
        )


def run_with_failure_isolation(
    campaigns: Sequence[Campaign], run: Callable[[Sequence[Campaign]], None]
) -> dict[str, Exception]:
    """Run campaigns together to share scans. On failure, retry each individually and return errors by campaign name."""
    try:
        run(campaigns)
    except Exception as error:
        log.exception("could not publish %s", ", ".join(names(campaigns)))
        if len(campaigns) == 1:
            return {campaigns[0].name: error}
        return {
            name: cause
            for campaign in campaigns
            for name, cause in run_with_failure_isolation([campaign], run).items()
        }
    return {}


def error_summary(error: Exception) -> str:
    """Return an error's type and first message line, without the stack trace that Spark adds."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
