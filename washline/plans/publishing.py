"""Jobs that publish targets for a single campaign, the daily run, the day's requests or a custom campaign."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from washline.clock import DEFAULT_AS_OF, day_start, run_day
from washline.functions.columns import flatten
from washline.operators.accounts import resolve_tenants
from washline.operators.calendar import with_days_since, with_iso_timestamps
from washline.operators.contacts import project_contacts
from washline.operators.purchases import join_purchases, successful_sales
from washline.operators.suppression import join_last_message, past_cooldown
from washline.plans import campaigns as definitions
from washline.plans.campaigns import COOLDOWN_DAYS, STANDARD_CAMPAIGNS, Campaign
from washline.plans.publisher import AudienceRule, Publisher
from washline.plans.run_report import publish_campaigns
from washline.plans.snapshots import explode_payload_fields
from washline.schemas import BUYER_KEY
from washline.sources.inputs import InputSource, Inputs
from washline.sources.targets import OnEmpty
from washline.sources.workspace import Workspace

# Minimum days since registration for a coupon to be flagged as the final offer.
LAST_CALL_DAYS = 60


def signed_up_without_buying(
    inputs: Inputs,
    campaign: str,
    as_of: datetime,
    min_days: int = 7,
    max_days: int = 90,
) -> DataFrame:
    """Audience rule that selects customers who registered ``min_days`` to ``max_days`` ago and have no purchases."""
    registered_ts = col("registered_ts")
    start_ts = day_start(run_day(as_of, -max_days))
    end_ts = day_start(run_day(as_of, 1 - min_days))
    recent_signups = project_contacts(inputs.customers()).filter(
        (registered_ts >= start_ts) & (registered_ts < end_ts)
    )
    buyers = (
        successful_sales(inputs.sales())
        .filter("cpf IS NOT NULL")
        .select(*BUYER_KEY)
        .distinct()
    )
    non_buyers = join_last_message(
        join_purchases(recent_signups, buyers, "left_anti"), inputs.history(), campaign
    )
    eligible = with_iso_timestamps(
        past_cooldown(non_buyers, as_of, COOLDOWN_DAYS),
        {"registration_date": "registered_ts"},
    )
    return eligible.select("cnpj", "customer_id", "name", "phone", "registration_date")


def with_coupon(inputs: Inputs, campaign: str, as_of: datetime) -> DataFrame:
    """Audience rule that adds a personalized coupon payload for recent sign-ups with no purchases."""
    audience = signed_up_without_buying(inputs, campaign, as_of).selectExpr(
        "*", "timestamp(registration_date) AS since"
    )
    return with_days_since(audience, {"days_registered": "since"}, as_of).selectExpr(
        "* EXCEPT (since)",
        "concat('PROMO-', customer_id) AS coupon_code",
        "concat('Olá, ', name) AS greeting",
        f"days_registered >= {LAST_CALL_DAYS} AS last_call",
    )


def birthday_campaign_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
) -> DataFrame:
    """Publish today's birthday targets.

    Customers qualify if they are reachable and have no birthday message dated today or later. Replaces each account's
    birthday snapshot and returns the new targets, one per account and customer.
    """
    return _publish_campaign(
        Workspace.at(spark, data, out_dir), definitions.birthday(), as_of, tenant_id
    )


def welcome_campaign_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
) -> DataFrame:
    """Publish welcome targets for customers who registered yesterday.

    Any welcome row in the history, even an undated or failed one, suppresses the customer permanently. Replaces each
    account's welcome snapshot and returns the new targets, one per account and customer.
    """
    return _publish_campaign(
        Workspace.at(spark, data, out_dir), definitions.welcome(), as_of, tenant_id
    )


def reactivation_campaign_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
) -> DataFrame:
    """Publish reactivation targets for buyers who have been inactive for at least 90 days.

    A reactivation message in the last 30 days suppresses the customer. Replaces each account's reactivation snapshot
    and returns the new targets, each with the last purchase date and the days since that purchase.
    """
    return _publish_campaign(
        Workspace.at(spark, data, out_dir), definitions.reactivation(), as_of, tenant_id
    )


def loyalty_campaign_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
) -> DataFrame:
    """Publish loyalty targets for buyers with at least five purchases in the loyalty period.

    A voucher payment or loyalty message in the last 30 days suppresses the customer. Replaces each account's loyalty
    snapshot and returns the new targets, each with its purchase count, total spend and last purchase date.
    """
    return _publish_campaign(
        Workspace.at(spark, data, out_dir), definitions.loyalty(), as_of, tenant_id
    )


def run_all_tenants_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    on_empty: OnEmpty = "keep",
    cnpjs: Sequence[str] | None = None,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Run the daily job: publish every campaign for every runnable account, using a single run time.

    Returns the targets table as read after publishing. A snapshot with an empty audience keeps its previous targets
    unless ``on_empty`` is ``"clear"``. If a campaign fails, the others are published before the error is raised.
    ``cnpjs`` limits the run to specific businesses, for example while another business's files are being repaired.
    """
    workspace = Workspace.at(spark, data, out_dir)
    inputs = workspace.inputs.of_businesses(cnpjs)
    Publisher.for_accounts(
        workspace, as_of, inputs=inputs, on_empty=on_empty
    ).publish_all(campaigns)
    return flatten(workspace.inputs.stored_targets(), "data")


def replace_targets_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the daily job, clearing any snapshot whose audience is empty."""
    return run_all_tenants_job(
        spark, data, out_dir=out_dir, as_of=as_of, on_empty="clear"
    )


def run_requested_campaigns_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
    campaign: str = "all",
) -> DataFrame:
    """Publish only the campaigns that accounts requested on the run date.

    Returns the new targets. Requests from non-runnable accounts are written to the ``refused_requests`` output. If
    ``tenant_id`` is given, publishes for that account directly without reading the request log.
    """
    workspace = Workspace.at(spark, data, out_dir)
    campaigns = definitions.select_campaigns(campaign)
    if tenant_id is None:
        publisher = Publisher.for_requests(
            workspace, workspace.inputs.requests(), as_of
        )
    else:
        publisher = Publisher.for_accounts(workspace, as_of, tenant_id)
    return flatten(publisher.publish_all(campaigns), "data")


def publish_campaigns_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
    cnpjs: Sequence[str] | None = None,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Run the daily job and save a run report that a restart can resume from.

    Returns one row per account and campaign with its status, any error, and counts of rows found, published and
    replaced. Failed campaigns keep their previous snapshots. When tables are partitioned by business, ``unreadable``
    data fails only the affected business. ``tenant_id`` or ``cnpjs`` limit both the run and the data it reads.
    """
    return publish_campaigns(
        Workspace.at(spark, data, out_dir), as_of, campaigns, tenant_id, cnpjs
    ).summary()


def run_campaign_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
    campaign: str = "promo",
    rule: AudienceRule = signed_up_without_buying,
) -> DataFrame:
    """Publish a custom campaign from an audience rule.

    The default ``rule`` selects customers who registered 7 to 90 days ago and have no purchases. Returns the new
    targets; rows without an id or a valid phone are written to the ``set_aside/<campaign>`` output.
    """
    return Publisher.for_accounts(
        Workspace.at(spark, data, out_dir), as_of, tenant_id
    ).run_campaign(campaign, rule)


def publish_open_payloads_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    campaign: str = "promo",
    rule: AudienceRule = with_coupon,
) -> DataFrame:
    """Publish a campaign with custom payload fields, such as a coupon code, and list all payloads.

    Extra columns returned by ``rule`` are nested under ``data`` in both the targets table and the sender's documents.
    Returns one row per populated payload field of each target in the table, with its ``kind`` and its ``value`` as a
    string.
    """
    workspace = Workspace.at(spark, data, out_dir)
    Publisher.for_accounts(workspace, as_of).run_campaign(campaign, rule)
    return explode_payload_fields(workspace.inputs.stored_targets())


def resolve_tenants_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Resolve each logged request to its business and report whether it is runnable.

    The ``outcome`` is ``ok``, ``missing_id``, ``no_config`` or ``no_cnpj``. Account ids must match exactly, so a
    whitespace or case mismatch results in ``no_config``.
    """
    inputs = Inputs.of(spark, data)
    return resolve_tenants(inputs.requests().drop("requested_at"), inputs.tenants())


def _publish_campaign(
    workspace: Workspace, campaign: Campaign, as_of: datetime, tenant_id: str | None
) -> DataFrame:
    targets = Publisher.for_accounts(workspace, as_of, tenant_id).publish_all(
        [campaign]
    )
    return flatten(targets, "data", campaign.payload)
