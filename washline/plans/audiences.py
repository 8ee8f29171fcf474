"""Select daily audiences for any number of campaigns and businesses in one query plan, scanning each table once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from washline.clock import DEFAULT_AS_OF, run_day
from washline.functions.columns import any_of, by_campaign, flatten
from washline.operators.accounts import (
    resolve_all_accounts,
    for_campaigns,
    resolve_tenants,
    split_runnable,
)
from washline.operators.calendar import with_iso_timestamps, with_run_date
from washline.operators.contacts import project_contacts, reachable_customers
from washline.operators.purchases import (
    LOYALTY_START,
    has_used_voucher,
    join_purchases,
    purchase_profile,
    sales_since,
)
from washline.operators.suppression import exclude_blocked
from washline.operators.targets import build_targets
from washline.plans import campaigns as definitions
from washline.plans.campaigns import (
    STANDARD_CAMPAIGNS,
    Campaign,
    SalesScope,
    cooldowns_by_campaign,
    names,
)
from washline.schemas import PAYLOAD_SCHEMA, RECIPIENT_KEY
from washline.sources.inputs import InputSource, Inputs


def match_rules(contacts: DataFrame, campaigns: Sequence[Campaign]) -> DataFrame:
    """Return one row per contact and matching campaign, evaluating each rule against the ``today`` column.

    Adds ``campaign_type`` and ``recent_voucher``, which flags contacts the campaign excludes for recent voucher use.
    """
    rules = [campaign.rule() for campaign in campaigns]
    matches = []
    for campaign, rule in zip(campaigns, rules):
        recent_voucher = (
            lit(False)
            if campaign.voucher_days is None
            else has_used_voucher(campaign.voucher_days)
        )
        match = struct(
            lit(campaign.name).alias("campaign_type"),
            recent_voucher.alias("recent_voucher"),
        )
        matches.append(when(rule, match))
    # The first filter is logically redundant, but unlike the second it can be pushed down through joins into scans.
    return (
        contacts.filter(any_of(rules))
        .select("*", inline(array(*matches)))
        .filter("campaign_type IS NOT NULL")
    )


def build_required_profiles(
    inputs: Inputs,
    campaigns: Sequence[Campaign],
    as_of: datetime,
    start: date = LOYALTY_START,
) -> DataFrame:
    """Build purchase profiles from only the sales the campaigns need. The loyalty period begins on ``start``."""
    sales = inputs.sales()
    if all(campaign.sales is not SalesScope.ALL_TIME for campaign in campaigns):
        voucher_days = max(campaign.voucher_days or 0 for campaign in campaigns)
        sales = sales_since(sales, min(start, run_day(as_of, -voucher_days)))
    return purchase_profile(sales, as_of, start)


def select_candidates(
    inputs: Inputs,
    campaigns: Sequence[Campaign],
    as_of: datetime,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return customer rows matching a campaign rule on the run date, before phone, history and voucher checks."""
    contacts = project_contacts(inputs.customers())
    if any(campaign.needs_sales for campaign in campaigns):
        if profile is None:
            profile = build_required_profiles(inputs, campaigns, as_of)
        only_buyers = all(campaign.needs_sales for campaign in campaigns)
        contacts = join_purchases(contacts, profile, "inner" if only_buyers else "left")
    return match_rules(with_run_date(contacts, as_of), campaigns)


def select_eligible_rows(
    inputs: Inputs,
    campaigns: Sequence[Campaign],
    as_of: datetime,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return eligible audience rows with their payloads, before suppression by message history."""
    eligible = reachable_customers(
        select_candidates(inputs, campaigns, as_of, profile)
    ).filter("NOT recent_voucher")
    payload = {}
    for field in PAYLOAD_SCHEMA.names:
        if source_columns := {
            c.name: col(c.payload[field]) for c in campaigns if field in c.payload
        }:
            payload[field] = by_campaign(source_columns)
    eligible = eligible.withColumns(payload).selectExpr(
        *RECIPIENT_KEY, "name", "phone", *payload
    )
    return with_iso_timestamps(
        eligible,
        {name: name for name, dtype in eligible.dtypes if dtype == "timestamp"},
    )


def select_audiences(
    inputs: Inputs,
    campaigns: Sequence[Campaign],
    as_of: datetime,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the reachable customer rows each campaign may message on the run date, with the campaign's payload.

    Rows are not deduplicated or normalized: ids may be duplicated or missing, and phones are raw. ``as_of`` only sets
    the run time; it does not filter out later rows. If a purchase ``profile`` is provided, sales are not read.
    """
    eligible = select_eligible_rows(inputs, campaigns, as_of, profile)
    return exclude_blocked(
        eligible, inputs.history(), cooldowns_by_campaign(campaigns), as_of
    )


def select_accounts(
    inputs: Inputs, tenant_id: str | None = None
) -> tuple[Inputs, DataFrame]:
    """Resolve one account or all accounts in scope. For one, the returned inputs are filtered to its business."""
    if tenant_id is None:
        return inputs, resolve_all_accounts(inputs.business_table("tenants"))
    request = inputs.spark.range(1).select(lit(tenant_id).alias("tenant_id"))
    account = resolve_tenants(request, inputs.tenants())
    cnpj = account.first().cnpj
    return inputs.of_businesses([] if cnpj is None else [cnpj]), account


def run_all_campaigns(
    inputs: Inputs,
    as_of: datetime,
    tenant_id: str | None = None,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Build unpublished targets for one or all accounts. Campaigns are independent: a customer can be in several."""
    inputs, accounts = select_accounts(inputs, tenant_id)
    scopes = for_campaigns(split_runnable(accounts)[0], names(campaigns))
    return build_targets(select_audiences(inputs, campaigns, as_of), scopes, as_of)


def run_all_campaigns_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    tenant_id: str | None = None,
) -> DataFrame:
    """Preview today's targets for all four campaigns, for one or all accounts, without writing anything."""
    return flatten(run_all_campaigns(Inputs.of(spark, data), as_of, tenant_id), "data")


def birthday_audience_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each business's customer rows that are eligible for a birthday message."""
    return select_audiences(Inputs.of(spark, data), [definitions.birthday()], as_of)


def welcome_audience_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each business's customer rows that are eligible for a welcome message."""
    return select_audiences(Inputs.of(spark, data), [definitions.welcome()], as_of)


def reactivation_audience_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List each business's customer rows that are eligible for a reactivation message."""
    return select_audiences(Inputs.of(spark, data), [definitions.reactivation()], as_of)


def loyalty_audience_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    start: date = LOYALTY_START,
) -> DataFrame:
    """List each business's customer rows that are eligible for a loyalty message."""
    inputs = Inputs.of(spark, data)
    campaigns = [definitions.loyalty()]
    return select_audiences(
        inputs,
        campaigns,
        as_of,
        build_required_profiles(inputs, campaigns, as_of, start),
    )
