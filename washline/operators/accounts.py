"""Resolve accounts (tenants) to their businesses and requested campaigns.

A *scope* is a row of ``tenant_id``, ``cnpj`` and ``campaign_type`` that identifies one snapshot in a run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from washline.clock import day_start, end_of_run_day, run_day

# The first validation failure that blocks an account from running. Values are not trimmed, so whitespace is non-empty.
_OUTCOME_SQL = """
    CASE WHEN coalesce(tenant_id, '') = '' THEN 'missing_id'
         WHEN NOT configured THEN 'no_config'
         WHEN coalesce(cnpj, '') = '' THEN 'no_cnpj'
         ELSE 'ok' END
"""


def with_account_settings(rows: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the ``cnpj`` of each row's account and a ``configured`` flag indicating whether the account has settings."""
    settings = tenants.selectExpr("tenant_id", "cnpj", "true AS configured")
    joined_df = rows.join(settings, "tenant_id", "left")
    return joined_df.selectExpr(
        *rows.columns, "cnpj", "configured IS NOT NULL AS configured"
    )


def resolve_tenants(requests: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add each request's validation ``outcome``, and its account's ``cnpj`` where the outcome is ``ok``."""
    validated_df = with_account_settings(requests, tenants).selectExpr(
        "*", f"{_OUTCOME_SQL} AS outcome"
    )
    return validated_df.selectExpr(
        *requests.columns, "IF(outcome = 'ok', cnpj, NULL) AS cnpj", "outcome"
    )


def resolve_all_accounts(tenants: DataFrame) -> DataFrame:
    """Return every configured account with its stored ``cnpj`` and validation ``outcome``."""
    return tenants.selectExpr("*", "true AS configured").selectExpr(
        "tenant_id", "cnpj", f"{_OUTCOME_SQL} AS outcome"
    )


def split_runnable(resolved_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved accounts or requests into runnable and rejected rows. Rejected rows keep their ``outcome``."""
    return resolved_df.filter("outcome = 'ok'").drop("outcome"), resolved_df.filter(
        "outcome != 'ok'"
    )


def for_campaigns(rows: DataFrame, campaigns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per campaign, with the campaign name in ``campaign_type``."""
    return rows.withColumn("campaign_type", explode(lit(list(campaigns))))


def of_campaigns(rows: DataFrame, campaigns: Sequence[str]) -> DataFrame:
    """Filter rows to the given campaigns."""
    return rows.filter(col("campaign_type").isin(*campaigns))


def requests_on_run_date(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to requests made at any time on the run date, in the business time zone."""
    requested_at = col("requested_at")
    return requests.filter(
        (requested_at >= day_start(run_day(as_of)))
        & (requested_at < end_of_run_day(as_of))
    )


def requested_campaigns(requests: DataFrame, campaigns: Sequence[str]) -> DataFrame:
    """Return one row per request and matching campaign. ``all`` matches every campaign; unknown names match none."""
    exploded_df = for_campaigns(
        requests.withColumnRenamed("campaign_type", "asked_for"), campaigns
    )
    return exploded_df.filter("asked_for IN ('all', campaign_type)").drop("asked_for")


def requested_scopes(
    runnable_requests: DataFrame, campaigns: Sequence[str]
) -> DataFrame:
    """Return the distinct scopes of the runnable requests."""
    return (
        requested_campaigns(runnable_requests, campaigns)
        .select("tenant_id", "cnpj", "campaign_type")
        .distinct()
    )
