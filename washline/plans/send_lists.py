"""Build send lists from today's targets: send order, deduplication by phone, and holdout groups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import by_campaign, alias_expressions
from washline.operators.accounts import with_account_settings
from washline.operators.running import KeyGrouping, earlier
from washline.plans.audiences import run_all_campaigns
from washline.plans.campaigns import loyalty, names
from washline.schemas import RECIPIENT_KEY, TARGET_KEY
from washline.session import checkpoint_to_storage
from washline.sources.inputs import InputSource, Inputs

HOLDOUT_SHARE = 0.1
_HOLDOUT_BUCKETS = 1_000_000


def order_by_purchases(targets: DataFrame) -> DataFrame:
    """Rank each account's loyalty targets from 1, by purchase count descending and then ``customer_id`` as a string."""
    df = checkpoint_to_storage(
        targets.selectExpr(
            "tenant_id", "customer_id", "data.purchase_count", "data.total_spent"
        )
    )
    ranked = KeyGrouping.measure(df, ["tenant_id"]).running(
        df.selectExpr("*", "-purchase_count AS rank_key"),
        ["rank_key", "customer_id"],
        ahead=earlier("sum", "1L"),
    )
    return ranked.selectExpr(
        "tenant_id",
        "customer_id",
        "coalesce(ahead, 0) + 1 AS send_order",
        "purchase_count",
        "total_spent",
    )


def dedupe_by_phone(targets: DataFrame, priority: Sequence[str]) -> DataFrame:
    """Deduplicate targets by account and phone, preferring the first campaign in ``priority``, then the lowest ID."""
    rank = coalesce(
        by_campaign({name: index for index, name in enumerate(priority)}),
        lit(len(priority)),
    )
    return (
        targets.withColumn("rank", rank)
        .groupBy("tenant_id", "phone")
        .agg(
            *alias_expressions(
                kept="min(struct(rank, campaign_type, customer_id, name))",
                n_dropped="count(*) - 1",
            )
        )
        .selectExpr(
            "tenant_id",
            "phone",
            "kept.campaign_type",
            "kept.customer_id",
            "kept.name",
            "n_dropped",
        )
    )


def holdout_split(
    targets: DataFrame, tenants: DataFrame, share: float = HOLDOUT_SHARE, salt: str = ""
) -> DataFrame:
    """Mark a pseudorandom ``share`` of the targets as ``held_out``.

    Buckets are a hash of business, campaign and customer, so assignment is stable across runs and across a business's
    accounts, and independent of the rest of the audience. Change ``salt`` to start a new experiment.
    """
    bucket = pmod(xxhash64(lit(salt), *RECIPIENT_KEY), lit(_HOLDOUT_BUCKETS))
    return with_account_settings(targets, tenants).select(
        *TARGET_KEY, (bucket < round(share * _HOLDOUT_BUCKETS)).alias("held_out")
    )


def order_by_purchases_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the loyalty targets so that the most frequent buyers are messaged first.

    This matters when a sender cannot process the entire audience. ``send_order`` starts at 1 within each account.
    """
    return order_by_purchases(
        run_all_campaigns(Inputs.of(spark, data), as_of, campaigns=[loyalty()])
    )


def one_message_per_phone_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate today's targets by phone number.

    Returns one row per account and phone. The priority order is birthday, welcome, reactivation, loyalty.
    ``n_dropped`` counts the duplicates removed.
    """
    return dedupe_by_phone(run_all_campaigns(Inputs.of(spark, data), as_of), names())


def holdout_split_job(
    spark: SparkSession,
    data: InputSource,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    share: float = HOLDOUT_SHARE,
) -> DataFrame:
    """Sample a control group from today's targets.

    Comparing the ``held_out`` customers with the rest measures a campaign's lift. Returns every target with its
    assignment, which is stable across days and across a business's accounts.
    """
    inputs = Inputs.of(spark, data)
    return holdout_split(run_all_campaigns(inputs, as_of), inputs.tenants(), share)
