"""Opt-in normalization of the keys that join sales and messages to customers. Campaigns match keys exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from washline.clock import DEFAULT_AS_OF
from washline.functions.columns import alias_expressions
from washline.functions.identifiers import normalize_cpf, unpadded
from washline.plans.audiences import select_audiences
from washline.plans.campaigns import STANDARD_CAMPAIGNS, Campaign
from washline.schemas import RECIPIENT_KEY
from washline.sources.inputs import InputSource, Inputs


def with_repaired_keys(inputs: Inputs) -> Inputs:
    """Return inputs for any batch job with CPFs normalized and padding stripped from the history's customer ids.

    Placeholder and malformed CPFs become null, so anonymous counter sales are not attributed to a customer.
    """
    return inputs.reading(
        shop_customers=lambda: inputs.customers().withColumn("cpf", normalize_cpf()),
        shop_sales=lambda: inputs.sales().withColumn("cpf", normalize_cpf()),
        message_history=lambda: inputs.history().withColumn(
            "customer_id", unpadded(col("customer_id"))
        ),
    )


def diff_audiences(
    before: Inputs,
    after: Inputs,
    as_of: datetime,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> DataFrame:
    """Return the customers ``gained`` or ``lost`` by each campaign when it reads ``after`` instead of ``before``."""

    def select_recipients(inputs: Inputs, is_after: bool) -> DataFrame:
        audience = select_audiences(inputs, campaigns, as_of).filter(
            "customer_id IS NOT NULL"
        )
        return audience.select(*RECIPIENT_KEY, lit(is_after).alias("is_after"))

    return (
        select_recipients(before, False)
        .unionByName(select_recipients(after, True))
        .groupBy(*RECIPIENT_KEY)
        .agg(
            *alias_expressions(
                change="CASE WHEN bool_and(is_after) THEN 'gained' WHEN NOT bool_or(is_after) THEN 'lost' END"
            )
        )
        .filter("change IS NOT NULL")
    )


def preview_key_repairs_job(
    spark: SparkSession, data: InputSource, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Preview who would enter or leave today's audiences if CPFs and the history's customer ids were normalized."""
    inputs = Inputs.of(spark, data)
    return diff_audiences(inputs, with_repaired_keys(inputs), as_of)
