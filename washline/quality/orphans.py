"""Referential integrity checks: sales and history with no matching customer cannot drive selection or suppression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from washline.functions.columns import money_sql, alias_expressions
from washline.functions.identifiers import digits, unpadded
from washline.operators.purchases import purchases
from washline.operators.skew import lookup
from washline.schemas import BUYER_KEY, CUSTOMER_KEY
from washline.sources.inputs import InputSource, Inputs


def unmatched_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyers whose CPF matches no customer, with a ``likely_id`` where a digits-only match exists."""
    buyers = (
        purchases(sales)
        .groupBy(*BUYER_KEY)
        .agg(
            *alias_expressions(
                n_purchases="count(*)",
                total_spent=money_sql("sum(amount)"),
                last_purchase_ts="max(sold_at)",
            )
        )
    )
    customers_with_cpf = customers.filter("cpf IS NOT NULL")
    unmatched = buyers.join(
        customers_with_cpf.select(*BUYER_KEY).distinct(), BUYER_KEY, "left_anti"
    ).withColumn("digits", digits("cpf"))
    id_lookup = customers_with_cpf.groupBy("cnpj", digits("cpf").alias("digits")).agg(
        *alias_expressions(likely_id="min(id)")
    )
    return lookup(
        unmatched, id_lookup.filter("digits != ''"), ["cnpj", "digits"], "left"
    ).drop("digits")


def orphan_history(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Return unknown customer ids in the history, with a ``likely_id`` where stripping padding gives a match."""
    history_summary = (
        history.filter("customer_id IS NOT NULL")
        .groupBy(*CUSTOMER_KEY)
        .agg(*alias_expressions(n_rows="count(*)", last_sent_at="max(sent_at)"))
    )
    customer_keys = (
        customers.filter("id IS NOT NULL")
        .selectExpr("cnpj", "string(id) AS customer_id")
        .distinct()
    )
    orphans = history_summary.join(customer_keys, CUSTOMER_KEY, "left_anti").withColumn(
        "unpadded", unpadded(col("customer_id"))
    )
    id_lookup = customer_keys.selectExpr(
        "cnpj", "customer_id AS unpadded", "bigint(customer_id) AS likely_id"
    )
    return lookup(orphans, id_lookup, ["cnpj", "unpadded"], "left").drop("unpadded")


def unmatched_sales_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """List buyers who are missing from the customer list and therefore from every audience.

    Returns one row per buyer with purchase totals and the ``likely_id`` of a customer whose CPF has the same digits.
    """
    inputs = Inputs.of(spark, data)
    return unmatched_sales(inputs.sales(), inputs.customers())


def orphan_history_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report messages that trigger no cooldown because their customer id matches no customer.

    Returns one row per business and unknown id, with a ``likely_id`` where the ids differ only by spaces or leading
    zeros.
    """
    inputs = Inputs.of(spark, data)
    return orphan_history(inputs.history(), inputs.customers())
