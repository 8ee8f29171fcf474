"""Validate account settings against the businesses present in the customers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from washline.functions.columns import alias_expressions
from washline.functions.identifiers import digits, unpadded
from washline.operators.accounts import resolve_all_accounts, split_runnable
from washline.operators.skew import lookup
from washline.sources.inputs import InputSource, Inputs


def audit_accounts(tenants: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every account, and every business without an account, with the first applicable ``finding``.

    ``missing_id`` and ``no_cnpj`` block a run. The other findings are silent: an account with ``no_customers`` always
    gets empty audiences, a business with ``no_account`` sends no messages, and the customers of a ``shared`` business
    are targeted once per account. For ``no_customers``, ``likely_cnpj`` suggests a business whose CNPJ differs only
    in punctuation and leading zeros.
    """
    runnable, rejected = split_runnable(resolve_all_accounts(tenants))
    businesses = customers.groupBy("cnpj").agg(
        *alias_expressions(n_customer_rows="count(*)")
    )
    counts = businesses.join(
        runnable.groupBy("cnpj").agg(*alias_expressions(n_accounts="count(*)")),
        "cnpj",
        "full",
    )
    normalized_cnpj = unpadded(digits("cnpj")).alias("number")
    cnpj_lookup = (
        businesses.groupBy(normalized_cnpj)
        .agg(*alias_expressions(likely_cnpj="min(cnpj)"))
        .filter("number != ''")
    )
    joined = lookup(
        runnable.join(counts, "cnpj", "right").select("*", normalized_cnpj),
        cnpj_lookup,
        ["number"],
        "left",
    )
    findings = joined.selectExpr(
        "tenant_id",
        "cnpj",
        """CASE WHEN n_accounts IS NULL THEN 'no_account' WHEN n_customer_rows IS NULL THEN 'no_customers'
                WHEN n_accounts > 1 THEN 'shared' ELSE 'ok' END AS finding""",
        "n_customer_rows",
        "IF(n_customer_rows IS NULL, likely_cnpj, NULL) AS likely_cnpj",
    )
    rejected = rejected.withColumnRenamed("outcome", "finding")
    return findings.unionByName(rejected, allowMissingColumns=True).fillna(
        0, ["n_customer_rows"]
    )


def audit_accounts_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find accounts with no customers or shared customers, and businesses with no account."""
    inputs = Inputs.of(spark, data)
    return audit_accounts(inputs.tenants(), inputs.customers())
