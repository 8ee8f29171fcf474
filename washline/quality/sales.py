"""Validation of raw sales to quarantine rows that distort purchase counts and spend."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from washline.clock import DEFAULT_AS_OF, end_of_run_day
from washline.functions.columns import money_sql, alias_expressions
from washline.functions.identifiers import has_nonzero_digit, is_bare_cpf
from washline.operators.skew import repeat_rows
from washline.schemas import SALES_SCHEMA
from washline.sources.inputs import InputSource
from washline.sources.workspace import Workspace


def classify_sales(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Label every row with its validation ``outcome``.

    Exact duplicates are counted in a single shuffle, and all but one copy are labelled ``repeat``.
    """
    outcome = (
        when(isnull("sold_at"), "no_time")
        .when(col("sold_at") >= end_of_run_day(as_of), "future")
        .when(expr("coalesce(cpf, '') = ''"), "no_cpf")
        .when(~(is_bare_cpf() & has_nonzero_digit("cpf")), "bad_cpf")
        .when(expr("amount IS NULL OR amount < 0"), "bad_amount")
        .otherwise("ok")
    )
    row_counts = sales.groupBy(*SALES_SCHEMA.names).agg(
        *alias_expressions(n_copies="count(*)")
    )
    # Reference the count in both branches so that their shuffles are identical and Spark reuses the exchange.
    distinct_sales = row_counts.filter("n_copies > 0").select(
        *SALES_SCHEMA.names, outcome.alias("outcome")
    )
    duplicates = row_counts.selectExpr(
        *SALES_SCHEMA.names, "'repeat' AS outcome", "n_copies - 1 AS n_repeats"
    )
    return distinct_sales.unionByName(repeat_rows(duplicates, "n_repeats"))


def validate_sales_job(
    spark: SparkSession,
    data: InputSource,
    *,
    out_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate sales and quarantine invalid rows.

    Writes ``screened_sales``, partitioned by quarantine status and business. Valid rows go to ``quarantined=false``.
    Duplicates, undated or future-dated rows, and rows with a missing or invalid CPF or amount go to
    ``quarantined=true`` with their outcome. Returns row counts and total amounts per business and outcome, computed
    from the written output.
    """
    workspace = Workspace.at(spark, data, out_dir)
    classified = classify_sales(workspace.inputs.sales(), as_of).selectExpr(
        "*", "outcome != 'ok' AS quarantined"
    )
    written = workspace.save(
        "screened_sales", classified, ["quarantined", "cnpj"]
    ).read()
    return written.groupBy("cnpj", "outcome").agg(
        *alias_expressions(n_rows="count(*)", total_amount=money_sql("sum(amount)"))
    )
