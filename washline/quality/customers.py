"""Customer data quality: phone normalization, deduplication and per-business quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from washline.functions.columns import alias_expressions
from washline.functions.dates import utc_day
from washline.functions.identifiers import (
    dialling_number,
    digit_count,
    e164_number,
    is_bare_cpf,
    is_dialable,
)
from washline.operators.contacts import (
    normalize_phones,
    project_contacts,
    reachable_customers,
)
from washline.schemas import CUSTOMER_KEY, CUSTOMERS_SCHEMA
from washline.session import run_concurrently
from washline.sources.inputs import InputSource, Inputs
from washline.sources.workspace import Workspace


def contact_quality_report(customers: DataFrame) -> DataFrame:
    """Count missing or invalid fields, and phones and CPFs shared by multiple ids, for each business."""
    flagged = customers.withColumns(
        {
            "reachable": is_dialable(),
            "bare_cpf": is_bare_cpf(),
            "born": utc_day("birth_ts"),
        }
    )
    quality_counts = flagged.groupBy("cnpj").agg(
        *alias_expressions(
            n_rows="count(*)",
            n_ids="count(DISTINCT id)",
            n_no_id="count_if(id IS NULL)",
            n_no_phone="count_if(NOT reachable)",
            n_bad_cpf="count_if(NOT bare_cpf)",
            n_no_birth="count_if(born IS NULL)",
            n_leap_birth="count_if(month(born) = 2 AND day(born) = 29)",
            n_no_registration="count_if(registered_ts IS NULL)",
        )
    )
    shared_counts = (
        customers.select("cnpj", "id", "cpf", dialling_number().alias("phone"))
        .unpivot(["cnpj", "id"], None, "kind", "value")
        .filter("value IS NOT NULL")
        .groupBy("cnpj", "kind", "value")
        .agg(*alias_expressions(shared="min(id) != max(id)"))
        .filter("shared")
        .groupBy("cnpj")
        .agg(
            *alias_expressions(
                n_shared_phones="count_if(kind = 'phone')",
                n_shared_cpfs="count_if(kind = 'cpf')",
            )
        )
    )
    return quality_counts.join(shared_counts, "cnpj", "left").fillna(
        0, ["n_shared_phones", "n_shared_cpfs"]
    )


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Keep one row per business and id, without merging fields from different rows.

    Prefers reachable rows, then the latest registration, and breaks ties on the remaining columns in ascending order.
    Adds each id's total row count (``n_rows``) and distinct row count (``n_versions``).
    """
    nulls_last = ", ".join(
        f"{sort_key} IS NULL, {sort_key}"
        for sort_key in (
            "-unix_micros(registered_ts)",
            "name",
            "phone",
            "cpf",
            "birth_ts",
        )
    )
    return (
        customers.filter("id IS NOT NULL")
        .groupBy(*CUSTOMERS_SCHEMA.names)
        .agg(*alias_expressions(n_copies="count(*)"))
        .withColumn("reachable", is_dialable())
        .groupBy("cnpj", "id")
        .agg(
            *alias_expressions(
                best=f"min(struct(NOT reachable, {nulls_last}, registered_ts))",
                n_rows="sum(n_copies)",
                n_versions="count(*)",
            )
        )
        .selectExpr(
            "cnpj",
            "id",
            *(f"best.{name}" for name in CUSTOMERS_SCHEMA.names[2:]),
            "n_rows",
            "n_versions",
        )
    )


def e164_phones(customers: DataFrame) -> DataFrame:
    """Return each business's dialable phones in campaign dialling and E.164 formats, flagging whether they match."""
    phones = (
        reachable_customers(customers)
        .selectExpr("cnpj", "phone AS raw_phone")
        .distinct()
    )
    formatted = phones.withColumns(
        {"dialled": dialling_number("raw_phone"), "e164": e164_number("raw_phone")}
    )
    return formatted.selectExpr("*", "e164 <=> concat('+', dialled) AS agrees")


def normalize_phones_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Normalize the phone in every customer row to the campaign dialling format.

    Writes valid rows to ``clean_contacts`` and rows whose phone has fewer than ten digits to ``rejected_contacts``.
    Returns the union of both outputs.
    """
    workspace = Workspace.at(spark, data, out_dir)
    clean, rejected = normalize_phones(project_contacts(workspace.inputs.customers()))
    clean, rejected = run_concurrently(
        spark,
        lambda: workspace.save("clean_contacts", clean).read(),
        lambda: workspace.save("rejected_contacts", rejected).read(),
    )
    return clean.unionByName(rejected).select(
        *CUSTOMER_KEY,
        "raw_phone",
        digit_count("raw_phone").alias("n_digits"),
        "phone",
        isnull("phone").alias("rejected"),
    )


def dedupe_customers_job(
    spark: SparkSession, data: InputSource, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers by business and id.

    Writes ``clean_customers``, partitioned by business, and returns it. Rows with a null id are written to
    ``customers_without_id``.
    """
    workspace = Workspace.at(spark, data, out_dir)
    customers = workspace.inputs.customers()
    clean_output, _ = run_concurrently(
        spark,
        lambda: workspace.save(
            "clean_customers", dedupe_customers(customers), ["cnpj"]
        ),
        lambda: workspace.save("customers_without_id", customers.filter("id IS NULL")),
    )
    return clean_output.read()


def contact_quality_report_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report customer data quality issues for each business.

    Returns one row per business with counts of missing ids, phones and dates, malformed CPFs, leap-day birthdays,
    and phones and CPFs shared by multiple customers.
    """
    return contact_quality_report(Inputs.of(spark, data).customers())


def e164_phones_job(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare the campaign dialling format with the E.164 standard.

    The formats differ for ten-digit numbers and numbers entered with a leading zero. Returns one row per business
    and raw phone, with both formats and an ``agrees`` flag.
    """
    return e164_phones(Inputs.of(spark, data).customers())
