"""Transformations that convert an audience into pending targets.

An *audience* has one row per selected customer row, with ``cnpj``, ``campaign_type``, ``customer_id``, ``name``
and the raw ``phone``. All other columns are payload, as are the fields of a struct named ``data``. Use that struct
for payload fields whose names collide with those five columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, when
from pyspark.sql.types import StructType

from washline.functions.columns import alias_expressions, quoted
from washline.functions.identifiers import is_dialable
from washline.operators.contacts import normalize_phones
from washline.operators.skew import lookup
from washline.schemas import CAMPAIGN, PAYLOAD_SCHEMA, RECIPIENT_KEY, TARGETS_SCHEMA


def invalid_audience_rows(audience: DataFrame) -> DataFrame:
    """Return the audience rows that cannot become targets, with a rejection ``reason``."""
    reason = when(isnull("customer_id"), "no_id").when(~is_dialable(), "short_phone")
    return audience.withColumn("reason", reason).filter("reason IS NOT NULL")


def payload_expressions(audience: DataFrame) -> dict[str, str]:
    """Map each payload field in the audience to the SQL expression that selects it."""
    exprs = {}
    for field in audience.schema:
        if field.name == "data" and isinstance(field.dataType, StructType):
            exprs |= {name: f"data.{quoted(name)}" for name in field.dataType.names}
        elif field.name not in (*RECIPIENT_KEY, "name", "phone"):
            exprs[field.name] = quoted(field.name)
    return exprs


def to_targets(audience: DataFrame) -> DataFrame:
    """Conform valid audience rows to a common schema, with a normalized phone number and the payload in ``data``.

    ``data`` contains the standard fields, null where missing, followed by the audience's custom fields.
    """
    provided = payload_expressions(audience)
    standard = {
        field.name: f"CAST({provided.pop(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in PAYLOAD_SCHEMA
    }
    payload_sql = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in (standard | provided).items()
    )
    projected = audience.filter("customer_id IS NOT NULL").selectExpr(
        *CAMPAIGN,
        "string(customer_id) AS customer_id",
        "name",
        "phone",
        f"struct({payload_sql}) AS data",
    )
    return normalize_phones(projected)[0].select(*projected.columns)


def dedupe_targets(
    targets: DataFrame, keys: Sequence[str] = tuple(RECIPIENT_KEY)
) -> DataFrame:
    """Deduplicate targets deterministically, keeping the lowest-sorting row per key, nulls first."""
    min_row_sql = "min(struct(data.purchase_count, name, phone, data))"
    if targets.schema["data"].dataType.names != PAYLOAD_SCHEMA.names:
        # Custom fields may have non-orderable types, so cast them to string for the final tiebreaker.
        standard_fields = ", ".join(f"data.{name}" for name in PAYLOAD_SCHEMA.names)
        min_row_sql = f"min_by(struct(name, phone, data), struct(data.purchase_count, name, phone, {standard_fields}, string(data)))"
    return (
        targets.groupBy(*keys)
        .agg(*alias_expressions(kept=min_row_sql))
        .selectExpr(*keys, "kept.name", "kept.phone", "kept.data")
    )


def mark_pending(targets: DataFrame, as_of: datetime) -> DataFrame:
    """Mark targets as pending, with zero attempts and ``created_at`` set to the run time."""
    return targets.withColumns(
        {"created_at": lit(as_of), "status": lit("pending"), "attempts": lit(0)}
    )


def copy_to_accounts(df: DataFrame, scopes: DataFrame) -> DataFrame:
    """Fan out each business's rows to its accounts in ``scopes``, adding ``tenant_id``."""
    return lookup(df, scopes.select("tenant_id", *CAMPAIGN), CAMPAIGN)


def build_targets(audience: DataFrame, scopes: DataFrame, as_of: datetime) -> DataFrame:
    """Convert an audience to targets table rows, deduplicating per business before fanning out to accounts."""
    targets = copy_to_accounts(dedupe_targets(to_targets(audience)), scopes)
    return mark_pending(targets, as_of).selectExpr(*TARGETS_SCHEMA.names)


def audience_sizes(audience: DataFrame, scopes: DataFrame) -> DataFrame:
    """Add counts of valid audience rows and distinct targets to each scope, defaulting to zero."""
    sizes = (
        to_targets(audience)
        .groupBy(*CAMPAIGN)
        .agg(
            *alias_expressions(
                n_found="count(*)", n_targets="count(DISTINCT customer_id)"
            )
        )
    )
    count_cols = ["n_found", "n_targets"]
    return (
        scopes.join(sizes, CAMPAIGN, "left")
        .fillna(0, count_cols)
        .selectExpr(*scopes.columns, *count_cols)
    )
