"""Helpers for building column and aggregate expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword: ``agg(*alias_expressions(n_rows="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a string as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def money_sql(sql: str) -> str:
    """Return SQL that casts a monetary amount to a decimal, treating null as zero."""
    return f"CAST(coalesce({sql}, 0) AS DECIMAL(28, 2))"


def approx_quantiles_sql(sql: str, *probabilities: float) -> str:
    """Return SQL for an array of approximate quantiles, using a mergeable sketch with at most 0.05% rank error."""
    return (
        f"approx_percentile({sql}, array({', '.join(map(str, probabilities))}), 2000)"
    )


def partition_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``. Use ``operators.running`` if the row count per key is unbounded.

    The most granular key goes first, because sorting is fastest when the leading column has high cardinality.
    """
    return Window.partitionBy(*reversed(keys))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def by_campaign(values: Mapping[str, Any]) -> Column:
    """Map each row's ``campaign_type`` to its column or literal in ``values``, or to null if it has no entry."""
    campaign = col("campaign_type")
    case_expr = None
    for name, value in values.items():
        case_expr = (F if case_expr is None else case_expr).when(
            campaign == name, value
        )
    return lit(None) if case_expr is None else case_expr


def flatten(df: DataFrame, column: str, fields: Iterable[str] = ("*",)) -> DataFrame:
    """Replace a struct column with its fields, preserving column order."""
    columns = df.columns
    index = columns.index(column)
    return df.selectExpr(
        *columns[:index],
        *(f"{column}.{field}" for field in fields),
        *columns[index + 1 :],
    )
