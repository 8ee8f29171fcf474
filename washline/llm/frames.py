"""Shared helpers for reading document DataFrames and adding result columns while preserving the other columns."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

MAX_DOC_ID = 2**63 - 1


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def doc_sort_key() -> Column:
    """Cast ``doc_id`` to long, replacing nulls with ``MAX_DOC_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def doc_key_columns() -> dict[str, Column]:
    """Return a two-column composite key that distinguishes documents even when their IDs are null or duplicated."""
    return {
        "key": xxhash64(doc_sort_key(), col("text").cast("string")),
        "id": doc_sort_key(),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :func:`doc_key_columns`, ``doc_id`` and sanitized ``text``."""
    key_cols = (expr.alias(name) for name, expr in doc_key_columns().items())
    return docs.select(
        *key_cols, col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct_expr)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_as_struct(
    df: DataFrame, table: DataFrame, **join_keys: Column
) -> tuple[DataFrame, Column]:
    """Left-join ``table`` as a single struct column. ``join_keys`` maps its column names to expressions on ``df``.

    Returns the joined DataFrame and the struct column, which is null for unmatched rows. The caller must drop it.
    """
    temp_col = get_unused_column_name(df)
    struct_df = table.select(struct(*table.columns).alias(temp_col))
    return df.join(
        struct_df,
        [expr == col(temp_col)[name] for name, expr in join_keys.items()],
        "left",
    ), col(temp_col)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per array element."""
    return transform(array(expr), lambda value: func(value))[0]
