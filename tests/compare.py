"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from washline.sources.folders import Folder, VersionedOutput
from washline.sources.inputs import TABLE_LAYOUTS


def plain(value):
    """Make a value hashable, converting timestamps to naive UTC and rounding floats so that both engines agree."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list):
        return tuple(map(plain, value))
    return value


def bag(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return a multiset of normalized row tuples, optionally restricted to the given columns."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    elif columns:
        result = result.select(columns)
    return Counter(zip(*(map(plain, column.to_pylist()) for column in result.columns)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return a sorted list of normalized row tuples, with nulls first."""
    return sorted(
        bag(result, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(result: DataFrame, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def read_latest_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the latest version of a job's output."""
    return spark.read.parquet(
        VersionedOutput(Folder(spark, out_dir) / name).latest().path
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_LAYOUTS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that the tables have the same column names, types and order, and the same rows in any order."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in tables
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    actual_rows, expected_rows = map(bag, tables)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(arrow_type)
        else str(arrow_type).removeprefix("large_")
    )
