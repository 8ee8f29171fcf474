"""Joins and row expansions that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, xxhash64

from washline.session import checkpoint_to_storage, shuffle_partitions

# Broadcast row limit for tables with a few numeric columns (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of keys to inline in a query plan as literals.
MAX_COLLECTED_VALUES = 1000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may have hot keys, with a lookup table that has few rows per key.

    Spark broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits the skewed partitions of ``df``.
    Skew join optimization requires both sides to come directly from a shuffle, which is not the case after an
    aggregation on the join keys. Adding the key hash to the join restores that shuffle and gives the sort a cheap
    leading column.
    """
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a checkpointed DataFrame of numeric columns and add a broadcast hint if it is small.

    Spark has no size statistics for a checkpoint, and would shuffle the other side of a join before measuring it.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, always: bool = False
) -> DataFrame:
    """Reduce a later shuffle by dropping rows whose key is not in ``keys_df``, if its keys fit in a broadcast.

    All matching rows are kept, including null keys. False positives are possible, so this does not replace a join.
    With ``always``, key sets too large to broadcast use a shuffle join. This is worthwhile before a step that costs
    more per row than a join, such as a checkpoint or a window.
    """
    key_hash = xxhash64(*keys)
    hashes = checkpoint_to_storage(keys_df.select(key_hash.alias("_wanted")).distinct())
    if hashes.count() <= MAX_BROADCAST_ROWS:
        hashes = broadcast(hashes)
    elif not always:
        return df
    return df.join(hashes, key_hash == col("_wanted"), "left_semi")


def collect_distinct_if_small(df: DataFrame, keys: Sequence[str]) -> list[Row] | None:
    """Collect the distinct values of ``keys``, or return ``None`` if there are more than ``MAX_COLLECTED_VALUES``.

    Unlike a join, literals allow partition pruning and row group skipping. Callers fall back to an equivalent join.
    """
    values = df.select(*keys).distinct().take(MAX_COLLECTED_VALUES + 1)
    return values if len(values) <= MAX_COLLECTED_VALUES else None


def distinct_businesses(df: DataFrame) -> Sequence[str] | DataFrame:
    """Return the distinct CNPJs in ``df``, as a list if few enough to collect and otherwise as a DataFrame."""
    collected = collect_distinct_if_small(df, ["cnpj"])
    return (
        df.select("cnpj").distinct()
        if collected is None
        else [cnpj for (cnpj,) in collected]
    )


def repeat_rows(df: DataFrame, count: str, chunk: int = 10_000) -> DataFrame:
    """Replicate each row by the value of the column named by ``count``. Large counts are chunked across tasks."""
    chunks = df.filter(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count} - 1, {chunk}L)) AS _first"
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    exploded = repartitioned.selectExpr(
        "*",
        f"explode(array_repeat(true, int(least({chunk}, {count} - _first)))) AS _copy",
    )
    return exploded.drop(count, "_first", "_copy")
