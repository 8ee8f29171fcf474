"""Globally ordered operations that avoid moving all rows into a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)

from washline.functions.columns import alias_expressions
from washline.llm.frames import MAX_DOC_ID, doc_sort_key, sanitize_text
from washline.session import configure, shuffle_partitions, stored

# Shards grow past their target size rather than exceed this count, which caps their first ids at 2 MB in total.
MAX_SHARDS = 1 << 18


def with_prefix_sum(
    df: DataFrame, value_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` grouped by the non-null columns ``within``.

    Rows are range-partitioned, so a large group is spread over many partitions. Each partition computes a local prefix
    sum, offset by the totals of the preceding partitions. Only a partition's first group can have started earlier, so
    there are fewer offsets than partitions.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *within, *order_by
    )
    # Range boundaries are sampled. Materialize the rows so that both consumers see the same partitioning.
    partitioned = stored(partitioned.withColumn("_range", spark_partition_id()))
    keys = ["_range", *within]
    totals = partitioned.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *keys, _prefix_sum(value_col, within, ["_range"]).alias("_carried")
    ).filter("_carried != 0")
    summed = partitioned.withColumn(
        "before", _prefix_sum(value_col, keys, order_by)
    ).join(broadcast(offsets), keys, "left")
    return summed.select(*df.columns, expr("before + coalesce(_carried, 0) AS before"))


def assign_ordered_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Sort each ``doc_id`` and UTF-8 ``text`` into a ``shard`` of about ``shard_bytes``, held in a single partition.

    The rows of a skewed id are distributed round-robin over dedicated shards, so one id can account for any fraction
    of the table. Within a shard, an id's rows have copy numbers starting at ``first_copy`` in steps of ``copy_step``.
    Each output row represents ``n_copies`` identical rows.
    """
    base_shards = OrderedShards.of(docs, shard_bytes)
    skewed_first_ids = (
        doc_id
        for doc_id, n_shards in base_shards.crowded.items()
        for _ in range(n_shards)
    )
    shards = OrderedShards(sorted([*base_shards.first_ids, *skewed_first_ids]))
    texts = docs.select(
        shards.number().alias("shard"),
        col("doc_id").cast("long"),
        sanitize_text().cast("binary").alias("text"),
    )
    assigned = texts.selectExpr(
        "*", "0 AS first_copy", "1 AS copy_step", "1L AS n_copies"
    )
    if base_shards.crowded:
        # Safe to broadcast: there is at most one row per shard.
        skewed_ids = broadcast(
            docs.sparkSession.createDataFrame(
                list(base_shards.crowded.items()), "id long, copy_step int"
            )
        )
        is_skewed = doc_sort_key() == col("id")
        assigned = assigned.join(skewed_ids, is_skewed, "left_anti").unionByName(
            _distribute_round_robin(texts.join(skewed_ids, is_skewed))
        )
    return shards.deal(assigned, "shard").sortWithinPartitions(
        "shard", asc_nulls_last("doc_id"), "text"
    )


@dataclass(frozen=True)
class OrderedShards:
    """Contiguous ``doc_id`` ranges that hold roughly equal amounts of text.

    Boundaries depend only on the data, not on sampling or partitioning. ``crowded`` maps each skewed id, whose rows
    would fill multiple shards, to that number of shards. Only the last id of a shard can be skewed.
    """

    first_ids: Sequence[int]
    crowded: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> OrderedShards:
        """Compute a shard boundary after every ``shard_bytes`` of text, keeping rows with the same id together."""
        configure(docs.sparkSession)
        size = coalesce(octet_length(col("text").cast("string")), lit(0)) + 1
        by_id = docs.select(doc_sort_key().alias("id"), size.alias("size")).groupBy(
            "id"
        )
        cumulative = with_prefix_sum(
            by_id.agg(*alias_expressions(size="sum(size)", n_rows="count(*)")),
            "size",
            ["id"],
        )
        target_bytes = max(
            shard_bytes,
            (cumulative.agg(F.sum("size")).first()[0] or 0) // MAX_SHARDS + 1,
        )
        aggs = alias_expressions(
            first_id="min(id)",
            last_id="max(id)",
            n_shards=f"max(least(n_rows, size DIV {target_bytes}))",
        )
        shards = (
            cumulative.groupBy(expr(f"before DIV {target_bytes}")).agg(*aggs).collect()
        )
        skewed_ids = {
            shard.last_id: shard.n_shards for shard in shards if shard.n_shards > 1
        }
        return cls(
            sorted(shard.first_id for shard in shards) or [MAX_DOC_ID], skewed_ids
        )

    def __len__(self) -> int:
        return len(self.first_ids)

    def number(self) -> Column:
        """Find a document's zero-based shard index by binary search."""
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(len(self).bit_length())))
        )
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                self.first_id(idx + step) <= doc_sort_key(), idx + step
            ).otherwise(idx),
        )

    def first_id(self, shard: Column) -> Column:
        """Return the first id of a shard, or null if the index is past the last shard."""
        return get(
            from_json(lit(json.dumps(list(self.first_ids))), "array<bigint>"), shard
        )

    def deal(self, df: DataFrame, shard_col: str) -> DataFrame:
        """Assign shards to partitions round-robin, which balances better than hash partitioning a few large keys."""
        return df.repartitionById(
            min(len(self), shuffle_partitions(df.sparkSession)), shard_col
        )


def _distribute_round_robin(skewed_rows: DataFrame) -> DataFrame:
    """Distribute each id's rows round-robin over the ``copy_step`` shards ending at ``shard``.

    Identical rows are shuffled as a single row with a count.
    """
    counts = (
        skewed_rows.groupBy("shard", "doc_id", "text", "copy_step")
        .count()
        .withColumn("draw", xxhash64("text"))
    )
    numbered = with_prefix_sum(counts, "count", ["draw", "doc_id"], within=["shard"])
    exploded = numbered.selectExpr(
        "*", "explode(sequence(0, least(count, copy_step) - 1)) AS turn"
    )
    return exploded.withColumn(
        "first_copy", expr("int((before + turn) % copy_step)")
    ).selectExpr(
        "shard - copy_step + 1 + first_copy AS shard",
        "doc_id",
        "text",
        "first_copy",
        "copy_step",
        "(count - turn - 1) DIV copy_step + 1 AS n_copies",
    )


def _prefix_sum(
    value_col: str, within: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)
