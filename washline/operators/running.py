"""Skew-aware running totals and as-of joins.

A standard window sorts each key's rows in a single task. That is the cheapest plan for regular keys, but does not
scale to a hot key such as the store counter's CPF, which accounts for a fifth of a business's sales. Hot keys are
therefore detected first. Regular keys use a standard window. Hot key rows are range-partitioned into slices of similar
size; each slice is windowed separately, then combined with the totals of the preceding or following slices. Both
paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    xxhash64,
)

from washline.session import checkpoint_to_storage, shuffle_partitions

# Session config: keys with more rows than this are sliced. If unset, a key is sliced if it would fill more than
# half of an average shuffle partition and has more than MIN_HOT_KEY_ROWS.
HOT_KEY_ROWS = "spark.washline.hotKeyRows"
MIN_HOT_KEY_ROWS = 50_000

# Key sizes are estimated from a sample in which the smallest hot key has this many rows.
_SAMPLE_ROWS = 100
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class Measure:
    """A window aggregate of a SQL expression over the preceding or following rows. Nulls are ignored."""

    function: str
    value: str
    reach: Literal["earlier", "later", "next"]


def earlier(function: str, expr: str) -> Measure:
    """Return a measure for the ``sum``, ``min`` or ``max`` of ``expr`` over preceding rows; null if there are none."""
    return Measure(function, expr, "earlier")


def later(function: str, expr: str) -> Measure:
    """Return a measure for the ``sum``, ``min`` or ``max`` of ``expr`` over following rows; null if there are none."""
    return Measure(function, expr, "later")


def next_value(expr: str) -> Measure:
    """Return a measure equivalent to ``later("min", expr)`` that avoids the second sort.

    ``expr`` must be non-decreasing in window order, such as the timestamp.
    """
    return Measure("min", expr, "next")


_COMBINERS: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda left, right: coalesce(left + right, left, right),
    "min": least,
    "max": greatest,
}


@dataclass(frozen=True)
class KeyGrouping:
    """Grouping columns and a predicate matching hot key rows. The predicate is ``None`` if there are no hot keys."""

    keys: Sequence[str]
    is_hot: Column | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> KeyGrouping:
        """Detect hot keys, at most two per shuffle partition, in one job that reads only the key columns.

        This affects only how work is distributed, never the result, so an estimate is sufficient. ``df`` may be
        a cheaper proxy for the data to be sorted, such as the same table before deduplication.
        """
        spark = df.sparkSession
        key_hash = xxhash64(*keys)
        max_hot_keys = 2 * shuffle_partitions(spark)
        configured_rows = spark.conf.get(HOT_KEY_ROWS, None)
        min_rows = int(configured_rows or MIN_HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLE_ROWS / max(min_rows, 1))
        key_counts = df.select(*keys).sample(fraction, seed=0).rollup(key_hash).count()
        top_counts = dict(key_counts.orderBy(desc("count")).take(max_hot_keys + 1))
        total = top_counts.pop(None, 0)
        threshold = max(
            min_rows * fraction, 0 if configured_rows else total / max_hot_keys
        )
        hot_keys = [key for key, count in top_counts.items() if count > threshold]
        return cls(keys, key_hash.isin(hot_keys) if hot_keys else None)

    def running(
        self, df: DataFrame, order_by: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Add each measure as a column, computed per key with rows sorted by ``order_by`` ascending, nulls first."""
        if self.is_hot is None:
            return _aggregate_with_window(df, self.keys, order_by, measures)
        non_skewed = _aggregate_with_window(
            df.filter(~self.is_hot), self.keys, order_by, measures
        )
        return non_skewed.unionByName(
            _aggregate_in_slices(df.filter(self.is_hot), self.keys, order_by, measures)
        )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    *,
    ties: Literal["earlier", "later"],
    **measures: Measure,
) -> DataFrame:
    """Add measures over each probe row's earlier or later facts with the same key, without a pairwise join.

    ``time_cols`` names the timestamp columns of ``probes`` and ``facts``. ``ties`` sets whether a fact with the same
    timestamp as a probe counts as ``"earlier"`` or ``"later"``. Measures are expressions over the fact columns. Hot key
    detection scans the keys of both sides an extra time, so checkpoint any input that is expensive to compute.
    """
    probe_rank = {"earlier": 1, "later": -1}[ties]
    # Project each distinct expression once, even if several measures use it.
    aliases = {measure.value: f"_fact_{name}" for name, measure in measures.items()}
    fact_exprs = [f"{expr} AS {alias}" for expr, alias in aliases.items()]
    unioned = probes.selectExpr(
        "*", f"{time_cols[0]} AS _time", f"{probe_rank} AS _rank"
    ).unionByName(
        facts.selectExpr(*keys, f"{time_cols[1]} AS _time", "0 AS _rank", *fact_exprs),
        allowMissingColumns=True,
    )
    fact_measures = {
        name: replace(measure, value=aliases[measure.value])
        for name, measure in measures.items()
    }
    joined = KeyGrouping.measure(unioned, keys).running(
        unioned, ["_time", "_rank"], **fact_measures
    )
    return joined.filter("_rank != 0").selectExpr(*probes.columns, *measures)


def _aggregate_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    # Lead with the key hash: sorting is fastest on a high-cardinality first column, which the business key is not.
    window = Window.partitionBy("_key_hash", *keys)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)

    def build_window_expr(measure: Measure) -> Column:
        if measure.reach == "next":
            return F.expr(f"lead({measure.value}) IGNORE NULLS").over(
                window.orderBy(*order_by)
            )
        # Reverse the sort to aggregate following rows: Spark recomputes an unbounded-following frame for every row.
        direction = asc if measure.reach == "earlier" else desc
        return F.expr(f"{measure.function}({measure.value})").over(
            preceding.orderBy(*map(direction, order_by))
        )

    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    return hashed.select(
        *df.columns,
        *(build_window_expr(measure).alias(name) for name, measure in measures.items()),
    )


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    # The input partition id breaks ties, so even identical rows are spread across slices. The checkpoint pins the
    # range boundaries, which Spark would otherwise recompute for each of the two uses below.
    n_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        n_slices, *keys, *order_by, "_slice"
    )
    slices = checkpoint_to_storage(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    # Repartition explicitly: duplicate rows compress so well that Spark would coalesce their slices into one task.
    partials = _aggregate_with_window(
        slices.repartitionById(n_slices, "_slice"),
        [*keys, "_slice"],
        order_by,
        measures,
    )

    slice_totals = slices.groupBy(*keys, "_slice").agg(
        *(
            F.expr(f"{measure.function}({measure.value}) AS _total_{name}")
            for name, measure in measures.items()
        )
    )
    offset_measures = {
        f"_around_{name}": replace(measure, value=f"_total_{name}")
        for name, measure in measures.items()
    }
    slice_key = struct(*keys, "_slice").alias("_place")
    offsets = _aggregate_with_window(
        slice_totals, keys, ["_slice"], offset_measures
    ).select(slice_key, *offset_measures)
    combined = [
        _COMBINERS[measure.function](col(name), col(f"_around_{name}"))
        .cast(partials.schema[name].dataType)
        .alias(name)
        for name, measure in measures.items()
    ]
    # Each slice_totals row starts a slice or a hot key, so at most six rows per shuffle partition are broadcast.
    return (
        partials.select("*", slice_key)
        .join(broadcast(offsets), "_place")
        .select(*df.columns, *combined)
    )
