"""Connected components by alternating star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of n nodes converges in about log2(n) iterations. Every step is a min aggregation or a join
whose skewed partitions can be split, so a node's neighbours never have to be collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from washline.functions.columns import alias_expressions
from washline.operators.skew import lookup
from washline.session import checkpoint_to_storage


def connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map every connected node to the minimum node of its component.

    ``edges`` has the ``group_keys`` columns, which identify independent graphs, plus ``node`` and ``root`` with
    ``node > root``. The result has the same columns and one row for each node that is not its component's minimum.
    """
    edges = checkpoint_to_storage(edges)
    while True:
        # Large star: replace each edge's smaller endpoint with that endpoint's minimum neighbour.
        root_neighbours = _min_neighbours(edges, group_keys).withColumnRenamed(
            "node", "root"
        )
        large_star_edges = lookup(
            edges, root_neighbours, [*group_keys, "root"], "left"
        ).selectExpr(
            *group_keys,
            "node",
            "coalesce(least, root) AS root",
            "least IS NOT NULL AS moved",
        )
        large_star_edges = _dedupe_edges(large_star_edges, group_keys)
        # Small star: connect each node and its other smaller neighbours to its minimum neighbour.
        small_star_edges = lookup(
            large_star_edges,
            _min_neighbours(large_star_edges, group_keys),
            [*group_keys, "node"],
        ).selectExpr(
            *group_keys,
            "IF(root = least, node, root) AS node",
            "least AS root",
            "moved OR root != least AS moved",
        )
        edges = checkpoint_to_storage(_dedupe_edges(small_star_edges, group_keys))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _min_neighbours(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node").agg(*alias_expressions(least="min(root)"))


def _dedupe_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_keys, "node", "root").agg(
        *alias_expressions(moved="bool_or(moved)")
    )
