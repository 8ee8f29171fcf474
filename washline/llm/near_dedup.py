"""Cluster near-duplicate documents with MinHash LSH and keep one document per cluster.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share a *bucket*. Each member is compared only with the bucket's hub, giving
   a star of n - 1 candidate pairs instead of all n(n - 1)/2.
3. A star misses members that are similar to each other but not to the hub. The few buckets that still span multiple
   components are therefore resolved with additional stars, one around each member outside the bucket's main component.

Every edge is verified on the full shingle sets. An edge is missed only if its two nodes share no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from washline.functions.columns import alias_expressions
from washline.llm.frames import (
    doc_key_columns,
    select_keyed_texts,
    get_unused_column_name,
)
from washline.llm.minhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from washline.llm.workers import (
    Columns,
    map_groups,
    find_run_boundaries,
    with_computed_columns,
)
from washline.operators.components import connected_components
from washline.operators.skew import broadcast_if_small, lookup
from washline.session import stored

# With at most this many blocks outside the main component, comparing them directly is cheaper than pruning first.
_SMALL_POOL_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    With 40 bands of 5 bins, the false negative rate is 1 in 50,000 at exactly 75% similarity and 1 in 8 million at 80%.
    ``block_nodes`` and ``block_shingles`` limit how much of a bucket one task holds, and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_bins: int = 5
    block_nodes: int = 100
    block_shingles: int = 500_000

    def links(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the Jaccard similarity threshold. Accepts Spark columns or NumPy arrays."""
        # Rearranged using union = left + right - intersection, so that Spark computes the intersection only once.
        return (100 + self.percent) * intersection_size >= self.percent * (
            left_size + right_size
        )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Null texts and texts without words match nothing. Rows that share an id are compared like any others. A
    component whose ids are all null has a null ``component_id``.
    """
    return _with_representatives(docs, likeness).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id per component, even if rows are duplicated. Preserves all columns."""
    keyed, key_cols = docs, []
    for key_expr in doc_key_columns().values():
        key_cols.append(get_unused_column_name(keyed))
        keyed = keyed.withColumn(key_cols[-1], key_expr)
    representatives = _with_representatives(docs, likeness).filter(
        "leader.key = key AND leader.id = id"
    )
    representatives = stored(
        representatives.select(*doc_key_columns()).distinct()
    ).toDF(*key_cols)

    # The deduplication window and the join use the same two key columns, so they share one shuffle.
    rank_col = get_unused_column_name(keyed)
    with_tiebreaker = keyed.withColumn(
        rank_col, to_json(struct("*").dropFields("text"))
    )
    ranked = with_tiebreaker.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(rank_col))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(representatives, key_cols)
        .drop(*key_cols, rank_col)
    )


def _with_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's keys and ``n_shingles``, with the minimum key struct of its component as ``leader``."""
    texts = select_keyed_texts(docs)
    row_key = struct("id", "key", "doc_id")
    minhash_fn = partial(_compute_minhash_batch, likeness=likeness)
    schema = "n_shingles long, digest binary, buckets array<long>"
    hashed = stored(
        with_computed_columns(texts, minhash_fn, schema, col("text")).drop("text")
    )
    duplicate_groups = hashed.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = duplicate_groups.agg(
        F.min(row_key).alias("leader"), first("buckets").alias("buckets")
    )
    # Node ids depend on partitioning, but are stable once materialized and only break ties between equally good hubs.
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    components = _with_components(
        nodes.select("node", "digest", "leader"),
        _find_component_roots(texts, nodes, likeness),
    )
    representatives = components.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    by_digest = lookup(
        components.drop("leader"), representatives, ["component"]
    ).select("digest", "leader")
    return hashed.join(by_digest, "digest", "left").withColumn(
        "leader", coalesce("leader", row_key)
    )


def _find_component_roots(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller id."""
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = stored(node_buckets.groupBy("bucket").count().filter("count > 1"))
    members = stored(node_buckets.join(broadcast_if_small(shared_buckets), "bucket"))
    hub_scores = members.groupBy("node").agg(F.sum("count").alias("company"))
    candidates = stored(
        nodes.select("node", "leader.key", "leader.id").join(hub_scores, "node")
    )

    node_texts = (
        texts.join(broadcast_if_small(candidates), ["key", "id"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingle_fn = partial(_compute_shingle_batch, likeness=likeness)
    shingle_sets = stored(
        with_computed_columns(
            node_texts, shingle_fn, "shingles array<long>", col("text")
        ).drop("text")
    )

    roots = connected_components(
        _find_star_edges(
            members.join(candidates.select("node", "company"), "node"),
            shingle_sets,
            likeness,
        ),
        [],
    )
    cross_edges = stored(
        _find_cross_component_edges(
            _with_components(members.drop("count"), roots), shingle_sets, likeness
        )
    )
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(roots.unionByName(cross_edges), [])
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        df.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _with_shingle_sets(df: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.join(broadcast_if_small(stored(df)), "node")


def _find_star_edges(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's members with its hub and return the matching pairs as edges.

    The hub is the member whose shared buckets have the largest total size, which tends to be the original document.
    """
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).node.alias("hub")
    )
    pairs = (
        lookup(members, hubs, ["bucket"])
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )
    compared = _with_shingle_sets(pairs, shingle_sets).join(
        shingle_sets.selectExpr("node AS hub", "shingles AS hub_shingles"), "hub"
    )
    compared = compared.withColumn(
        "common", array_intersect("shingles", "hub_shingles")
    )
    sizes = (size(name).cast("long") for name in ("common", "shingles", "hub_shingles"))
    return stored(compared.filter(likeness.links(*sizes)).select(*_edge("node", "hub")))


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a bucket.

    A pool's main component and its remaining members are split into blocks separately. Each task compares two blocks,
    at least one of them from outside the main component. Nearly every pool has just one block of each kind.
    """
    pools = _build_candidate_pools(members)
    sized_pools = _with_block_counts(pools, likeness)
    large_pools = sized_pools.filter(f"outer_blocks > {_SMALL_POOL_BLOCKS}").select(
        *pools.columns
    )
    if not large_pools.isEmpty():
        pruned = _with_block_counts(
            _prune_candidates(large_pools, shingle_sets, likeness), likeness
        )
        sized_pools = sized_pools.filter(
            f"outer_blocks <= {_SMALL_POOL_BLOCKS}"
        ).unionByName(pruned.filter("outer_blocks > 0"))
    block = "IF(component = pool, outer_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), outer_blocks))"
    partners = (
        "explode(sequence(0, outer_blocks + IF(component = pool, 0, main_blocks) - 1))"
    )
    block_pairs = sized_pools.selectExpr(
        "*", f"{block} AS block", f"{partners} AS partner"
    ).filter("block != partner")
    pair_key = xxhash64("pool", least("block", "partner"), greatest("block", "partner"))
    assigned = block_pairs.select(
        pair_key.alias("cell"),
        "node",
        "component",
        expr("component != pool AS is_outsider"),
    )
    verify_fn = partial(_verify_candidates, likeness=likeness)
    edges = map_groups(
        _with_shingle_sets(assigned, shingle_sets),
        "cell",
        verify_fn,
        "one long, other long",
        at_once=64,
    )
    return edges.select(*_edge("one", "other")).distinct()


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Assign the members of each multi-component bucket to a ``pool``, keyed by the bucket's largest component.

    A large cluster fills a bucket in every band. Pooling shuffles its members once instead of once per band.
    """
    counts = members.groupBy("bucket", "component").count()
    buckets = counts.groupBy("bucket").agg(
        *alias_expressions(
            pool="max(struct(count, component)).component", n_parts="count(*)"
        )
    )
    unresolved = lookup(members, buckets.filter("n_parts > 1"), ["bucket"])
    return stored(
        unresolved.select("pool", "node", "component", "n_shingles").distinct()
    )


def _with_block_counts(pools: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def block_count_sql(condition: str) -> str:
        by_shingles = f"sum(IF({condition}, n_shingles, 0)) / {likeness.block_shingles}"
        return f"ceil(greatest(count_if({condition}) / {likeness.block_nodes}, {by_shingles}))"

    counts = alias_expressions(
        outer_blocks=block_count_sql("component != pool"),
        main_blocks=f"greatest({block_count_sql('component = pool')}, 1)",
    )
    return stored(lookup(pools, pools.groupBy("pool").agg(*counts), ["pool"]))


def _prune_candidates(
    pools: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep only members that share enough shingles with the union of the other components in their pool.

    No other member can have a cross-component edge in that pool. This prunes, in linear time, the very large buckets
    of texts that share only a template.
    """
    exploded = _with_shingle_sets(pools, shingle_sets).select(
        *pools.columns, explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("pool", "shingle").agg(
        *alias_expressions(is_shared="min(component) < max(component)")
    )
    overlaps = (
        lookup(exploded, shingle_flags.filter("is_shared"), ["pool", "shingle"])
        .groupBy(*pools.columns)
        .count()
    )
    return stored(
        overlaps.filter(
            likeness.links(col("count"), col("n_shingles"), col("count"))
        ).drop("count")
    )


def _edge(left_col: str, right_col: str) -> tuple[Column, Column]:
    return greatest(left_col, right_col).alias("node"), least(
        left_col, right_col
    ).alias("root")


def _compute_minhash_batch(
    texts: Sequence[bytes], likeness: SimilarityConfig
) -> Columns:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": list(
            compute_band_keys(
                compute_signatures(shingle_sets, likeness.bands * likeness.band_bins),
                likeness.bands,
            )
        ),
    }


def _compute_shingle_batch(
    texts: Sequence[bytes], likeness: SimilarityConfig
) -> Columns:
    return {
        "shingles": [
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(texts, likeness.shingle_words)
        ]
    }


def _verify_candidates(cells: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    bounds = find_run_boundaries(cells["cell"].to_numpy()).tolist()
    edges = [
        edge
        for start, end in pairwise(bounds)
        for edge in _iter_spanning_edges(cells[start:end], likeness)
    ]
    return {"one": [src for src, _ in edges], "other": [dst for _, dst in edges]}


def _iter_spanning_edges(
    block_pair: pa.RecordBatch, likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge two components, using each node outside the main component as the hub in turn.

    There are always fewer edges than input rows.
    """
    sizes = block_pair["shingles"].value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, counts = np.unique(
        block_pair["shingles"].flatten().to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    is_shared = counts[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    bounds = np.searchsorted(row_indices, np.arange(len(sizes) + 1))
    is_candidate = likeness.links(np.diff(bounds), sizes, np.diff(bounds))

    components = block_pair["component"].to_numpy().copy()
    for hub in np.flatnonzero(
        is_candidate & block_pair["is_outsider"].to_numpy(zero_copy_only=False)
    ):
        if (components[is_candidate] == components[hub]).all():
            return
        in_hub = np.zeros(len(counts), bool)
        in_hub[shingle_ids[bounds[hub] : bounds[hub + 1]]] = True
        intersection_sizes = np.bincount(
            row_indices[in_hub[shingle_ids]], minlength=len(sizes)
        )
        matched = np.setdiff1d(
            components[likeness.links(intersection_sizes, sizes, sizes[hub])],
            components[hub],
        )
        yield from ((components[hub], component) for component in matched)
        components[np.isin(components, matched)] = components[hub]
