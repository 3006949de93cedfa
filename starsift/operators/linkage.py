"""Exact complete-linkage clustering of any number of ids, iterating over a distance edge table.

Reciprocal nearest neighbours are always merged, regardless of merge order (Murtagh, 1983), so each
round merges all such pairs at once. With many tied distances, that alone would take one round per
member. Clusters are therefore partitioned into bounded-size groups, keeping reciprocal pairs
together, and each group keeps merging locally as long as no external cluster can be nearer.

Infinite distances are not stored. A merged cluster keeps an edge only to clusters adjacent to all
of its parts, so the edge table shrinks quickly. The full distance matrix is never materialized.

Merges up to a given height depend only on distances up to that height. While the edge table is
large, rounds therefore run on its shortest edges, and the full table is contracted once per batch
of rounds. These edges are sparse, so several times more clusters fit in a group, saving rounds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log1p,
    rint,
    signum,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.metrics import TIE_DECIMALS
from starsift.kernels import linkage as kernel
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_global_row_number, with_running_total
from starsift.plans.scratch import materialize, release, supersede

# Group size when the clusters are fully connected.
CLUSTERS_PER_GROUP = 1024

# With sparse edges, a group can grow to this multiple of the base size.
_MAX_GROUP_SIZE_FACTOR = 8
# Edge tables larger than this many group-sized distance matrices are processed in batches.
_LARGE_IN_GROUPS = 1
_SHORT_EDGE_FRACTION = 1 / 8
_DISTANCE_SCALE = 10.0**TIE_DECIMALS
_MERGE_COLUMNS = ("cluster_a", "cluster_b", "height", "size")


def complete_linkage(
    ids: DataFrame, pairs: DataFrame, group_size: int = CLUSTERS_PER_GROUP
) -> DataFrame:
    """Repeatedly merge the two clusters with the smallest maximum distance until one remains.

    `ids` has a single column. `pairs` contains each pair of ids at most once, as `a` < `b`, with
    its `distance`. Missing pairs and null distances are treated as infinite. A cluster is
    identified by its smallest id, and ties are broken by the smaller cluster ids.

    Returns one row per merge: the 1-based `step_no`, `cluster_a` < `cluster_b`, the `height` (null
    if infinite) and the `size` of the merged cluster.
    """
    if group_size < 2:
        raise ValueError(f"a group must hold two clusters at least, not {group_size}")
    clusters = materialize(
        ids.toDF("id").selectExpr("bigint(id) AS cluster", "1L AS size")
    )
    finite_pairs = pairs.where("a < b AND distance < double('inf')")
    edges = materialize(
        finite_pairs.selectExpr("bigint(a)", "bigint(b)", "double(distance)")
    )
    rounds = []
    while not edges.isEmpty():
        short_edges = _shortest_edges(edges, _LARGE_IN_GROUPS * group_size**2)
        is_large = short_edges is not edges
        batch_start = len(rounds)
        while not short_edges.isEmpty():
            rounds.append(
                round_merges := _merge_round(clusters, short_edges, group_size)
            )
            short_edges = _contract_edges(short_edges, [round_merges])
            clusters = supersede(clusters, _remaining_clusters(clusters, round_merges))
        if is_large:
            release(short_edges)
        edges = (
            _contract_edges(edges, rounds[batch_start:]) if is_large else short_edges
        )
    merges = [
        df.select(*_MERGE_COLUMNS) for df in (*rounds, _merge_disconnected(clusters))
    ]
    order = [_quantize_distance("height").asc_nulls_last(), "cluster_a", "cluster_b"]
    numbered = with_global_row_number(
        reduce(lambda a, b: a.union(b), merges), order, "step_no"
    )
    release(clusters, edges, *rounds)
    return numbered.select("step_no", *_MERGE_COLUMNS)


def _quantize_distance(distance: str) -> Column:
    """Scale and round a distance column to the precision used for comparisons."""
    return rint(col(distance) * _DISTANCE_SCALE)


def _shortest_edges(edges: DataFrame, size_threshold: int) -> DataFrame:
    """Materialize roughly the shortest `_SHORT_EDGE_FRACTION` of the edges, and at least one.

    Returns `edges` itself if the cutoff includes every edge or there are at most `size_threshold`.
    """
    level = _quantize_distance("distance")
    # Log-scale buckets a few percent wide, so at most about ten thousand rows are collected.
    bucket = signum(level) * rint(16 * log1p(F.abs(level)))
    histogram = edges.groupBy(bucket).agg(F.max(level), count("*")).collect()
    max_levels, counts = zip(*sorted(row[1:] for row in histogram), strict=True)
    cum_counts = list(accumulate(counts))
    cutoff_index = bisect_left(cum_counts, _SHORT_EDGE_FRACTION * cum_counts[-1])
    if cum_counts[-1] <= max(size_threshold, cum_counts[cutoff_index]):
        return edges
    return materialize(edges.where(level <= max_levels[cutoff_index]))


def _find_nearest_neighbours(edges: DataFrame) -> DataFrame:
    """Materialize each connected `cluster` with its `nearest` neighbour's distance `level` and id.

    The level and id are found in separate passes, since minimizing both at once would sort all
    edges. `n_edges` counts only edges to smaller cluster ids, so each edge is counted once.
    """
    levels = edges.select("a", "b", _quantize_distance("distance").alias("level"))
    endpoints = levels.selectExpr("level", "stack(2, a, b) AS cluster")
    min_levels = materialize(
        endpoints.groupBy("cluster").agg(F.min("level").alias("lowest"))
    )
    symmetrize_expr = (
        "stack(2, a, b, lowest_a, b, a, lowest_b) AS (cluster, other, lowest)"
    )
    nearest = (
        _lookup_endpoints(levels, min_levels)
        .selectExpr("level", symmetrize_expr)
        .groupBy("cluster")
        .agg(
            expr("min(level) AS level"),
            expr("min(other) FILTER (WHERE level = lowest) AS other"),
            expr("count_if(other < cluster) AS n_edges"),
        )
        .selectExpr("cluster", "struct(level, other) AS nearest", "n_edges")
    )
    return supersede(min_levels, nearest)


def _lookup_endpoints(edges: DataFrame, cluster_attrs: DataFrame) -> DataFrame:
    """Join a materialized per-cluster table to both endpoints, suffixing columns `_a` and `_b`."""
    joined = edges
    columns = cluster_attrs.drop("cluster").columns
    for end in "ab":
        lookup = cluster_attrs.selectExpr(
            f"cluster AS {end}", *(f"`{c}` AS {c}_{end}" for c in columns)
        )
        joined = lookup_join(joined, lookup, end, source=edges)
    return joined


def _partition_clusters(edges: DataFrame, group_size: int) -> DataFrame:
    """Partition clusters into groups, ordered by their nearest-neighbour edges.

    Tied edges are ordered by their larger cluster id. The first group then contains all of its
    members' dependencies and resolves as many ties as it has members.

    A group can exceed `group_size` clusters while it has fewer edges than a complete graph of that
    size, but never crosses the boundary of its block of `_MAX_GROUP_SIZE_FACTOR` base groups.
    """
    nearest = _find_nearest_neighbours(edges)
    nearest_edges = nearest.groupBy(
        "nearest.level",
        greatest("cluster", "nearest.other").alias("b"),
        least("cluster", "nearest.other").alias("a"),
    ).agg(collect_list("cluster").alias("ends"), F.sum("n_edges").alias("n_edges"))
    cumulative = with_running_total(
        nearest_edges, ["level", "b", "a"], size("ends"), "n_clusters"
    )
    release(nearest)
    by_clusters = f"(n_clusters - 1) div {group_size}"
    block_id = f"({by_clusters} div {_MAX_GROUP_SIZE_FACTOR})"
    cum_edges = f"sum(n_edges) OVER (PARTITION BY {block_id} ORDER BY n_clusters)"
    by_edges = (
        f"{block_id} * {_MAX_GROUP_SIZE_FACTOR} + {cum_edges} div {group_size**2 // 2}"
    )
    grouped = cumulative.selectExpr(
        "ends", f"int(least({by_clusters}, {by_edges})) AS group"
    )
    return materialize(grouped.selectExpr("explode(ends) AS cluster", "group"))


def _merge_round(clusters: DataFrame, edges: DataFrame, group_size: int) -> DataFrame:
    def merge_group(members: pa.Table, inner_edges: pa.Table) -> pa.Table:
        return kernel.merge_group(_DISTANCE_SCALE, members, inner_edges)

    groups = _partition_clusters(edges, group_size)
    labeled_edges = _lookup_endpoints(edges, groups)
    nearest = _find_nearest_neighbours(labeled_edges.where("group_a <> group_b"))
    nearest_external = nearest.selectExpr("cluster", "nearest AS outside")
    members = groups.join(clusters, "cluster").join(nearest_external, "cluster", "left")
    inner_edges = labeled_edges.where("group_a = group_b").selectExpr(
        "group_a AS group", "a", "b", "distance"
    )
    cogrouped = members.groupBy("group").cogroup(inner_edges.groupBy("group"))
    merges = materialize(
        cogrouped.applyInArrow(merge_group, from_arrow_schema(kernel.MERGES_SCHEMA))
    )
    release(groups, nearest)
    return merges


def _build_merge_mapping(rounds: Sequence[DataFrame]) -> DataFrame:
    """Materialize a mapping from each merged `cluster` to its final cluster after `rounds`.

    `into` is the final cluster's id, and `n_parts` is the number of clusters merged to form it.
    """
    cluster = explode(array("cluster_a", "cluster_b")).alias("cluster")
    first, *rest = (
        merges.select(cluster, "into", "n_parts").distinct() for merges in rounds
    )
    mapping = materialize(first)
    for round_mapping in rest:
        next_targets = round_mapping.selectExpr("cluster AS `into`", "`into` AS onward")
        composed = mapping.join(next_targets, "into", "full").select(
            coalesce("cluster", "into").alias("cluster"),
            coalesce("onward", "into").alias("into"),
        )
        mapping = supersede(mapping, composed)
    if not rest:
        return mapping
    part_counts = mapping.groupBy("into").agg(count("*").alias("n_parts"))
    return supersede(mapping, mapping.join(part_counts, "into"))


def _contract_edges(edges: DataFrame, rounds: Sequence[DataFrame]) -> DataFrame:
    """Replace the materialized `edges` with the graph contracted by the merges in `rounds`.

    Only edges incident to merged clusters are shuffled.
    """
    mapping = _build_merge_mapping(rounds)
    mapped_edges = _lookup_endpoints(edges, mapping)
    is_unchanged = "into_a IS NULL AND into_b IS NULL"
    endpoints = "ifnull(into_a, a), ifnull(into_b, b)"
    merged_edges = (
        mapped_edges.where(f"NOT ({is_unchanged})")
        .selectExpr(
            f"least({endpoints}) AS a",
            f"greatest({endpoints}) AS b",
            "ifnull(n_parts_a, 1) * ifnull(n_parts_b, 1) AS n_pairs",
            "distance",
        )
        .where("a < b")
        .groupBy("a", "b", "n_pairs")
        .agg(F.max("distance").alias("distance"), count("*").alias("n_finite"))
        .where("n_finite = n_pairs")
    )
    unchanged_edges = mapped_edges.where(is_unchanged).select(*edges.columns)
    contracted = supersede(
        edges, unchanged_edges.union(merged_edges.select(*edges.columns))
    )
    release(mapping)
    return contracted


def _remaining_clusters(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the clusters remaining after a round, with updated sizes."""
    all_sizes = clusters.union(merges.select("cluster_a", "size"))
    absorbed = merges.selectExpr("cluster_b AS cluster")
    updated_sizes = all_sizes.groupBy("cluster").agg(F.max("size").alias("size"))
    return updated_sizes.join(absorbed, "cluster", "left_anti")


def _merge_disconnected(clusters: DataFrame) -> DataFrame:
    """Merge disconnected clusters into the first, in id order, since infinite distances all tie."""
    min_cluster_id = lit(clusters.agg(F.min("cluster")).first()[0]).cast("bigint")
    return (
        with_running_total(clusters, ["cluster"], col("size"), "total")
        .where(col("cluster") > min_cluster_id)
        .select(min_cluster_id, "cluster", lit(None).cast("double"), "total")
        .toDF(*_MERGE_COLUMNS)
    )
