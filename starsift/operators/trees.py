"""Distributed leaf ordering and cutting of dendrograms, using pointer jumping (Wyllie, 1979).

A cluster's first leaf position is the sum of the offsets along its path to the root. Every node
holds a pointer to an ancestor and the partial sum up to it. In each iteration, it adds that
ancestor's sum and adopts its pointer. A tree of depth d therefore takes log2(d) iterations, even if
it is a single chain.

`merges` has the columns `step_no`, `cluster_a`, `cluster_b`, `height` and `size`. A merged cluster
keeps the label of `cluster_a`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, row_number

from starsift.functions.metrics import TIE_DECIMALS
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_global_row_number
from starsift.plans.scratch import materialize, release, supersede


def with_first_leaves(merges: DataFrame) -> DataFrame:
    """Add `first_leaf_no`, each merged cluster's start position under `order_leaves_by_height`."""
    start_positions = _first_leaf_positions(
        _with_child_offsets(_explode_children(merges), col("child"))
    )
    return merges.join(start_positions, "step_no")


def order_leaves_by_height(ids: DataFrame, merges: DataFrame) -> DataFrame:
    """Add each `id`'s 1-based `leaf_no`, and the `join_step` and `join_height` of its first merge.

    Each merge puts its lower child first: a leaf, or else the cluster that was formed earlier.
    """
    return _leaf_positions(
        ids, _with_child_offsets(_explode_children(merges), col("child"))
    )


def order_leaves_by_weight(ids: DataFrame, merges: DataFrame, weight: str) -> DataFrame:
    """Like `order_leaves_by_height`, but put the child with the smaller total `weight` first."""
    leaf_weights = ids.select(col("id").alias("name"), col(weight).alias("weight"))
    children = materialize(lookup_join(_explode_children(merges), leaf_weights, "name"))
    direct_leaf_sums = children.groupBy(col("step_no").alias("node")).agg(
        expr("sum(if(child IS NULL, weight, 0)) AS value")
    )
    parents = children.filter("child IS NOT NULL").selectExpr(
        "child AS node", "step_no AS parent"
    )
    subtree_weights = subtree_sums(direct_leaf_sums.join(parents, "node", "left")).toDF(
        "child", "total"
    )
    child_weight = F.round(coalesce("total", "weight"), TIE_DECIMALS)
    return _leaf_positions(
        ids,
        _with_child_offsets(
            lookup_join(children, subtree_weights, "child"), child_weight
        ),
    )


def cut_tree(
    ids: DataFrame,
    merges: DataFrame,
    n_groups: int = 1,
    max_height: float | None = None,
) -> DataFrame:
    """Cut the tree at `n_groups` clusters, or before the first merge above `max_height` if earlier.

    Returns each `id` with its cluster label `group_id`, the `group_size` and the `group_height` of
    the cluster's last merge: 0 for a singleton, and null if infinite. Under complete linkage, this
    is the cluster's diameter. With fewer ids than `n_groups`, every id is a singleton.
    """
    if n_groups < 1:
        raise ValueError(f"a tree has one group at least, not {n_groups}")
    applied_merges = merges.filter(col("step_no") <= ids.count() - n_groups)
    if max_height is not None:
        applied_merges = applied_merges.filter(
            F.round(col("height") - max_height, TIE_DECIMALS) <= 0
        )
    applied_merges = materialize(applied_merges)
    parents = applied_merges.selectExpr("cluster_b AS node", "cluster_a AS parent")
    nodes = ids.selectExpr("id AS node").join(parents, "node", "left")
    # Only roots contribute a value (their own id), so every path sums to its cluster label.
    members = path_sums(nodes.withColumn("value", expr("if(parent IS NULL, node, 0)")))
    group_stats = applied_merges.groupBy(col("cluster_a").alias("group_id")).agg(
        F.max("size").alias("size"), max_by("height", "step_no").alias("height")
    )
    groups = materialize(group_stats)
    release(applied_merges)
    return lookup_join(members.toDF("id", "group_id"), groups, "group_id").selectExpr(
        "id",
        "group_id",
        "ifnull(size, 1) AS group_size",
        "if(size IS NULL, 0, height) AS group_height",
    )


def path_sums(nodes: DataFrame) -> DataFrame:
    """Sum `value` over each `node` and its ancestors. Roots have a null `parent`."""
    return _run_pointer_jumping(
        nodes, lambda _, joined_df: joined_df.withColumnRenamed("of_parent", "more")
    )


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Like `path_sums`, but sum over each node and its descendants."""

    def add_descendant_sums(
        current_nodes: DataFrame, joined_df: DataFrame
    ) -> DataFrame:
        descendant_sums = (
            current_nodes.groupBy("parent").sum("value").toDF("node", "more")
        )
        return joined_df.join(descendant_sums, "node", "left")

    return _run_pointer_jumping(nodes, add_descendant_sums)


def _run_pointer_jumping(
    nodes: DataFrame, with_increment: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Replace each `parent` with its grandparent until all are null.

    In each iteration, `with_increment` supplies the column `more`, which is added to `value`.
    """
    nodes = materialize(nodes.select("node", "parent", "value"))
    while not nodes.filter("parent IS NOT NULL").isEmpty():
        joined_df = lookup_join(
            nodes, nodes.toDF("parent", "grandparent", "of_parent"), "parent"
        )
        next_nodes = with_increment(nodes, joined_df).selectExpr(
            "node", "grandparent AS parent", "value + ifnull(more, 0) AS value"
        )
        nodes = supersede(nodes, next_nodes)
    return nodes.drop("parent")


def _explode_children(merges: DataFrame) -> DataFrame:
    """Return both children of each merge, with their `name`, `own_size` and creating step `child`.

    `child` is the previous step with the same name, or null for a leaf. One name may occur in every
    step, so a global sort is used instead of a window partitioned by name, which would be skewed.
    """
    children = merges.selectExpr(
        "step_no", "height", "size", "stack(2, cluster_a, cluster_b) AS name"
    )
    numbered_df = with_global_row_number(children, ["name", "step_no"], "place")
    previous_df = numbered_df.selectExpr(
        "name", "place + 1 AS place", "step_no AS child", "size AS own_size"
    )
    return (
        numbered_df.join(previous_df, ["name", "place"], "left")
        .fillna(1, "own_size")
        .drop("place")
    )


def _with_child_offsets(children: DataFrame, key: Column) -> DataFrame:
    """Materialize each child's `offset` in its merge, ordering by `key` (nulls first) and name."""
    child_rank = row_number().over(Window.partitionBy("step_no").orderBy(key, "name"))
    return materialize(
        children.withColumn("offset", (child_rank - 1) * expr("size - own_size"))
    )


def _first_leaf_positions(children: DataFrame) -> DataFrame:
    internal_nodes = children.filter("child IS NOT NULL").select(
        "child", "step_no", "offset"
    )
    steps = children.selectExpr("step_no AS node").distinct()
    nodes = steps.join(
        internal_nodes.toDF("node", "parent", "value"), "node", "left"
    ).fillna(1, "value")
    return path_sums(nodes).toDF("step_no", "first_leaf_no")


def _leaf_positions(ids: DataFrame, children: DataFrame) -> DataFrame:
    leaves = (
        children.filter("child IS NULL")
        .join(_first_leaf_positions(children), "step_no")
        .select("name", col("first_leaf_no") + col("offset"), "step_no", "height")
        .toDF("id", "leaf_no", "join_step", "join_height")
    )
    return ids.join(leaves, "id", "left").fillna(1, "leaf_no")
