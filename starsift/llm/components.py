"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starsift.llm.corpus import store
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    Roots themselves have no row. Adjacency lists are never collected, so a component of any size
    stays distributed across all tasks.
    """
    pairs = edges.toDF("a", "b").filter("a <> b")
    edges = store(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        parents = store(edges.groupBy("node").agg(F.min("root").alias("parent")))
        # Attach a node's smaller neighbours to the smallest, then move every edge up one level.
        small_star = lookup_join(edges, parents, "node").selectExpr(
            "if(root = parent, node, root) AS node", "parent AS root"
        )
        with_parents = lookup_join(
            small_star, parents.withColumnRenamed("node", "root"), "root"
        )
        next_edges = store(
            with_parents.selectExpr("node", "ifnull(parent, root) AS root").distinct()
        )
        release(edges, parents)
        edges = next_edges
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        expr("any(points) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0
