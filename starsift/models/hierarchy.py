"""Hierarchical clustering of all users by their predicted ratings of all movies.

Most pairs of users share few movies, and there are too many pairs to enumerate. The factor model
therefore completes the rating matrix, and its rows are clustered in two phases. Top-down, all
clusters too large for one task are split together, level by level, using the top of a sample's
dendrogram. Bottom-up, the members of each resulting cluster are merged with exact Ward linkage.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from starsift.functions.literals import double
from starsift.kernels import ward
from starsift.models.factors import FactorModel
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import top_k_per_group
from starsift.plans.scratch import materialize, release, supersede
from starsift.plans.sizing import choose_partition_count

_BRANCHES_PER_SPLIT = 32
_SPLITS_SCHEMA = "path string, branches array<struct<forks string, mean array<double>, founder bigint>>"


def embed_users(model: FactorModel) -> DataFrame:
    """Embed each user's predicted ratings of all movies as a low-dimensional `vector`.

    The distance between two vectors is the root mean square difference of those predictions.
    """
    dims = range(model.settings.rank)
    means = (
        f"avg(double(factors[{i}]) * factors[{j}])" for i, j in product(dims, dims)
    )
    moments = model.movies.selectExpr(f"array({', '.join(means)})").first()[0]
    eigvals, eigvecs = np.linalg.eigh(
        np.nan_to_num(np.array(moments, float)).reshape(len(dims), -1)
    )
    coordinates = (
        " + ".join(f"{double(weight)} * factors[{i}]" for i, weight in enumerate(axis))
        for axis in (eigvecs * np.sqrt(eigvals.clip(min=0))).T
    )
    vector = f"array({', '.join(coordinates)}) AS vector"
    return model.users.selectExpr("user_id", "n_ratings", vector)


def build_user_hierarchy(
    users: DataFrame, cluster_size: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Cluster users by `vector` into a full binary tree, and return its leaves and merges.

    A user's `path` has one 0 or 1 per split from the root, so users with a common prefix form a
    cluster. There is a merge for each such `path` prefix, with its `n_users` and Ward's `height`,
    which for two single users is their distance. A user's `join_height` is that of its first merge.
    No task links more than `cluster_size` users. Above that size, a merge can have a lower height
    than its children.
    """
    members = materialize(users.withColumn("path", lit("")))
    while not (oversized := _find_oversized_clusters(members, cluster_size)).isEmpty():
        members = _split_clusters(members, oversized, cluster_size)
    clusters = members.repartition(choose_partition_count(members), "path").groupBy(
        "path"
    )
    linked = clusters.applyInArrow(ward.finish_paths, members.schema.toNullable())
    leaves = supersede(members, linked)
    merges = materialize(_build_merges(leaves))
    first_merges = merges.selectExpr("path AS stem", "height AS join_height")
    with_parent = leaves.withColumn("stem", expr("left(path, length(path) - 1)"))
    return with_parent.join(first_merges, "stem", "left").drop("stem", "vector"), merges


def _find_oversized_clusters(members: DataFrame, max_size: int) -> DataFrame:
    return materialize(
        members.groupBy("path").count().filter(f"count > {max_size}").select("path")
    )


def _split_clusters(
    members: DataFrame, oversized: DataFrame, sample_size: int
) -> DataFrame:
    """Assign every member of an oversized cluster to the branch with the nearest centroid.

    Ties are broken by hash, which distributes identical users evenly. A branch always keeps its
    seed user (`founder`), so no branch is empty and every cluster shrinks.
    """

    def plan_split(sample: pa.Table) -> pa.Table:
        return ward.plan_split(_BRANCHES_PER_SPLIT, sample)

    oversized_members = lookup_join(members, oversized, "path", how="left_semi")
    sample_key = xxhash64("user_id", "path")
    samples = top_k_per_group(
        oversized_members, "path", [sample_key], max(2, sample_size)
    )
    plans = materialize(
        samples.groupBy("path").applyInArrow(plan_split, _SPLITS_SCHEMA)
    )
    distance = f"if(b.founder = user_id, -1, {_squared_distance('vector', 'b.mean')})"
    tiebreaker = "xxhash64(user_id, path, b.forks)"
    candidates = f"transform(branches, b -> struct({distance}, {tiebreaker}, b.forks))"
    new_path = expr(f"concat(path, ifnull(array_min({candidates}).forks, ''))")
    reassigned = materialize(
        lookup_join(members, plans, "path")
        .withColumn("path", new_path)
        .drop("branches")
    )
    release(members, oversized, plans)
    return reassigned


def _build_merges(leaves: DataFrame) -> DataFrame:
    first_row = leaves.first()
    means = ", ".join(
        f"avg(vector[{i}])" for i in range(len(first_row.vector) if first_row else 1)
    )
    sq_distance = _squared_distance("sides[0].mean", "sides[1].mean")
    return (
        leaves.filter("path != ''")
        .selectExpr("path", "vector", "explode(sequence(1, length(path))) AS depth")
        .groupBy(expr("left(path, depth) AS side"))
        .agg(expr("count(*) AS n"), expr(f"array({means}) AS mean"))
        .groupBy(expr("left(side, length(side) - 1) AS path"))
        .agg(expr("sum(n) AS n_users"), expr("collect_list(struct(n, mean)) AS sides"))
        .selectExpr(
            "path",
            "n_users",
            f"sqrt(2D * sides[0].n * sides[1].n / n_users * {sq_distance}) AS height",
        )
    )


def _squared_distance(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d)"
