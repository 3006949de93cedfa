"""Exact top-k retrieval from a factor model.

Queries and items are partitioned into blocks. Each task scores one query block against one item
block as a matrix product and keeps only the top matches. Nothing is broadcast, and scores outside
a task's top k are never emitted as rows.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from starsift.functions.hashing import hash_bucket_sql
from starsift.kernels.nearest import top_products
from starsift.models.factors import FactorModel
from starsift.plans.concurrency import run_concurrently
from starsift.plans.ordering import top_k_per_group
from starsift.plans.sizing import core_count, choose_task_count

MAX_ITEMS_PER_BLOCK = 65_536
_QUERIES_PER_BLOCK = (500, 200_000)


def recommend_by_factors(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top `k` movies by `prediction`, excluding those rated in `ratings`."""
    matches = _top_k_matches(
        model.users.selectExpr("user_id AS id", "factors"),
        model.movies.selectExpr("movie_id AS id", "factors"),
        ratings.selectExpr("user_id AS id", "movie_id AS item_id"),
        k,
        normalize=False,
    )
    return matches.toDF("user_id", "rank_no", "movie_id", "prediction")


def similar_movies_by_factors(model: FactorModel, k: int = 10) -> DataFrame:
    """Return each movie's `k` nearest neighbours by the cosine `similarity` of their factors."""
    movies = model.movies.selectExpr("movie_id AS id", "factors")
    self_pairs = movies.selectExpr("id", "id AS item_id")
    matches = _top_k_matches(movies, movies, self_pairs, k, normalize=True)
    return matches.toDF("movie_id", "rank_no", "neighbour_id", "similarity")


def _top_k_matches(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int, normalize: bool
) -> DataFrame:
    spark = queries.sparkSession
    n_queries, n_items = run_concurrently(spark, queries.count, items.count)
    n_query_blocks = choose_task_count(
        n_queries, core_count(spark), *_QUERIES_PER_BLOCK
    )
    n_item_blocks = max(1, math.ceil(n_items / MAX_ITEMS_PER_BLOCK))

    # Collect exclusions per item block to bound the array size, even for very active users.
    exclusions = excluded.groupBy(
        "id", expr(f"{hash_bucket_sql('item_id', n_item_blocks)} AS item_block")
    ).agg(expr("collect_set(item_id) AS skip"))
    query_rows = queries.selectExpr(
        "*",
        "false AS is_item",
        f"{hash_bucket_sql('id', n_query_blocks)} AS query_block",
        f"explode(sequence(0, {n_item_blocks - 1})) AS item_block",
    ).join(exclusions, ["id", "item_block"], "left")
    item_rows = items.repartition(min(n_query_blocks, core_count(spark))).selectExpr(
        "*",
        "true AS is_item",
        f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
        f"{hash_bucket_sql('id', n_item_blocks)} AS item_block",
    )
    partition_id = expr(f"query_block * {n_item_blocks} + item_block")
    block_matches = (
        query_rows.unionByName(item_rows, allowMissingColumns=True)
        .repartitionById(n_query_blocks * n_item_blocks, partition_id)
        .mapInArrow(
            partial(top_products, k, normalize),
            "query_id bigint, rank_no int, item_id bigint, score double",
        )
    )
    if n_item_blocks == 1:
        return block_matches
    return top_k_per_group(block_matches, "query_id", [desc("score"), "item_id"], k)
