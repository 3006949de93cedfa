"""Exact all-pairs comparison of movies that were rated by the same users.

A self-join on the user would be quadratic in the length of each user's rating history. Instead,
movies are partitioned into blocks, and the histories are streamed through one fixed-size, dense
accumulator per block pair. Users are hashed into enough shards to keep all cores busy and bound the
cells per task, and the shards' accumulators are then summed. With a single shard, the accumulators
are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.metrics import TIE_DECIMALS
from starsift.kernels import co_ratings as kernel
from starsift.kernels.co_ratings import (
    TOP_NEIGHBOURS_SCHEMA,
    PAIR_SUMS_SCHEMA,
    ArrayFunction,
    BlockLayout,
    accumulate,
    lowest_costs,
)
from starsift.operators.entities import aggregate_rating_cells
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import top_k_per_group
from starsift.plans.scratch import materialize
from starsift.plans.sizing import core_count

MOVIES_PER_BLOCK = 1500
CELLS_PER_TASK = 30_000_000

# Four blocks give ten block pairs, enough to keep a small cluster busy without sharding users.
_MIN_BLOCKS = 4
_BLOCK_COUNT_THRESHOLD = 8


def similar_movies(ratings: DataFrame, k: int = 10, min_shared: int = 20) -> DataFrame:
    """Return each movie's `k` nearest neighbours by rating distance.

    Only movies with at least `min_shared` users in common are compared.
    """
    cells = materialize(aggregate_rating_cells(ratings).drop("n_ratings"))
    neighbours = top_k_co_rated(cells, *_distance_terms(cells), k, min_shared)
    return neighbours.withColumnRenamed("cost", "distance")


def movie_distances(cells: DataFrame) -> DataFrame:
    """Return the `distance` of each co-rated movie pair `a` < `b`, from materialized `cells`."""
    term, cost = _distance_terms(cells)
    movie_index, layout = _assign_movie_blocks(cells, min_shared=1)
    finalize = partial(kernel.all_costs, cost, layout)
    costs = _sums_by_tile(
        cells, movie_index, layout, term, finalize, kernel.COSTS_SCHEMA
    )
    # No join key appears in more pairs than there are movies, so these joins aren't skewed.
    with_ids = costs.join(movie_index.toDF("a", "place"), "place")
    return with_ids.join(
        movie_index.toDF("b", "neighbour_place"), "neighbour_place"
    ).selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "cost AS distance")


def _distance_terms(cells: DataFrame) -> tuple[ArrayFunction, ArrayFunction]:
    """Return the `term` and `cost` functions for Euclidean distance, scaled up to all users."""
    n_users = cells.select("user_id").distinct().count()
    return (
        lambda left, right: np.square(left - right),
        lambda total, n_shared: np.sqrt(total * n_users / n_shared),
    )


def top_k_co_rated(
    cells: DataFrame, term: ArrayFunction, cost: ArrayFunction, k: int, min_shared: int
) -> DataFrame:
    """Return each movie's `k` lowest-cost neighbours, from materialized `cells`.

    The symmetric `term(left, right)` is summed over the users who have a `rating` for both movies,
    and `cost(total, n_shared)` scores the sum. Both work elementwise on NumPy arrays. Ties are
    broken by most shared users, then by smallest id.
    """
    movie_index, layout = _assign_movie_blocks(cells, min_shared)
    finalize = partial(lowest_costs, cost, k, min_shared, TIE_DECIMALS, layout)
    candidates = materialize(
        _sums_by_tile(cells, movie_index, layout, term, finalize, TOP_NEIGHBOURS_SCHEMA)
    )
    neighbour_index = movie_index.selectExpr(
        "place AS neighbour_place", "movie_id AS neighbour_id"
    )
    with_ids = lookup_join(
        lookup_join(candidates, movie_index, "place"),
        neighbour_index,
        "neighbour_place",
        source=candidates,
    )
    order = [F.round("cost", TIE_DECIMALS), desc("n_shared"), "neighbour_id"]
    ranked = top_k_per_group(with_ids, "movie_id", order, k)
    return ranked.select("movie_id", "rank_no", "neighbour_id", "n_shared", "cost")


def _sums_by_tile(
    cells: DataFrame,
    movie_index: DataFrame,
    layout: BlockLayout,
    term: ArrayFunction,
    finalize: kernel.BatchTransform,
    schema: str,
) -> DataFrame:
    """Sum `term` per block pair, then convert the accumulators to rows of `schema` with `finalize`.

    Each rating history is replicated once per block, so it is sorted by rating before the shuffle:
    runs of equal ratings compress to almost nothing.
    """
    n_pairs = layout.count * (layout.count + 1) // 2
    n_tasks = max(
        core_count(cells.sparkSession), cells.count() * layout.count / CELLS_PER_TASK
    )
    n_shards = math.ceil(n_tasks / n_pairs)
    low = "least(block, partner)"
    high = "greatest(block, partner)"
    partition_id = f"{_pair_index(low, high)} * {n_shards} + {hash_bucket_sql('user_id', n_shards)}"
    histories = (
        lookup_join(cells, movie_index, "movie_id", how="inner")
        .selectExpr("*", f"smallint(place div {layout.count}) AS slot")
        .groupBy("user_id", expr(f"int(place % {layout.count}) AS block"))
        .agg(expr("sort_array(collect_list(struct(rating, slot))) AS cells"))
        .selectExpr(
            "user_id", "block", "cells.slot AS slots", "cells.rating AS ratings"
        )
        .selectExpr("*", f"explode(sequence(0, {layout.count - 1})) AS partner")
        .repartitionById(n_pairs * n_shards, expr(partition_id))
        .sortWithinPartitions("user_id", "block")
        .selectExpr("user_id", "slots", "ratings", f"{low} AS low", f"{high} AS high")
    )
    sum_terms = partial(accumulate, term, layout)
    if n_shards == 1:
        return histories.mapInArrow(
            partial(kernel.chained, sum_terms, finalize), schema
        )
    partial_sums = histories.mapInArrow(sum_terms, PAIR_SUMS_SCHEMA)
    sums_by_pair = partial_sums.repartitionById(
        n_pairs, expr(_pair_index("low", "high"))
    )
    return sums_by_pair.mapInArrow(finalize, schema)


def _pair_index(low: str, high: str) -> str:
    return f"int({high} * ({high} + 1) div 2 + {low})"


def _assign_movie_blocks(
    cells: DataFrame, min_shared: int
) -> tuple[DataFrame, BlockLayout]:
    """Hash movies into blocks and assign slots within each block in `movie_id` order.

    Return the movie index, whose `place` column encodes both block and slot, and the block layout.
    """
    # A movie with fewer than `min_shared` raters can never qualify, so it is safe to filter out.
    eligible = materialize(
        cells.groupBy("movie_id").count().filter(f"count >= {min_shared}")
    )
    n_blocks = _block_count(eligible.count())
    block = expr(hash_bucket_sql("movie_id", n_blocks))
    slot = (
        row_number().over(Window.partitionBy(block).orderBy("movie_id")).cast("bigint")
        - 1
    )
    movie_index = materialize(
        eligible.select("movie_id", (slot * n_blocks + block).alias("place"))
    )
    return movie_index, BlockLayout(
        n_blocks, (movie_index.agg(F.max("place")).first()[0] or 0) // n_blocks + 1
    )


def _block_count(n_movies: int) -> int:
    """Return the number of movie blocks to use.

    Each cell is shuffled once per block, so at `_BLOCK_COUNT_THRESHOLD` blocks they grow to twice
    `MOVIES_PER_BLOCK` before more are added.
    """
    target_count = math.ceil(n_movies / MOVIES_PER_BLOCK)
    return max(
        _MIN_BLOCKS,
        min(target_count, _BLOCK_COUNT_THRESHOLD),
        math.ceil(target_count / 2),
    )
