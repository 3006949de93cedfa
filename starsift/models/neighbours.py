"""Item-based k-NN correction of the bias model's predictions (Bell and Koren, 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import double
from starsift.models.bias import BiasModel
from starsift.operators.co_ratings import top_k_co_rated
from starsift.operators.entities import aggregate_rating_cells
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize
from starsift.plans.sessions import (
    COPARTITIONED_JOINS,
    rebind_to_session,
    clone_session,
)
from starsift.plans.sizing import core_count, choose_task_count

N_NEIGHBOURS = 50
# Minimum and maximum number of rows (user-movie pairs plus residuals) per task.
ROWS_PER_BLOCK = (100_000, 1_000_000)


def residual_cells(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Materialize the mean residual of each user-movie pair in the `rating` column."""
    return materialize(
        model.residuals(aggregate_rating_cells(ratings).drop("n_ratings"))
    )


def fit_neighbours(
    residuals: DataFrame,
    k: int = N_NEIGHBOURS,
    min_shared: int = 3,
    shrinkage: float = 100.0,
) -> DataFrame:
    """Return up to `k` neighbours per movie, each with a positive `weight`.

    `residuals` is the output of `residual_cells`. The weight is the covariance of the residuals of
    users who rated both movies, shrunk as if `shrinkage` more users had zero covariance.
    """
    neighbours = top_k_co_rated(
        residuals,
        term=lambda left, right: left * right,
        cost=lambda total, n_shared: -total / (n_shared + shrinkage),
        k=k,
        min_shared=min_shared,
    )
    return neighbours.filter("cost < 0").selectExpr(
        "* EXCEPT (cost)", "-cost AS weight"
    )


def predict_with_neighbours(
    model: BiasModel,
    neighbours: DataFrame,
    residuals: DataFrame,
    probes: DataFrame,
    damping: float = 0.2,
) -> DataFrame:
    """Add `base_prediction`, `n_neighbours` and the corrected `prediction` to `probes`.

    `n_neighbours` counts the movie's neighbours that the user rated, and the correction is the
    weighted mean of the user's residuals on them. `damping` is the weight of a prior residual of 0,
    which shrinks corrections that are based on little data.
    """
    join_keys = ["user_id", "movie_id"]
    corrections = (
        _join_rated_neighbours(probes.select(join_keys), neighbours, residuals)
        .groupBy("block", *join_keys)
        .agg(
            expr("int(count(*)) AS n_neighbours"),
            expr(
                f"sum(weight * rating) / (sum(weight) + {double(damping)}) AS correction"
            ),
        )
    )
    materialized = materialize(corrections.drop("block"), reader=probes.sparkSession)
    joined = lookup_join(model.predict(probes), materialized, *join_keys)
    return joined.selectExpr(
        *probes.columns,
        "prediction AS base_prediction",
        "coalesce(n_neighbours, 0) AS n_neighbours",
        "prediction + coalesce(correction, 0D) AS prediction",
    )


def _join_rated_neighbours(
    pairs: DataFrame, neighbours: DataFrame, residuals: DataFrame
) -> DataFrame:
    """Return one row per distinct pair and neighbour its user rated, with `weight` and `rating`.

    Pairs and residuals are co-partitioned by `block`, a hash of the user id, and each movie's
    neighbour list is shuffled once to every block that needs it. Pairs are therefore exploded only
    after the last shuffle. Skew is bounded, as no user has more rows than there are movies.
    """
    spark = pairs.sparkSession
    n_rows = pairs.count() + residuals.count()
    n_blocks = choose_task_count(n_rows, core_count(spark), *ROWS_PER_BLOCK)
    block = expr(hash_bucket_sql("bigint(user_id)", n_blocks))
    queries = rebind_to_session(
        clone_session(spark, COPARTITIONED_JOINS), pairs
    ).distinct()
    queries, rated = (df.withColumn("block", block) for df in (queries, residuals))
    neighbour_lists = neighbours.groupBy("movie_id").agg(
        expr("collect_list(struct(neighbour_id, weight)) AS list")
    )
    block_lists = (
        queries.select("block", "movie_id").distinct().join(neighbour_lists, "movie_id")
    )
    queries, rated, block_lists = (
        df.repartitionById(n_blocks, "block") for df in (queries, rated, block_lists)
    )
    rated = rated.withColumnRenamed("movie_id", "neighbour_id").hint("shuffle_hash")
    return (
        queries.join(block_lists.hint("merge"), ["block", "movie_id"])
        .selectExpr("block", "user_id", "movie_id", "inline(list)")
        .join(rated, ["block", "user_id", "neighbour_id"])
    )
