"""Training curves for a factor model, computed from the factor vectors of every iteration."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import double
from starsift.functions.metrics import dot
from starsift.kernels.predictions import ERRORS, sum_errors
from starsift.models.factors import FactorSettings
from starsift.operators.entities import union_entities
from starsift.plans.scratch import materialize, supersede
from starsift.plans.sizing import core_count, choose_task_count
from starsift.sources.tables import create_small_dataframe

# Per-task scoring limits: (min, max) cells per tile, and max vectors per user or movie block.
CELLS_PER_TILE = (50_000, 1_000_000)
VECTORS_PER_BLOCK = 1_000_000


def training_curve(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Return the RMSE per `iteration` on training rows (`part` 0) and warm probes (`part` 1)."""
    iterations = create_small_dataframe(
        ratings.sparkSession, zip(range(1, settings.iterations + 1)), "iteration int"
    )

    def sum_sql(column: str, part: int) -> str:
        return f"sum({column}) FILTER (WHERE part = {part})"

    return (
        _errors_by_tile(ratings, users, movies, settings)
        .unionByName(iterations, allowMissingColumns=True)
        .groupBy("iteration")
        .agg(
            expr(f"ifnull({sum_sql('n_rows', 0)}, 0) AS n_train"),
            expr(f"ifnull({sum_sql('n_rows', 1)}, 0) AS n_scored"),
            expr(
                f"sqrt(try_divide({sum_sql('squares', 0)}, {sum_sql('n_rated', 0)})) AS train_rmse"
            ),
            expr(
                f"sqrt(try_divide({sum_sql('squares', 1)}, {sum_sql('n_rated', 1)})) AS probe_rmse"
            ),
        )
        .orderBy("iteration")
    )


def _errors_by_tile(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Materialize the error sums of each tile (a block of users by a block of movies).

    An id's factor history is fifty times the size of a rating, so it is shuffled once per tile
    instead of being joined to every rating. Duplicate user-movie pairs are aggregated into one
    cell, which limits skew from hot keys.
    """
    cells = materialize(
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("user_id", "movie_id", "part")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(rating) AS n_rated"),
            expr("ifnull(double(avg(rating)), 0) AS rating"),
            expr("ifnull(var_pop(rating), 0) AS variance"),
        )
    )
    n_tiles = choose_task_count(
        cells.count(), core_count(ratings.sparkSession), *CELLS_PER_TILE
    )
    height, width = _grid(n_tiles, users.count(), movies.count())
    tile = f"{hash_bucket_sql('user_id', height)} * {width} + {hash_bucket_sql('movie_id, 1', width)}"
    ids = "stack(2, 'user', bigint(user_id), 'movie', bigint(movie_id)) AS (entity, entity_id)"
    tile_entities = cells.selectExpr(f"{tile} AS needed_by", ids).distinct()
    history = "flatten(sort_array(collect_list(struct(iteration, factors))).factors) AS factors"
    tile_factors = (
        union_entities(users, movies, "iteration", "factors")
        .groupBy("entity", "entity_id")
        .agg(expr(history))
        .join(tile_entities, ["entity", "entity_id"])
    )
    rank = settings.rank

    def score_tile(tile_cells: pa.Table, vectors: pa.Table) -> pa.Table:
        return sum_errors(rank, tile_cells, vectors)

    return supersede(
        cells,
        cells.withColumn("tile", expr(tile))
        .repartitionById(height * width, "tile")
        .groupBy("tile")
        .cogroup(
            tile_factors.repartitionById(height * width, "needed_by").groupBy(
                "needed_by"
            )
        )
        .applyInArrow(score_tile, from_arrow_schema(ERRORS)),
    )


def _grid(n_tiles: int, n_user_vectors: int, n_movie_vectors: int) -> tuple[int, int]:
    """Return the user and movie block counts that give `n_tiles` and shuffle the fewest vectors."""
    ideal_width = min(
        n_tiles, round(math.sqrt(n_tiles * n_movie_vectors / max(1, n_user_vectors)))
    )
    width = max(1, ideal_width, math.ceil(n_movie_vectors / VECTORS_PER_BLOCK))
    return math.ceil(max(n_tiles / width, n_user_vectors / VECTORS_PER_BLOCK)), width


def with_loss(
    curve: DataFrame, users: DataFrame, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Add the training `loss`: the sum of squared errors plus each rating's L1 and L2 penalties."""
    l1_norm = " + ".join(f"abs(double(factors[{i}]))" for i in range(settings.rank))

    def compute_penalties(side: str, vectors: DataFrame) -> DataFrame:
        l1, l2 = settings.penalties.of(side)
        per_rating = expr(f"{double(l1)} * ({l1_norm})") + l2 * dot(
            "factors", "factors", settings.rank
        )
        return vectors.select(
            "iteration", (col("n_ratings") * per_rating).alias("penalty")
        )

    penalties = compute_penalties("user", users).union(
        compute_penalties("movie", movies)
    )
    totals = penalties.groupBy("iteration").agg(F.sum("penalty").alias("penalty"))
    loss = "n_train * train_rmse * train_rmse + penalty AS loss"
    return curve.join(totals, "iteration", "left").selectExpr(*curve.columns, loss)
