"""The bias model whose movie and user effects jointly minimize the penalized squared error.

Given the movie effects, the optimal user effects have a closed form. What remains is a linear
system in the movie effects alone, which preconditioned conjugate gradients solve with one pass over
the cells per step. Alternating updates cost the same per step, but converge slowly when effects are
confounded, such as those of a very active user and the movie they rate most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.literals import double
from starsift.models.bias import PENALTY, BiasModel, movie_totals, fit_movie_effects
from starsift.operators.entities import aggregate_rating_cells
from starsift.plans.joins import hint_shuffle_hash_if_fits, lookup_join
from starsift.plans.scratch import cached, materialize, supersede
from starsift.plans.sizing import choose_partition_count

_BYTES_PER_USER = 16


def fit_joint(
    ratings: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> BiasModel:
    """Fit until refitting the users or the movies would change no effect by over `tolerance`."""
    # Partition by user once so that joining the cells to the user effects needs no further shuffle.
    n_partitions = choose_partition_count(ratings)
    with cached(
        aggregate_rating_cells(ratings).repartition(n_partitions, "user_id")
    ) as cells:
        user_bytes = (
            _BYTES_PER_USER * cells.select("user_id").distinct().count() // n_partitions
        )
        return _minimize(cells, user_bytes, penalty, tolerance, max_steps)


def _minimize(
    cells: DataFrame, user_bytes: int, penalty: float, tolerance: float, max_steps: int
) -> BiasModel:
    mu, initial_movies = fit_movie_effects(movie_totals(cells), penalty)
    regularized_count = f"(n_ratings + {double(penalty)})"
    residual = f"rating - {double(mu)} - value"

    # `gap` is the preconditioned residual: how much a movie's effect would change if it were
    # refitted on the current user effects.
    state = materialize(
        _with_user_effect_sums(
            cells, user_bytes, initial_movies, "effect", residual, penalty
        )
    )
    movies = state.selectExpr(
        "movie_id",
        "n_ratings",
        "effect",
        f"-pull / {regularized_count} AS gap",
        "0D AS direction",
    )
    previous_sq_norm = None
    for _ in range(max_steps):
        max_gap, sq_norm = movies.selectExpr(
            "max(abs(gap))", f"sum({regularized_count} * gap * gap)"
        ).first()
        if not max_gap or max_gap <= tolerance:
            users = materialize(_fit_users(cells, movies, "effect", residual, penalty))
            return BiasModel(
                mu, penalty, users, movies.select("movie_id", "n_ratings", "effect")
            )
        beta = sq_norm / previous_sq_norm if previous_sq_norm else 0
        movies = movies.withColumn(
            "direction", expr(f"gap + {double(beta)} * direction")
        )
        state = supersede(
            state,
            _with_user_effect_sums(
                cells, user_bytes, movies, "direction", "value", penalty
            ),
        )
        gap_delta = f"(direction - pull / {regularized_count})"
        curvature = state.selectExpr(
            f"sum({regularized_count} * direction * {gap_delta})"
        ).first()[0]
        step_size = double(sq_norm / curvature)
        movies = state.selectExpr(
            "movie_id",
            "n_ratings",
            f"effect + {step_size} * direction AS effect",
            f"gap - {step_size} * {gap_delta} AS gap",
            "direction",
        )
        previous_sq_norm = sq_norm
    raise RuntimeError(
        f"the effects didn't settle to {tolerance} within {max_steps} steps"
    )


def _fit_users(
    cells: DataFrame, movies: DataFrame, column: str, target: str, penalty: float
) -> DataFrame:
    """Return each user's regularized mean of `target`, where `value` is the movie's `column`."""
    return (
        lookup_join(
            cells, movies.selectExpr("movie_id", f"{column} AS value"), "movie_id"
        )
        .groupBy("user_id")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr(
                f"sum(n_ratings * ({target})) / (sum(n_ratings) + {double(penalty)}) AS effect"
            ),
        )
    )


def _with_user_effect_sums(
    cells: DataFrame,
    user_bytes: int,
    movies: DataFrame,
    column: str,
    target: str,
    penalty: float,
) -> DataFrame:
    """Add `pull` to `movies`: the sum of the `_fit_users` effects over each movie's ratings."""
    users = _fit_users(cells, movies, column, target, penalty).select(
        "user_id", "effect"
    )
    effect_sums = (
        cells.join(hint_shuffle_hash_if_fits(users, user_bytes), "user_id")
        .groupBy("movie_id")
        .agg(expr("sum(n_ratings * effect) AS pull"))
    )
    return effect_sums.join(movies, "movie_id")
