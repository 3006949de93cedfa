"""Evaluate the regularized bias model for many penalties or training sets in a single fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, expr, struct

from starsift.functions.literals import double
from starsift.models.bias import overall_mean
from starsift.plans.joins import lookup_join, lookup_users_and_movies
from starsift.plans.scratch import materialize
from starsift.plans.skew import repartition_with_hot_key_salting
from starsift.sources.tables import create_small_dataframe

# Default grids from 0 to 10: step 0.25 for a shared penalty, step 1 for separate penalties.
PENALTY_GRID = tuple(i / 4 for i in range(41))
COARSE_PENALTY_GRID = tuple(float(i) for i in range(11))

_ERROR_DECIMALS = 12
_SMALL_GRID_SIZE = 4


@dataclass(frozen=True)
class BiasFamily:
    """Sufficient statistics to predict at each of `penalties` without rescanning the ratings.

    A movie needs only its count and total. A user needs a count, a total, and the sum of the
    effects of the user's movies at every movie penalty. The user effect at any user penalty can
    be derived from those.
    """

    penalties: Sequence[float]
    by: Sequence[str]
    users: DataFrame
    movies: DataFrame

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner join `rows` to the user and movie statistics that `prediction` references."""
        return lookup_users_and_movies(
            rows, self.users, self.movies, *self.by, how="inner"
        )

    def prediction(
        self, movie_penalty: float, user_penalty_col: str | None = None
    ) -> str:
        """Return the SQL expression for the prediction on rows from `attach`.

        Users share `movie_penalty` unless `user_penalty_col` names a column with their own.
        """
        movie_effects_col = f"movie_effects_{self.penalties.index(movie_penalty)}"
        regularized_count = f"n_user + {user_penalty_col or double(movie_penalty)}"
        user_effect = f"(user_offset - {movie_effects_col}) / ({regularized_count})"
        return f"(mu + {_movie_effect(movie_penalty)} + {user_effect})"

    def errors(self, user_penalty_col: str | None = None) -> Column:
        """Aggregate rows from `attach` into the array `errors`, with one RMSE per penalty."""
        residuals = (
            f"(rating - {self.prediction(p, user_penalty_col)})" for p in self.penalties
        )
        sums = ", ".join(f"sum({residual} * {residual})" for residual in residuals)
        return expr(
            f"transform(array({sums}), total -> sqrt(total / count(*))) AS errors"
        )

    def sweep(self, joined: DataFrame) -> DataFrame:
        """Return `n_scored`, `rmse` and `is_best` per `penalty` for rows from `attach`."""
        penalty = f"{value_at(self.penalties, 'place')} AS penalty"
        return (
            joined.agg(expr("count(*) AS n_scored"), self.errors())
            .withColumn("best", best_penalty_index())
            .selectExpr("n_scored", "best", "posexplode(errors) AS (place, rmse)")
            .selectExpr(penalty, "n_scored", "rmse", "place = best AS is_best")
        )


class SplitScheme(NamedTuple):
    """Defines one fit per value of `column`, such as a fold or a year.

    `trains` is a SQL expression that maps a row's value of that column to the array of fits whose
    training set includes the row.
    """

    column: str
    trains: str


def fit_family(
    train: DataFrame,
    penalties: Sequence[float],
    scheme: SplitScheme | None = None,
    totals: DataFrame | None = None,
) -> BiasFamily:
    """Fit at all `penalties`, either once or for each split in `scheme`.

    Ratings are never duplicated before a shuffle. Movie totals are rolled up from the per-split
    totals, and each rating is joined to a single row that holds all fits of its movie. See
    `fit_movies` for `totals`.
    """
    split_cols = [scheme.column] if scheme else []
    movies = fit_movies(train, scheme, totals)
    rows = source = train.select(*split_cols, "user_id", "movie_id", "rating")
    if scheme or len(penalties) > _SMALL_GRID_SIZE:
        rows = repartition_with_hot_key_salting(rows, "user_id")
    if scheme:
        fit = struct(col(scheme.column).alias("fit"), "mu", "n_movie", "movie_offset")
        fits = materialize(
            movies.groupBy("movie_id").agg(collect_list(fit).alias("fits"))
        )
        rows = (
            lookup_join(rows, fits, "movie_id", how="inner", source=source)
            .selectExpr("user_id", "rating", f"{scheme.trains} AS used_in", "fits")
            .selectExpr("* EXCEPT (fits)", "inline(fits)")
            .filter("array_contains(used_in, fit)")
            .withColumnRenamed("fit", scheme.column)
        )
    else:
        rows = lookup_join(rows, movies, "movie_id", how="inner", source=source)
    users = rows.groupBy(*split_cols, "user_id").agg(*user_aggregates(penalties))
    return BiasFamily(tuple(penalties), tuple(split_cols), materialize(users), movies)


def ensure_family(
    train: DataFrame | BiasFamily,
    penalties: Sequence[float],
    scheme: SplitScheme | None = None,
) -> BiasFamily:
    """Fit `train` at the sorted, distinct `penalties`, or return it as is if already fitted."""
    if isinstance(train, BiasFamily):
        return train
    return fit_family(train, sorted(set(penalties)), scheme)


def fit_movies(
    train: DataFrame, scheme: SplitScheme | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Compute the `movies` table of a `BiasFamily`, which is independent of the penalty.

    Pass precomputed `movie_totals` as `totals` to avoid a scan. With a `scheme`, they must also be
    grouped by its column.
    """
    split_cols = [scheme.column] if scheme else []
    sums = expr("sum(n_ratings) AS n_ratings"), expr("sum(total) AS total")
    ratings = train.selectExpr(
        *split_cols, "movie_id", "1L AS n_ratings", "rating AS total"
    )
    totals = (
        (ratings if totals is None else totals)
        .groupBy(*split_cols, "movie_id")
        .agg(*sums)
    )
    if scheme:
        totals = totals.withColumn(scheme.column, explode(expr(scheme.trains)))
        totals = materialize(totals.groupBy(*split_cols, "movie_id").agg(*sums))
        mu_by_fit = totals.groupBy(*split_cols).agg(
            expr("sum(total) / sum(n_ratings) AS mu")
        )
        totals = materialize(totals.join(broadcast(mu_by_fit), split_cols))
    else:
        totals = materialize(totals)
        totals = totals.selectExpr("*", f"{double(overall_mean(totals))} AS mu")
    return totals.selectExpr(
        *split_cols,
        "movie_id",
        "mu",
        "n_ratings AS n_movie",
        "total - n_ratings * mu AS movie_offset",
    )


def user_aggregates(penalties: Sequence[float]) -> list[Column]:
    """Return the aggregates that build `BiasFamily.users` from ratings joined to `fit_movies`."""
    effect_sums = (
        expr(f"sum({_movie_effect(penalty)}) AS movie_effects_{i}")
        for i, penalty in enumerate(penalties)
    )
    return [
        expr("count(*) AS n_user"),
        expr("sum(rating - mu) AS user_offset"),
        *effect_sums,
    ]


def best_penalty_index() -> Column:
    """Return the zero-based index of the first minimum in `errors`, or 0 if all are null."""
    rounded = f"transform(errors, error -> round(error, {_ERROR_DECIMALS}))"
    return expr(
        f"int(coalesce(array_position({rounded}, array_min({rounded})), 1)) - 1"
    )


def value_at(values: Sequence[float], place: str) -> str:
    return f"array({', '.join(map(double, values))})[{place}]"


def sweep_penalty(
    train: DataFrame | BiasFamily,
    held_out: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    scheme: SplitScheme | None = None,
) -> DataFrame:
    """Return `n_scored`, `rmse` and `is_best` per shared `penalty` on the warm held-out rows.

    With a `scheme`, each held-out row is scored by the fit that matches its split column. A family
    that is already fitted is scored at its own penalties.
    """
    family = ensure_family(train, penalties, scheme)
    return family.sweep(family.attach(held_out))


def sweep_penalty_pairs(
    train: DataFrame,
    held_out: DataFrame,
    penalties: Sequence[float] = COARSE_PENALTY_GRID,
) -> DataFrame:
    """Like `sweep_penalty`, for every combination of a `movie_penalty` and a `user_penalty`."""
    grid = sorted(set(penalties))
    family = fit_family(train, grid)
    # Grouping by user penalty keeps the aggregate narrow enough for whole-stage codegen.
    by_user_penalty = dict(
        family.attach(held_out)
        .selectExpr(
            "*", f"explode(array({', '.join(map(double, grid))})) AS user_penalty"
        )
        .groupBy("user_penalty")
        .agg(family.errors("user_penalty"))
        .collect()
    )
    errors = {
        (movie_penalty, user_penalty): (
            by_user_penalty[user_penalty][i] if by_user_penalty else None
        )
        for (i, movie_penalty), user_penalty in product(enumerate(grid), grid)
    }
    best_pair = min(errors, key=lambda pair: round(errors[pair] or 0, _ERROR_DECIMALS))
    return create_small_dataframe(
        train.sparkSession,
        [(*pair, error, pair == best_pair) for pair, error in errors.items()],
        "movie_penalty double, user_penalty double, rmse double, is_best boolean",
    )


def cross_validate_penalty(
    ratings: DataFrame, n_folds: int, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Return the pooled `cv_rmse` per `penalty`, scoring each `fold` with a fit on the others."""
    scheme = SplitScheme("fold", f"array_remove(sequence(0, {n_folds - 1}), fold)")
    return sweep_penalty(ratings, ratings, penalties, scheme).withColumnRenamed(
        "rmse", "cv_rmse"
    )


def best_penalty(sweep: DataFrame) -> float:
    return sweep.filter("is_best").first().penalty


def _movie_effect(penalty: float) -> str:
    return f"movie_offset / (n_movie + {double(penalty)})"
