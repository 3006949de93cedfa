"""Bias models: a rating is the global mean plus a movie effect plus a user effect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.functions.literals import double
from starsift.operators.entities import (
    aggregate_by_entity,
    split_entities,
    union_entities,
)
from starsift.plans.joins import lookup_join, lookup_users_and_movies
from starsift.plans.scratch import materialize
from starsift.sources.output import OutputFolder
from starsift.sources.tables import create_small_dataframe

# Default regularization penalty: shrinks an effect as if it had this many extra average ratings.
PENALTY = 5.0


@dataclass(frozen=True)
class BiasModel:
    """The global mean `mu`, and materialized user and movie tables with `n_ratings` and `effect`.

    `mu` is None if there were no ratings, and `penalty` is None for unregularized effects.
    """

    mu: float | None
    penalty: float | None
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `user_effect`, `movie_effect` and the unclipped `prediction`, null for unseen ids."""
        users = self.users.selectExpr("user_id", "effect AS user_effect")
        movies = self.movies.selectExpr("movie_id", "effect AS movie_effect")
        joined = lookup_users_and_movies(pairs, users, movies)
        return joined.selectExpr(
            "*", f"{double(self.mu)} + movie_effect + user_effect AS prediction"
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Replace each `rating` with its residual, `rating - prediction`."""
        residuals = self.predict(ratings).withColumn(
            "rating", expr("rating - prediction")
        )
        return residuals.select(*ratings.columns)

    def effects(self) -> DataFrame:
        """Return the union of the user and movie effects, keyed by `entity` and `entity_id`."""
        columns = ("n_ratings", f"{double(self.mu)} AS mu", "effect")
        return union_entities(self.users, self.movies, *columns)

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        overall = create_small_dataframe(
            spark, [(self.mu, self.penalty)], "mu double, penalty double"
        )
        OutputFolder(spark, path).tables(
            overall=overall, users=self.users, movies=self.movies
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BiasModel:
        folder = OutputFolder(spark, path)
        return cls(
            *folder.read("overall").first(), folder.read("users"), folder.read("movies")
        )


def fit_raw(ratings: DataFrame, stats: DataFrame | None = None) -> BiasModel:
    """Fit unregularized effects as each user's or movie's mean rating minus `mu`.

    User effects are not adjusted for movie effects. Pass precomputed `stats`, with each entity's
    `n_ratings` and `total`, to avoid a scan.
    """
    if stats is None:
        stats = aggregate_by_entity(
            ratings, expr("count(*) AS n_ratings"), expr("sum(rating) AS total")
        )
    users, movies = split_entities(
        stats.select("entity", "entity_id", "n_ratings", "total")
    )
    mu = overall_mean(movies)
    effect = expr(f"total / n_ratings - {double(mu)}")
    return BiasModel(
        mu, None, *(df.withColumn("effect", effect) for df in (users, movies))
    )


def fit_regularized(ratings: DataFrame, penalty: float = PENALTY) -> BiasModel:
    """Fit regularized movie effects, then regularized user effects on the remaining residuals.

    Each effect is the sum of its residuals divided by `n_ratings + penalty`. The ratings are
    scanned twice and never shuffled, as long as the movie table can be broadcast.
    """
    cells = ratings.selectExpr("user_id", "movie_id", "1L AS n_ratings", "rating")
    return fit_from_cells(cells, movie_totals(cells), penalty)


def fit_from_cells(cells: DataFrame, totals: DataFrame, penalty: float) -> BiasModel:
    """Like `fit_regularized`, for rows weighted by `n_ratings` and their `movie_totals`."""
    mu, movies = fit_movie_effects(totals, penalty)
    weighted_residual = f"n_ratings * (rating - {double(mu)} - effect)"
    users = (
        lookup_join(cells, movies.select("movie_id", "effect"), "movie_id")
        .groupBy("user_id")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr(
                f"sum({weighted_residual}) / (sum(n_ratings) + {double(penalty)}) AS effect"
            ),
        )
    )
    return BiasModel(mu, penalty, materialize(users), movies)


def movie_totals(cells: DataFrame) -> DataFrame:
    """Return the rating count (`n_ratings`) and rating sum (`total`) of each movie."""
    return cells.groupBy("movie_id").agg(
        expr("sum(n_ratings) AS n_ratings"), expr("sum(n_ratings * rating) AS total")
    )


def fit_movie_effects(
    totals: DataFrame, penalty: float
) -> tuple[float | None, DataFrame]:
    """Return `mu` and the materialized `movie_totals` with each movie's regularized `effect`."""
    if penalty < 0:
        raise ValueError(f"the penalty cannot be negative, but is {penalty}")
    materialized_totals = materialize(totals)
    mu = overall_mean(materialized_totals)
    effect = f"(total - n_ratings * {double(mu)}) / (n_ratings + {double(penalty)})"
    return mu, materialized_totals.selectExpr("*", f"{effect} AS effect")


def overall_mean(totals: DataFrame) -> float | None:
    return totals.selectExpr("sum(total) / sum(n_ratings)").first()[0]
