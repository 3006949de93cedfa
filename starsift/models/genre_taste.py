"""The bias model extended with per-user genre preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.functions.literals import double
from starsift.models.bias import PENALTY, BiasModel
from starsift.operators.catalogue import explode_genres
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize


def fit_genre_preferences(
    model: BiasModel, ratings: DataFrame, movies: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Materialize each user's preference (`liking`) per `genre`: the regularized mean residual.

    The user effect is subtracted after aggregation to avoid shuffling the ratings.
    """
    joined = lookup_join(ratings, model.movies.select("movie_id", "effect"), "movie_id")
    sums = (
        explode_genres(joined, movies)
        .groupBy("user_id", "genre")
        .agg(
            expr("count(*) AS n"),
            expr(f"sum(rating - {double(model.mu)} - effect) AS total"),
        )
    )
    preferences = sums.join(
        model.users.select("user_id", "effect"), "user_id"
    ).selectExpr(
        "user_id", "genre", f"(total - n * effect) / (n + {double(penalty)}) AS liking"
    )
    return materialize(preferences)


def predict_with_genres(
    model: BiasModel, preferences: DataFrame, movies: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return each probe's `base_prediction`, and a `prediction` adding the mean genre `liking`."""
    by_genre = lookup_join(
        explode_genres(model.predict(probes), movies), preferences, "user_id", "genre"
    )
    return by_genre.groupBy("probe_id").agg(
        expr("max(prediction) AS base_prediction"),
        expr("max(prediction) + avg(coalesce(liking, 0D)) AS prediction"),
    )
