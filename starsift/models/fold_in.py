"""Fold in new users without retraining, using one regression per user on fixed movie factors."""

from __future__ import annotations

from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.kernels.least_squares import solve_rows
from starsift.models.factors import FactorModel
from starsift.plans.joins import lookup_join
from starsift.plans.skew import repartition_with_hot_key_salting


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return each user's `n_ratings` and `factors`, fitted to their ratings of the model's movies.

    The normal equations are plain sums, so Spark partially aggregates hot keys before the shuffle.
    """
    rank = model.settings.rank
    penalties = model.settings.penalties.of("user")
    terms = [*(f"double(factors[{i}])" for i in range(rank)), "rating"]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    joined = lookup_join(
        ratings, model.movies.select("movie_id", "factors"), "movie_id", how="inner"
    )
    return (
        repartition_with_hot_key_salting(joined, "user_id", source=ratings)
        .groupBy("user_id")
        .agg(expr("count(*) AS n_ratings"), expr(f"array({sums}, count(*)) AS sums"))
        .mapInArrow(
            partial(solve_rows, rank, *penalties),
            "user_id bigint, n_ratings bigint, factors array<float>",
        )
    )
