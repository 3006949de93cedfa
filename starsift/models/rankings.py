"""Global and per-user top-k movie rankings from the bias model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, expr

from starsift.functions.literals import double, format_in_list
from starsift.functions.metrics import TIE_DECIMALS
from starsift.models.bias import PENALTY, BiasModel, movie_totals, fit_movie_effects
from starsift.operators.catalogue import with_title
from starsift.operators.entities import aggregate_by_entity, split_entities
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import (
    explode_range,
    top_k_rows,
    top_k_per_group,
    with_global_row_number,
)
from starsift.plans.scratch import materialize
from starsift.sources.tables import create_small_dataframe

# Number of top-ranked candidate movies. Nearly every user has enough unrated movies among them.
HEAD_SIZE = 512


def top_movies(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = PENALTY,
    k: int = 10,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the `k` movies with the highest regularized effect, with their titles.

    A `penalty` of 0 gives the raw effect. Pass precomputed `movie_totals` as `totals` to avoid a
    scan of `ratings`.
    """
    return _select_with_titles(
        top_k_rows(_movie_effects(ratings, penalty, totals), _ranking_order(), k),
        movies,
    )


def top_movies_with_raw_rank(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = PENALTY,
    k: int = 10,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return `top_movies` with `raw_rank_no`, each movie's rank by mean rating among all movies.

    The rank is computed by counting higher-ranked movies, which avoids a global sort.
    """
    effects = _movie_effects(ratings, penalty, totals).selectExpr(
        "movie_id",
        "n_ratings",
        "effect",
        f"round(total / n_ratings, {TIE_DECIMALS}) AS mean",
    )
    top_rows = effects.orderBy(*_ranking_order()).take(k)
    rank_exprs = ", ".join(
        f"count_if(mean > {double(row.mean)}"
        f" OR (mean = {double(row.mean)} AND movie_id <= {row.movie_id}L))"
        for row in top_rows
    )
    raw_ranks = (
        effects.selectExpr(f"array({rank_exprs})").first()[0] if top_rows else []
    )
    ranked = create_small_dataframe(
        ratings.sparkSession,
        [
            (i + 1, row.movie_id, row.n_ratings, row.effect, raw_ranks[i])
            for i, row in enumerate(top_rows)
        ],
        "rank_no int, movie_id bigint, n_ratings bigint, effect double, raw_rank_no bigint",
    )
    return _select_with_titles(ranked, movies, "raw_rank_no")


def recommend_by_bias(model: BiasModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top `k` unrated movies by effect, with `rank_no` and `prediction`."""
    prediction = f"{double(model.mu)} + effect + user_effect AS prediction"
    recommendations = _top_k_unrated(model.users, model.movies, ratings, k)
    return recommendations.selectExpr("user_id", "rank_no", "movie_id", prediction)


def recommend_by_popularity(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top `k` unrated movies by rating count, with `rank_no`."""
    counts = aggregate_by_entity(
        ratings, expr("count(*) AS n_ratings"), expr("sum(1D) AS effect")
    )
    recommendations = _top_k_unrated(*split_entities(counts), ratings, k)
    return recommendations.selectExpr(
        "user_id", "rank_no", "movie_id", "bigint(effect) AS n_ratings"
    )


def _top_k_unrated(
    users: DataFrame, movies: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` unrated `movies` by `effect`.

    All users share one ranking, so only ratings of its top `HEAD_SIZE` movies are shuffled. The few
    users with fewer than `k` unrated movies among those fall back to the full ranking.
    """
    spark = ratings.sparkSession
    effects = movies.select("movie_id", "effect")
    head = effects.orderBy(*_ranking_order()).take(HEAD_SIZE)
    head_ids = format_in_list(movie.movie_id for movie in head)
    seen = (
        ratings.filter(f"movie_id IN ({head_ids})")
        .groupBy("user_id")
        .agg(expr("collect_set(movie_id) AS seen"))
    )
    unseen_sql = f"array_except(slice(array({head_ids}), 1, size(seen) + {k}), seen)"
    candidates = materialize(
        users.selectExpr("user_id", "n_ratings", "effect AS user_effect")
        .join(seen, "user_id", "left")
        .withColumn("seen", expr("coalesce(seen, array())"))
        .selectExpr("* EXCEPT (seen)", f"slice({unseen_sql}, 1, {k}) AS picks")
    )
    is_complete = expr(f"size(picks) = {k} OR {len(head) < HEAD_SIZE}")
    top_k = (
        candidates.filter(is_complete)
        .selectExpr("user_id", "user_effect", "posexplode(picks) AS (place, movie_id)")
        .selectExpr("user_id", "user_effect", "movie_id", "place + 1 AS rank_no")
        .join(
            broadcast(
                create_small_dataframe(spark, head, "movie_id bigint, effect double")
            ),
            "movie_id",
        )
    )
    if not candidates.filter(~is_complete).isEmpty():
        top_k = top_k.unionByName(
            _search_full_ranking(candidates.filter(~is_complete), effects, ratings, k)
        )
    return top_k


def _search_full_ranking(
    users: DataFrame, effects: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` unrated movies from the full ranking.

    A user with n ratings only needs the top n + `k` movies as candidates, so the cost is linear.
    """
    ranked = materialize(with_global_row_number(effects, _ranking_order(), "place"))
    search_depths = users.selectExpr(
        "user_id", "user_effect", f"least(n_ratings + {k}, {ranked.count()}) AS depth"
    )
    rated = lookup_join(
        ratings, materialize(users.select("user_id")), "user_id", how="left_semi"
    )
    candidates = lookup_join(
        explode_range(search_depths, "depth", "place"), ranked, "place"
    ).join(
        rated.select("user_id", "movie_id").distinct(),
        ["user_id", "movie_id"],
        "left_anti",
    )
    return top_k_per_group(candidates, "user_id", ["place"], k).drop("depth", "place")


def _movie_effects(
    ratings: DataFrame, penalty: float, totals: DataFrame | None
) -> DataFrame:
    if totals is None:
        totals = movie_totals(ratings.selectExpr("*", "1L AS n_ratings"))
    return fit_movie_effects(totals, penalty)[1]


def _ranking_order() -> list[Column]:
    return [F.round("effect", TIE_DECIMALS).desc(), asc("movie_id")]


def _select_with_titles(
    ranked: DataFrame, movies: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = ("rank_no", "movie_id", "title", "n_ratings", "effect", *extra_cols)
    return with_title(ranked, movies).select(*columns)
