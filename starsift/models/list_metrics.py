"""How good personal top lists are: what they find of liked movies, and how widely they reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starsift.operators.splits import filter_warm_rows
from starsift.plans.scratch import materialize

# A held-out rating of at least this many stars means that the user liked the movie.
RELEVANCE_THRESHOLD = 4.0

_PAIR_KEYS = ["user_id", "movie_id"]


def select_relevant_pairs(
    ratings: DataFrame, held_out: DataFrame, stars: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Store the liked pairs that a list could find: both ids were fitted, but not together."""
    liked = filter_warm_rows(
        held_out.filter(col("rating") >= stars).select(_PAIR_KEYS), ratings
    ).distinct()
    return materialize(
        liked.join(ratings.select(_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_anti")
    )


def compute_ranking_metrics(
    lists: DataFrame, liked: DataFrame, n_movies: int, k: int = 10
) -> DataFrame:
    """One row of figures for stored lists of up to `k` movies by `rank_no`.

    Precision, recall and normalized discounted gain are averaged over the `n_users` who have
    `liked_movies`. `coverage` is the share of the `n_movies` that are on anyone's list.
    """
    ideal = f"aggregate(sequence(1, least(n_liked, {k})), 0D, (sum, at) -> sum + 1 / log2(at + 1))"
    n_listed = lists.select("movie_id").distinct().count()
    return (
        liked.join(lists, _PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS n_liked"),
            expr("count(rank_no) AS hits"),
            expr("ifnull(sum(1 / log2(rank_no + 1)), 0) AS gain"),
        )
        .selectExpr(
            "count(*) AS n_users",
            "ifnull(sum(hits), 0) AS n_hits",
            f"avg(hits / {k}) AS precision_at_{k}",
            f"avg(hits / n_liked) AS recall_at_{k}",
            f"avg(gain / {ideal}) AS ndcg_at_{k}",
            f"try_divide({n_listed}, {n_movies}) AS coverage",
        )
    )
