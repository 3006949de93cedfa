"""Map 64-bit ids to the dense 32-bit indexes that external matrix factorization solvers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.plans.joins import lookup_join
from starsift.plans.ordering import with_global_row_number


def dense_index(ratings: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign each distinct value of `key` a zero-based index in `index_col`, in ascending order."""
    numbered = with_global_row_number(ratings.select(key).distinct(), [key], "place")
    overflow_error = (
        f"raise_error('too many distinct values of {key} for a 32-bit index')"
    )
    return numbered.selectExpr(
        key, f"coalesce(try_cast(place - 1 AS int), {overflow_error}) AS {index_col}"
    )


def to_triples(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Convert ratings to `user_index`, `movie_index` and `rating` with two `dense_index` tables."""
    indexed = lookup_join(lookup_join(ratings, users, "user_id"), movies, "movie_id")
    return indexed.select("user_index", "movie_index", "rating")


def from_triples(triples: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Join the original `user_id` and `movie_id` back onto the indexed triples."""
    with_ids = lookup_join(
        lookup_join(triples, users, "user_index"), movies, "movie_index"
    )
    return with_ids.select("user_id", "movie_id", "user_index", "movie_index", "rating")
