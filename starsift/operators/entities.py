"""Treat users and movies as two entity types, so that both can be aggregated in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starsift.plans.scratch import materialize_parts

ENTITY_KEYS = {"user": "user_id", "movie": "movie_id"}


def aggregate_by_entity(ratings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by user and by movie in one pass, into rows keyed by `entity` and `entity_id`."""
    non_key_cols = [
        name for name in ratings.columns if name not in ENTITY_KEYS.values()
    ]
    renamed = ratings.withColumnsRenamed(
        {key: entity for entity, key in ENTITY_KEYS.items()}
    )
    unpivoted = renamed.unpivot(non_key_cols, list(ENTITY_KEYS), "entity", "entity_id")
    return unpivoted.groupBy("entity", "entity_id").agg(*aggregates)


def split_entities(entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize entity rows as two tables, one keyed by `user_id` and one by `movie_id`."""
    users, movies = materialize_parts(entities, "entity", list(ENTITY_KEYS))
    return (
        users.withColumnRenamed("entity_id", "user_id"),
        movies.withColumnRenamed("entity_id", "movie_id"),
    )


def union_entities(users: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Union users and movies into one table with `entity`, `entity_id` and `columns`.

    This is the inverse of `split_entities`.
    """
    return users.selectExpr(
        "'user' AS entity", "user_id AS entity_id", *columns
    ).unionByName(
        movies.selectExpr("'movie' AS entity", "movie_id AS entity_id", *columns)
    )


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user-movie pair, with `n_ratings` and the mean `rating`.

    This bounds skew: even a very active shared account ends up with at most one row per movie.
    """
    return ratings.groupBy("user_id", "movie_id").agg(
        expr("count(*) AS n_ratings"), expr("avg(rating) AS rating")
    )
