"""Build the movie catalogue, enrich ratings with titles and genres, and preview the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, explode_outer, expr

from starsift.functions.ratings import RATING_COLUMNS, parse_genres
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import top_k_rows


def build_catalogue(parsed_movies: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `movie_id`, keeping the first row by title, then genres."""
    return (
        parsed_movies.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(expr("min(struct(title, genres)) AS entry"))
        .select("movie_id", "entry.*")
    )


def with_movie_metadata(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` and `genres`, which are null for movies missing from the catalogue."""
    return lookup_join(df, movies.select("movie_id", "title", "genres"), "movie_id")


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    return lookup_join(df, movies.select("movie_id", "title"), "movie_id")


def explode_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Explode each row into one row per `genre` of its movie, using '' if the movie has none."""
    genres = movies.select("movie_id", parse_genres().alias("_genres"))
    exploded = lookup_join(df, genres, "movie_id").withColumn(
        "genre", explode_outer("_genres")
    )
    return exploded.drop("_genres").fillna({"genre": ""})


def preview(ratings: DataFrame, movies: DataFrame, k: int = 6) -> DataFrame:
    """Return the first `k` enriched ratings, in an order independent of the storage layout."""
    order = [asc_nulls_last(name) for name in RATING_COLUMNS]
    return with_movie_metadata(
        top_k_rows(ratings.select(*RATING_COLUMNS), order, k, "row_no"), movies
    )


def rated_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the `movie_id` and `title` of every rated movie."""
    return with_title(ratings.select("movie_id").distinct(), movies)


def title_counts(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Count the rated movie ids per title and return the first `k` rows by title, nulls last."""
    counts = (
        rated_titles(ratings, movies).groupBy("title").agg(expr("count(*) AS n_movies"))
    )
    return top_k_rows(counts, [asc_nulls_last("title")], k)
