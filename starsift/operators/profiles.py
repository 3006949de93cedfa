"""Summary statistics for users, movies, genres and rating values.

Most functions take the output of `entity_stats`, so callers can materialize it once and reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from starsift.functions.metrics import sample_stddev
from starsift.operators.catalogue import explode_genres
from starsift.operators.entities import aggregate_by_entity
from starsift.plans.ordering import top_k_per_group

# Default number of users and of movies returned by `most_active`.
TOP_SIZE = 20


def entity_stats(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n_ratings`, `mean_rating`, `sd_rating` and `extra_aggs` per user and per movie."""
    return aggregate_by_entity(
        ratings,
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS mean_rating"),
        sample_stddev("rating").alias("sd_rating"),
        *extra_aggs,
    )


def table_shape(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def summary_stats(ratings: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row with overall counts, mean rating, mean activity and rating matrix density."""
    pair_count = (
        ratings.select("user_id", "movie_id")
        .distinct()
        .selectExpr("count(*) AS n_pairs")
    )
    return (
        stats.unionByName(pair_count, allowMissingColumns=True)
        .selectExpr(
            "sum(if(entity = 'movie', n_ratings, 0)) AS n_ratings",
            "count_if(entity = 'user') AS n_users",
            "count_if(entity = 'movie') AS n_movies",
            "max(n_pairs) AS n_pairs",
            "sum(if(entity = 'movie', n_ratings * mean_rating, 0)) AS total",
        )
        .selectExpr(
            "* EXCEPT (total)",
            "try_divide(total, n_ratings) AS mean_rating",
            "try_divide(n_ratings, n_users) AS mean_per_user",
            "try_divide(n_ratings, n_movies) AS mean_per_movie",
            "try_divide(n_pairs, double(n_users) * n_movies) AS density",
        )
    )


def rating_distribution(ratings: DataFrame, count_expr: str = "count(*)") -> DataFrame:
    """Return the count and `share` of each `rating` value, with the overall `mean_rating`.

    For pre-aggregated input, set `count_expr` to the SQL aggregate that sums the rating counts.
    """
    counts = ratings.groupBy("rating").agg(expr(f"{count_expr} AS n_ratings"))
    totals = counts.selectExpr(
        "struct(sum(n_ratings) AS n, sum(rating * n_ratings) AS total)"
    )
    return counts.withColumn("overall", totals.scalar()).selectExpr(
        "rating",
        "n_ratings",
        "n_ratings / overall.n AS share",
        "overall.total / overall.n AS mean_rating",
    )


def rating_profiles(stats: DataFrame) -> DataFrame:
    """Return each id's rating count and mean, plus the count's log10 and square root for charts."""
    return stats.drop("sd_rating").selectExpr(
        "*", "log10(n_ratings) AS log10_n", "sqrt(n_ratings) AS sqrt_n"
    )


def rating_spread(stats: DataFrame) -> DataFrame:
    """Return each id's standard deviation and `activity_group` (`high` if above the mean count)."""
    mean_counts = stats.groupBy("entity").agg(expr("avg(n_ratings) AS mean_n"))
    return stats.join(broadcast(mean_counts), "entity").selectExpr(
        "* EXCEPT (mean_rating)",
        "if(n_ratings <= mean_n, 'low', 'high') AS activity_group",
    )


def most_active(stats: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Return the top `k` users and top `k` movies by rating count, breaking ties by smaller id."""
    top_k = top_k_per_group(stats, "entity", [desc("n_ratings"), "entity_id"], k)
    return top_k.select("entity", "rank_no", "entity_id", "n_ratings")


def activity_levels(stats: DataFrame) -> DataFrame:
    """Group ids by rating count, returning `n_ids` and the mean and variance of their mean ratings.

    The distinct counts sum to at most N, the number of ratings, so each entity type has fewer than
    sqrt(2N) levels. This makes it safe to sort all of its levels in a single window partition.
    """
    return stats.groupBy("entity", "n_ratings").agg(
        expr("count(*) AS n_ids"),
        expr("avg(mean_rating) AS mean_rating"),
        expr("var_pop(mean_rating) AS variance"),
    )


def activity_concentration(stats: DataFrame) -> DataFrame:
    """Compute the share of ratings from the most active 1% to 100% of users and of movies."""
    entity_window = Window.partitionBy("entity")
    cumulative_window = entity_window.orderBy(desc("n_ratings"))
    ratings_per_level = expr("n_ids * n_ratings")
    levels = activity_levels(stats).select(
        "entity",
        col("n_ratings").alias("min_ratings"),
        (F.sum("n_ids").over(cumulative_window) - col("n_ids")).alias("ids_above"),
        F.sum("n_ids").over(cumulative_window).alias("ids_so_far"),
        F.sum(ratings_per_level).over(cumulative_window).alias("rows_so_far"),
        F.sum("n_ids").over(entity_window).alias("all_ids"),
        F.sum(ratings_per_level).over(entity_window).alias("all_rows"),
    )
    # Each level emits one row for every percentage whose cutoff id falls within that level.
    return (
        levels.selectExpr(
            "*",
            "int(100 * ids_above DIV all_ids) + 1 AS first_percent",
            "int(100 * ids_so_far DIV all_ids) AS last_percent",
        )
        .filter("first_percent <= last_percent")
        .selectExpr(
            "*", "explode(sequence(first_percent, last_percent)) AS top_percent"
        )
        .selectExpr("*", "(top_percent * all_ids + 99) DIV 100 AS n_ids")
        .selectExpr(
            "*", "rows_so_far - (ids_so_far - n_ids) * min_ratings AS n_ratings"
        )
        .selectExpr(
            "entity",
            "top_percent",
            "n_ids",
            "n_ratings",
            "n_ratings / all_rows AS share",
            "min_ratings",
        )
    )


def genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute per-genre rating, user and rated-movie counts, mean rating and standard deviation."""
    genre_stats = (
        explode_genres(ratings, movies)
        .groupBy("genre")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("avg(rating) AS mean_rating"),
            sample_stddev("rating").alias("sd_rating"),
        )
    )
    # Count movies separately: a second distinct count above would triple the rows to be hashed.
    movie_counts = (
        explode_genres(ratings.select("movie_id").distinct(), movies)
        .groupBy("genre")
        .agg(expr("count(*) AS n_movies"))
    )
    return genre_stats.join(movie_counts, "genre").select(
        "genre", "n_ratings", "n_users", "n_movies", "mean_rating", "sd_rating"
    )
