"""Queries that compare and cluster users and movies by rating similarity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import (
    clustering,
    co_ratings,
    distances,
    long_lists,
    taste,
    trees,
)
from starsift.operators.entities import aggregate_rating_cells
from starsift.operators.linkage import complete_linkage
from starsift.plans.scratch import materialize, release
from starsift.sources.tables import read_table, read_usable_ratings

# Dimensions of the active-user matrix and thresholds for close pairs. Two users are close if their
# RMS rating difference is at most half a star over at least 10 co-rated movies.
N_ACTIVE_USERS = 2000
N_POPULAR_MOVIES = 500
CLOSE_PAIR_MAX_STARS = 0.5
CLOSE_PAIR_MIN_SHARED = 10
# Maximum RMS rating difference between any two users in the same cluster.
GROUP_MAX_STARS = 1.0


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the most active users and the most rated movies."""
    ratings = read_usable_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return distances.top_ratings_subset(ratings, movies, distances.top_ids(ratings))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the most active users against the most rated movies."""
    ratings = read_usable_ratings(spark, data_dir)
    return distances.rating_matrix(ratings, distances.top_ids(ratings))


def titled_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the most active users against the most rated movies, with titles as column names."""
    ratings = read_usable_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return distances.titled_matrix(ratings, movies, distances.top_ids(ratings))


def user_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rating distances between the most active users."""
    return distances.user_distances(_build_top_user_table(spark, data_dir))


def distance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distance matrix of the most active users, standardized per row."""
    return distances.distance_heatmap(_build_top_user_table(spark, data_dir))


def heatmap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the most active users so that similar users are adjacent in the heatmap."""
    return clustering.heatmap_order(_build_top_user_table(spark, data_dir))


def cluster_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete-linkage tree of the most active users."""
    return clustering.merge_tree(_build_top_user_table(spark, data_dir), "n_users")


def dendrogram_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dendrogram leaf position and merge point for each of the most active users."""
    return clustering.dendrogram_order(_build_top_user_table(spark, data_dir))


def cluster_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete-linkage tree of the most rated movies, using ratings from all users."""
    distance_table = distances.top_movie_table(read_usable_ratings(spark, data_dir))
    return clustering.merge_tree(distance_table, "n_movies")


def cluster_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact complete-linkage dendrogram of all rated movies."""
    cells = materialize(
        aggregate_rating_cells(read_usable_ratings(spark, data_dir)).drop("n_ratings")
    )
    merges = complete_linkage(
        cells.select("movie_id").distinct(), co_ratings.movie_distances(cells)
    )
    release(cells)
    return _build_dendrogram(merges, "n_movies")


def close_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs among the 2,000 most active users with an RMS difference within 0.5 stars."""
    matrix = _build_active_user_matrix(spark, data_dir)
    pairs = matrix.pairs_within(
        CLOSE_PAIR_MAX_STARS * math.sqrt(matrix.n_columns), CLOSE_PAIR_MIN_SHARED
    )
    return distances.user_distances(pairs)


def cluster_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete-linkage dendrogram of the 2,000 most active users."""
    return _build_dendrogram(
        _build_active_user_matrix(spark, data_dir).merge_tree(), "n_users"
    )


def active_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the 2,000 most active users' tree into clusters with a diameter of at most 1 star RMS."""
    matrix = _build_active_user_matrix(spark, data_dir)
    max_height = GROUP_MAX_STARS * math.sqrt(matrix.n_columns)
    groups = trees.cut_tree(
        matrix.rows.select("id"), matrix.merge_tree(), max_height=max_height
    )
    return groups.toDF("user_id", "group_id", "n_users", "diameter")


def active_heatmap_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order the 2,000 most active users so that similar users are adjacent in the heatmap."""
    leaf_order = _build_active_user_matrix(spark, data_dir).heatmap_order()
    return leaf_order.selectExpr("id AS user_id", "row_mean", "int(leaf_no)")


def nearest_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest neighbour among the most active users."""
    return distances.nearest_top_user(read_usable_ratings(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 10 most similar movies among those with at least 20 shared raters."""
    return co_ratings.similar_movies(read_usable_ratings(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by their ratings of the most rated movies."""
    assignments, _ = taste.segment(
        taste.build_preference_vectors(read_usable_ratings(spark, data_dir))
    )
    return assignments.drop("vector")


def approx_taste_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours per user by preference, without comparing all pairs."""
    return taste.approx_neighbours(
        taste.build_preference_vectors(read_usable_ratings(spark, data_dir))
    )


def _build_top_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_usable_ratings(spark, data_dir)
    return distances.top_user_table(ratings, distances.top_ids(ratings))


def _build_active_user_matrix(
    spark: SparkSession, data_dir: str
) -> long_lists.CellMatrix:
    ratings = read_usable_ratings(spark, data_dir)
    return long_lists.top_user_matrix(ratings, N_ACTIVE_USERS, N_POPULAR_MOVIES)


def _build_dendrogram(merges: DataFrame, size_col: str) -> DataFrame:
    size_expr = f"int(size) AS {size_col}"
    first_leaf_expr = "int(first_leaf_no)"
    dendrogram = trees.with_first_leaves(merges)
    return dendrogram.selectExpr(
        "int(step_no)", "cluster_a", "cluster_b", "height", size_expr, first_leaf_expr
    )
