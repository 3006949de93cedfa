"""User clustering and approximate nearest-neighbour search on preference vectors."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from starsift.functions.literals import double
from starsift.kernels.nearest import sort_keys, window_neighbours
from starsift.operators.distances import cell_arrays, check_list_size
from starsift.operators.profiles import TOP_SIZE
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize
from starsift.plans.sizing import core_count, choose_task_count
from starsift.sources.tables import create_small_dataframe

SEED = 1987

_PLANES_PER_ORDER = 40
_MAX_VECTORS_PER_TASK = 1_000_000


def build_preference_vectors(ratings: DataFrame, n_movies: int = TOP_SIZE) -> DataFrame:
    """Materialize a `vector` for every user who rated any of the `n_movies` most rated movies.

    Each element is the user's mean rating of a movie minus the movie's mean, or 0 if unrated.
    `n_top_rated` is the number of these movies that the user rated.
    """
    top_movies = (
        ratings.groupBy("movie_id")
        .agg(expr("count(*) AS n_ratings"), expr("avg(rating) AS mean"))
        .orderBy(desc("n_ratings"), "movie_id")
        .take(check_list_size(n_movies))
    )
    element_exprs = (
        f"coalesce(cells[{i}] - {double(movie.mean)}, 0D)"
        for i, movie in enumerate(top_movies)
    )
    vectors = cell_arrays(
        ratings, "user_id", "movie_id", [movie.movie_id for movie in top_movies]
    )
    return materialize(
        vectors.selectExpr(
            "user_id",
            "size(array_compact(cells)) AS n_top_rated",
            f"CAST(array({', '.join(element_exprs)}) AS array<double>) AS vector",
        )
    )


def segment(
    vectors: DataFrame, k: int = 8, restarts: int = 3, seed: int = SEED
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Cluster materialized `vectors` into at most `k` segments using the lowest-cost k-means run.

    Returns the rows with their `segment` and `distance` to its centroid, and the centroid of each
    segment.
    """
    spark = vectors.sparkSession
    first_row = vectors.first()
    if first_row is None:
        return vectors.selectExpr("*", "0 AS segment", "0D AS distance"), {}
    dimensions = range(len(first_row.vector))
    features_df = vectors.withColumn("features", array_to_vector("vector"))
    # The block solver fails when there are fewer distinct vectors than segments.
    k_means = partial(
        KMeans, maxIter=40, tol=0.01, solver="row", predictionCol="segment"
    )
    estimators = (
        k_means(k=check_list_size(k), seed=seed + restart)
        for restart in range(restarts)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered_df = best_model.transform(features_df).drop("features")

    centroid_expr = expr(f"array({', '.join(f'avg(vector[{i}])' for i in dimensions)})")
    centroids = sorted(clustered_df.groupBy("segment").agg(centroid_expr).collect())
    squared_distance_sql = " + ".join(
        f"pow(vector[{i}] - mean[{i}], 2)" for i in dimensions
    )
    centroids_df = create_small_dataframe(
        spark, centroids, "segment int, mean array<double>"
    )
    distances_df = clustered_df.join(
        broadcast(centroids_df), "segment", "left"
    ).selectExpr(
        *vectors.columns, "segment", f"sqrt({squared_distance_sql}) AS distance"
    )
    return distances_df, {
        segment_id: np.array(centroid) for segment_id, centroid in centroids
    }


def approx_neighbours(
    vectors: DataFrame,
    k: int = 10,
    window_size: int = 256,
    n_orders: int = 12,
    seed: int = SEED,
) -> DataFrame:
    """Find each user's `k` approximate nearest neighbours by `vector`, with the exact `distance`.

    Users are sorted `n_orders` times by a random-hyperplane LSH signature and compared within
    windows of each sort order (Charikar, 2002). The number of comparisons per user is independent
    of the number of users, and large groups of identical vectors are split across windows too.
    """
    spark = vectors.sparkSession
    if window_size <= 2 * k:
        raise ValueError(
            f"a window of {window_size} users is too small for {k} neighbours"
        )
    n_users, first_row = run_concurrently(spark, vectors.count, vectors.first)
    hyperplanes = _random_planes(
        n_orders, len(first_row.vector) if first_row else 1, seed
    )
    n_tasks = choose_task_count(
        n_users * n_orders, core_count(spark), 2 * window_size, _MAX_VECTORS_PER_TASK
    )
    sort_cols = ("order_no", "key", "user_id")
    candidates = (
        vectors.select("user_id", "vector")
        .mapInArrow(
            partial(sort_keys, hyperplanes),
            "user_id bigint, vector array<double>, keys array<bigint>",
        )
        .selectExpr("user_id", "vector", "posexplode(keys) AS (order_no, key)")
        .repartitionByRange(n_tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(window_neighbours, k, window_size),
            "user_id bigint, distance array<double>, neighbour_id array<bigint>",
        )
    )
    sorted_candidates_sql = (
        "sort_array(flatten(collect_list(arrays_zip(distance, neighbour_id)))) AS found"
    )
    return (
        candidates.groupBy("user_id")
        .agg(expr(sorted_candidates_sql))
        .selectExpr(
            "user_id", "found.neighbour_id AS ids", "found.distance AS distances"
        )
        .selectExpr(
            "*",
            f"posexplode(slice(array_distinct(ids), 1, {k})) AS (place, neighbour_id)",
        )
        .selectExpr(
            "user_id",
            "place + 1 AS rank_no",
            "neighbour_id",
            "distances[array_position(ids, neighbour_id) - 1] AS distance",
        )
    )


def _random_planes(n_orders: int, n_dimensions: int, seed: int) -> np.ndarray:
    """Return random hyperplane normals, indexed by sort order and plane.

    Normals are generated in orthogonal sets to reduce redundancy between hyperplanes.
    """
    shape = (
        n_orders,
        math.ceil(_PLANES_PER_ORDER / n_dimensions),
        n_dimensions,
        n_dimensions,
    )
    rotations = np.linalg.qr(np.random.default_rng(seed).normal(size=shape)).Q
    return rotations.reshape(n_orders, -1, n_dimensions)[:, :_PLANES_PER_ORDER]
