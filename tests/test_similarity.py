"""Tests for distances, hierarchical clustering, segmentation and nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from starsift.operators import co_ratings, distances, taste
from starsift.plans.scratch import materialize
from starsift.queries import similarity, similarity_sql
from starsift.sources.tables import SCHEMAS, read_usable_ratings, create_small_dataframe
from tests import brute_force
from tests.support import (
    EXAMPLE_TRAIN_RATINGS,
    assert_same_rows,
    to_sorted_pandas,
    parametrize_data_dirs,
    make_ratings_df,
    run_sql,
    session_settings,
    read_usable_as_pandas,
)


def compute_expected_merges(ids, matrix):
    return [
        (
            step,
            ids[a[0]],
            ids[b[0]],
            pytest.approx(height) if height < np.inf else None,
            len(a + b),
        )
        for step, (a, b, height) in enumerate(
            brute_force.compute_complete_linkage(matrix), start=1
        )
    ]


def compute_top_user_distances(data_dir):
    ratings = read_usable_as_pandas(data_dir)
    users = sorted(brute_force.get_top_ids(ratings, "user_id"))
    movies = brute_force.get_top_ids(ratings, "movie_id")
    rating_matrix = brute_force.build_rating_matrix(ratings).loc[users, movies]
    return users, brute_force.compute_row_distances(rating_matrix.to_numpy())


@pytest.mark.parametrize(
    ("include_id", "expected"),
    [
        (False, [2.0, 2.236068, 2.828427, 1.0, 2.0, 3.0]),
        (True, [2.236068, 3.291403, 4.654747, 1.767767, 3.535534, 2.850439]),
    ],
)
def test_user_distances_match_hand_computed_values(spark, include_id, expected):
    ratings = make_ratings_df(spark, EXAMPLE_TRAIN_RATINGS)
    table = distances.top_user_table(ratings, distances.top_ids(ratings), include_id)
    pairs = to_sorted_pandas(distances.user_distances(table), "user_a", "user_b")
    assert pairs.distance.tolist() == pytest.approx(expected, abs=1e-6)


@parametrize_data_dirs("sample", "odd", "empty")
def test_titled_matrix_matches_rating_matrix_values(spark, data_dir):
    titled_df = similarity.titled_rating_matrix(spark, data_dir)
    n_movies = len(brute_force.get_top_ids(read_usable_as_pandas(data_dir), "movie_id"))
    expected = run_sql(data_dir, similarity_sql.RATING_MATRIX).select(
        range(1 + n_movies)
    )
    assert_same_rows(titled_df, expected.rename_columns(titled_df.columns))


def test_null_duplicate_and_malformed_titles_get_unique_valid_column_names(spark):
    title_cases = [
        ("Twin", "Twin"),
        (" twin\t", "twin [1]"),
        ("Twin [3]", "Twin [3]"),
        ("Twin", "Twin [3] [3]"),
        (None, "Untitled"),
        ("...", "Untitled [5]"),
        ("Amélie", "Amélie"),
        ("Ame\u0301lie", "Amélie [7]"),
        ("USER_ID", "USER_ID [8]"),
        ('Mr. `X`,\n"😀"', 'Mr X , "😀"'),
        ("long" * 999, "long" * 15),
    ]
    movie_rows = [
        (movie_id, title, None) for movie_id, (title, _) in enumerate(title_cases)
    ]
    ratings = make_ratings_df(
        spark, [(1, movie_id, movie_id) for movie_id in range(12)]
    )
    movies = create_small_dataframe(spark, movie_rows, SCHEMAS["movies"])
    matrix = materialize(
        distances.titled_matrix(ratings, movies, distances.top_ids(ratings))
    )
    assert matrix.columns == [
        "user_id",
        *(name for _, name in title_cases),
        "Untitled [11]",
    ]
    assert matrix.select(*matrix.columns).collect() == [(1, *range(12))]


def test_top_ids_rejects_excessive_limit(spark):
    with pytest.raises(ValueError, match="top list"):
        distances.top_ids(make_ratings_df(spark, EXAMPLE_TRAIN_RATINGS), n_users=10**6)


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_cluster_top_users_matches_brute_force(spark, data_dir):
    merges = sorted(similarity.cluster_top_users(spark, data_dir).collect())
    assert merges == compute_expected_merges(*compute_top_user_distances(data_dir))


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_dendrogram_orders_subtrees_by_merge_step(spark, data_dir):
    users, matrix = compute_top_user_distances(data_dir)
    order = to_sorted_pandas(similarity.dendrogram_order(spark, data_dir), "user_id")
    assert order.user_id.tolist() == users
    assert sorted(order.leaf_no) == list(range(1, len(users) + 1))
    last_merge_step = {}
    for step_no, (*children, height) in enumerate(
        brute_force.compute_complete_linkage(matrix), start=1
    ):
        first, second = sorted(
            children, key=lambda child: last_merge_step.get(child[0], 0)
        )
        assert order.leaf_no[first].max() + 1 == order.leaf_no[second].min()
        for (row,) in (child for child in children if len(child) == 1):
            assert order.join_step[row] == step_no
            assert order.join_height.fillna(np.inf)[row] == pytest.approx(height)
        last_merge_step[children[0][0]] = step_no


@parametrize_data_dirs("sample", "odd", "empty")
def test_cluster_top_movies_matches_brute_force(spark, data_dir):
    ratings = read_usable_as_pandas(data_dir)
    movies = sorted(brute_force.get_top_ids(ratings, "movie_id"))
    matrix = brute_force.compute_row_distances(
        brute_force.build_rating_matrix(ratings)[movies].to_numpy().T
    )
    merges = sorted(similarity.cluster_top_movies(spark, data_dir).collect())
    assert merges == compute_expected_merges(movies, matrix)


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_heatmap_orders_subtrees_by_sum_of_row_means(spark, data_dir):
    users, matrix = compute_top_user_distances(data_dir)
    order = to_sorted_pandas(similarity.heatmap_order(spark, data_dir), "user_id")
    assert order.user_id.tolist() == users
    assert sorted(order.leaf_no) == list(range(1, len(users) + 1))
    np.testing.assert_allclose(order.row_mean, [np.nanmean(row) for row in matrix])
    for *children, _ in brute_force.compute_complete_linkage(
        brute_force.compute_row_distances(matrix)
    ):
        first, second = sorted(
            children, key=lambda child: round(order.row_mean[child].sum(), 9)
        )
        assert order.leaf_no[first].max() + 1 == order.leaf_no[second].min()


@parametrize_data_dirs("sample", "odd")
@pytest.mark.parametrize(("cores", "movies"), [(30, 1), (1, 1 / 8), (40, 1 / 6)])
def test_similar_movies_aggregates_across_shards_and_blocks(
    spark, data_dir, monkeypatch, cores, movies
):
    monkeypatch.setattr(co_ratings, "core_count", lambda _: cores)
    n_movies = read_usable_as_pandas(data_dir).movie_id.nunique()
    monkeypatch.setattr(co_ratings, "MOVIES_PER_BLOCK", n_movies * movies)
    expected = run_sql(data_dir, similarity_sql.SIMILAR_MOVIES)
    assert len(expected) > 0
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(similarity.similar_movies(spark, data_dir), expected)


def test_tile_partial_sums_size_is_independent_of_user_count():
    def compute_partial_sums(n_users):
        history = {"low": 0, "high": 0, "slots": [0, 2, 3], "ratings": [1.0, 2.0, 4.0]}
        batches = (
            pa.RecordBatch.from_pylist([{"user_id": n, **history}])
            for n in range(n_users)
        )
        (sums,) = co_ratings.accumulate(
            np.multiply, co_ratings.BlockLayout(1, 4), batches
        )
        return sums

    assert compute_partial_sums(500).nbytes == compute_partial_sums(1).nbytes
    assert np.frombuffer(compute_partial_sums(500)["totals"][0].as_py()).tolist() == [
        1000,
        2000,
        4000,
    ]


@parametrize_data_dirs("sample", "tiny", "odd")
def test_segment_cost_is_close_to_k_means_with_restarts(spark, data_dir):
    ratings = read_usable_as_pandas(data_dir)
    vectors = brute_force.build_taste_matrix(ratings)
    assignments = to_sorted_pandas(similarity.segment_users(spark, data_dir), "user_id")
    assert assignments.user_id.tolist() == vectors.index.tolist()
    assert assignments.segment.between(0, 7).all()
    n_top_rated = (
        ratings[ratings.movie_id.isin(vectors.columns)]
        .groupby("user_id")
        .movie_id.nunique()
    )
    assert assignments.n_top_rated.tolist() == n_top_rated.tolist()

    points = vectors.to_numpy()
    centroids = vectors.groupby(assignments.segment.to_numpy()).mean()
    assigned_distances = np.linalg.norm(
        points - centroids.loc[assignments.segment].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        points[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.95
    best_cost = min(
        brute_force.compute_k_means_cost(points, 8, seed) for seed in range(10)
    )
    assert np.square(assigned_distances).sum() <= best_cost * (
        1.1 if len(points) >= 300 else 1.3
    )


@parametrize_data_dirs("uniform", "empty")
def test_segment_users_handles_fewer_than_eight_distinct_vectors(spark, data_dir):
    assignments = to_sorted_pandas(similarity.segment_users(spark, data_dir))
    assert (
        assignments.distance.tolist()
        == [0] * read_usable_as_pandas(data_dir).user_id.nunique()
    )


def test_each_distinct_vector_gets_own_segment_when_fewer_than_k(spark):
    vectors = spark.range(30).selectExpr("array_repeat(1D + id % 3, 10) AS vector")
    assignments, centroids = taste.segment(vectors, k=64, restarts=1)
    assert sorted(centroid[0] for centroid in centroids.values()) == [1, 2, 3]
    assert to_sorted_pandas(assignments).distance.max() == 0


@parametrize_data_dirs("large", "sample", "odd", "uniform", "empty")
def test_approx_neighbours_are_close_to_exact_knn(spark, data_dir):
    vectors = brute_force.build_taste_matrix(read_usable_as_pandas(data_dir))
    neighbours = to_sorted_pandas(
        similarity.approx_taste_neighbours(spark, data_dir), "user_id", "rank_no"
    )
    k = min(10, max(0, len(vectors) - 1))
    assert neighbours.user_id.tolist() == vectors.index.repeat(k).tolist()
    assert neighbours.rank_no.tolist() == list(range(1, k + 1)) * len(vectors)
    assert not neighbours.duplicated(["user_id", "neighbour_id"]).any()
    assert (neighbours.user_id != neighbours.neighbour_id).all()
    assert (neighbours.groupby("user_id").distance.diff().dropna() >= 0).all()
    diffs = (
        vectors.loc[neighbours.user_id].to_numpy()
        - vectors.loc[neighbours.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        neighbours.distance, np.linalg.norm(diffs, axis=1), atol=1e-9
    )
    points = vectors.to_numpy()
    exact_total = sum(
        np.sort(np.linalg.norm(points - point, axis=1))[: k + 1].sum()
        for point in points
    )
    assert neighbours.distance.sum() <= 1.08 * exact_total


def test_many_identical_vectors_are_split_into_windows(spark):
    vector_expr = (
        "if(id % 3 = 0, array(1D, 1D), array(sin(id), cos(id * id))) AS vector"
    )
    vectors = materialize(spark.range(3_000).selectExpr("id AS user_id", vector_expr))
    neighbours = to_sorted_pandas(taste.approx_neighbours(vectors, k=3, window_size=16))
    assert (neighbours.groupby("user_id").size() == 3).sum() == 3_000
    assert (neighbours.user_id != neighbours.neighbour_id).all()
    assert neighbours.distance[neighbours.user_id % 3 == 0].quantile(0.99) == 0


def test_preference_vector_elements_are_ordered_by_movie_popularity(spark, odd_dir):
    ratings = read_usable_as_pandas(odd_dir)
    expected = brute_force.build_taste_matrix(ratings)[
        brute_force.get_top_ids(ratings, "movie_id")
    ]
    vectors = to_sorted_pandas(
        taste.build_preference_vectors(read_usable_ratings(spark, odd_dir)), "user_id"
    )
    np.testing.assert_allclose(np.stack(vectors.vector), expected, atol=1e-12)
