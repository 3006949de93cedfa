"""Tests for distances, complete linkage and dendrogram ordering on inputs of any size."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from starsift.kernels.linkage import merge_group
from starsift.kernels.radius import sum_while_within
from starsift.operators import co_ratings, linkage, long_lists, trees
from starsift.queries import similarity
from starsift.sources.tables import read_usable_ratings, create_small_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    parametrize_data_dirs,
    read_usable_as_pandas,
    written_plans,
)


def compute_distance_matrix(matrix):
    """Return pairwise row distances, with infinity for rows that share no non-NaN column."""
    squared_diffs = (np.square(matrix - row) for row in matrix)
    sums = [
        (np.nansum(squared, axis=1), np.sum(squared >= 0, axis=1))
        for squared in squared_diffs
    ]
    totals, n_shared = np.reshape(sums, (len(matrix), 2, len(matrix))).transpose(
        1, 0, 2
    )
    distances = np.where(
        n_shared, np.sqrt(totals * matrix.shape[1] / n_shared.clip(1)), np.inf
    )
    np.fill_diagonal(distances, 0)
    return distances


def build_tree_sequentially(ids, distances, child_sort_key=None):
    """Run reference complete linkage, merging one pair of clusters at a time.

    Return the merges, each with the position of its first leaf, and the IDs in leaf order.
    """
    max_distances = distances.copy()
    levels = np.where(np.isfinite(distances), distances.round(9), 1e99)
    np.fill_diagonal(levels, np.inf)
    clusters = {row: (0, [row]) for row in range(len(ids))}
    merges = []
    for step_no in range(1, len(ids)):
        a, b = divmod(int(levels.argmin()), len(ids))
        (_, first), (_, second) = sorted(
            [clusters[a], clusters.pop(b)], key=child_sort_key
        )
        clusters[a] = step_no, first + second
        height = (
            pytest.approx(max_distances[a, b]) if max_distances[a, b] < np.inf else None
        )
        merges.append((step_no, ids[a], ids[b], height, len(first + second), first[0]))
        for matrix in (max_distances, levels):
            matrix[a] = matrix[:, a] = np.maximum(matrix[a], matrix[b])
        levels[b] = levels[:, b] = np.inf
    leaf_no = {
        row: position
        for _, rows in clusters.values()
        for position, row in enumerate(rows, 1)
    }
    return [(*merge, leaf_no[row]) for *merge, row in merges], [
        ids[row] for row in leaf_no
    ]


def run_complete_linkage(spark, ids, distances, group_size):
    a, b = np.triu_indices(len(ids), 1)
    pairs = pa.table(
        {"a": np.take(ids, a), "b": np.take(ids, b), "distance": distances[a, b]}
    )
    ids_df = create_small_dataframe(spark, zip(ids), "id bigint")
    return linkage.complete_linkage(ids_df, spark.createDataFrame(pairs), group_size)


def spy_on(monkeypatch, module, name):
    """Patch a function so that it records its calls in the returned list."""
    original, calls = getattr(module, name), []
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def load_active_user_matrix(data_dir, n_users=2000, n_movies=500):
    ratings = read_usable_as_pandas(data_dir)
    users = sorted(brute_force.get_top_ids(ratings, "user_id", n_users))
    movies = brute_force.get_top_ids(ratings, "movie_id", n_movies)
    rating_matrix = brute_force.build_rating_matrix(
        ratings[ratings.movie_id.isin(movies)]
    ).reindex(users)
    return users, rating_matrix.to_numpy()


@settings(database=None, deadline=None, max_examples=300)
@given(
    arrays(
        float, (9, 9), elements=st.sampled_from([0, 0, 1, 1 + 1e-12, 2, 3.5, np.inf])
    ),
    st.sets(st.integers(0, 8), min_size=1).map(sorted),
)
def test_merge_group_returns_subset_of_sequential_merges(values, group):
    matrix = np.triu(values, 1) + np.triu(values, 1).T
    finite_pairs = [
        (a, b) for a in group for b in range(9) if a != b and matrix[a, b] < np.inf
    ]
    external_edges = [
        (a, (round(matrix[a, b] * 1e9), b)) for a, b in finite_pairs if b not in group
    ]
    nearest = [
        min((edge for a, edge in external_edges if a == member), default=None)
        for member in group
    ]
    nearest_external = pa.array(
        nearest, pa.struct({"level": pa.float64(), "other": pa.int64()})
    )
    a, b = (
        np.array([pair for pair in finite_pairs if pair[1] in group], int)
        .reshape(-1, 2)
        .T
    )
    members = pa.table(
        {"cluster": group, "size": [1] * len(group), "outside": nearest_external}
    )
    merges = merge_group(
        1e9, members, pa.table({"a": a, "b": b, "distance": matrix[a, b]})
    )
    actual = set(zip(*(merges[name].to_pylist() for name in merges.column_names[:4])))
    expected = {
        (a[0], b[0], height, len(a + b))
        for a, b, height in brute_force.compute_complete_linkage(matrix)
    }
    assert actual <= expected
    assert len(group) < 9 or actual == {
        merge for merge in expected if merge[2] < np.inf
    }


@pytest.mark.parametrize("kind", ["ties and gaps", "points"])
def test_linkage_with_small_groups_matches_sequential_tree(spark, kind, request):
    rng = np.random.default_rng(1)
    ids = [-(2**63), *range(-20, 38), 2**63 - 1]
    if kind == "points":
        distances = compute_distance_matrix(rng.normal(size=(60, 2)))
    else:
        request.getfixturevalue("without_broadcasts")
        values = np.triu(rng.choice([0, 0, 1, 1 + 1e-12, 2, np.inf], (60, 60)), 1)
        distances = values + values.T
    merges = trees.with_first_leaves(
        run_complete_linkage(spark, ids, distances, group_size=20)
    )
    assert sorted(merges.collect()) == build_tree_sequentially(ids, distances)[0]


def test_tied_distances_take_one_round_per_group_not_per_member(spark, monkeypatch):
    rounds = spy_on(monkeypatch, linkage, "_merge_round")
    merges = run_complete_linkage(
        spark, list(range(150)), np.zeros((150, 150)), group_size=51
    )
    assert sorted(merges.collect()) == [(n, 0, n, 0, n + 1) for n in range(1, 150)]
    assert len(rounds) == 3


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_cluster_catalogue_matches_sequential_tree(spark, data_dir, monkeypatch):
    monkeypatch.setattr(co_ratings, "CELLS_PER_TASK", 10_000)
    rating_matrix = brute_force.build_rating_matrix(read_usable_as_pandas(data_dir)).T
    expected, _ = build_tree_sequentially(
        rating_matrix.index.tolist(), compute_distance_matrix(rating_matrix.to_numpy())
    )
    assert sorted(similarity.cluster_catalogue(spark, data_dir).collect()) == expected


def test_cluster_active_users_matches_sequential_tree_for_2000_users(spark, large_dir):
    users, rating_matrix = load_active_user_matrix(large_dir)
    expected, _ = build_tree_sequentially(users, compute_distance_matrix(rating_matrix))
    assert len(users) == 2000
    assert (
        sorted(similarity.cluster_active_users(spark, large_dir).collect()) == expected
    )


@parametrize_data_dirs("sample", "uniform", "empty")
def test_active_heatmap_orders_subtrees_by_sum_of_row_means(spark, data_dir):
    users, rating_matrix = load_active_user_matrix(data_dir)
    distances = np.nan_to_num(compute_distance_matrix(rating_matrix), posinf=np.nan)
    means = np.array([np.nanmean(row) for row in distances])
    _, leaves = build_tree_sequentially(
        users,
        compute_distance_matrix(distances),
        lambda child: means[child[1]].sum().round(9),
    )
    order = to_sorted_pandas(
        similarity.active_heatmap_order(spark, data_dir), "leaf_no"
    )
    assert (order.user_id.tolist(), order.leaf_no.tolist()) == (
        leaves,
        [*range(1, len(users) + 1)],
    )
    np.testing.assert_allclose(order.sort_values("user_id").row_mean, means)


def test_long_list_leaf_orders_match_short_list_queries_for_top_20(spark, odd_dir):
    matrix = long_lists.top_user_matrix(read_usable_ratings(spark, odd_dir), 20, 20)
    heatmap = matrix.heatmap_order().selectExpr(
        "id AS user_id", "row_mean", "int(leaf_no)"
    )
    assert_same_rows(heatmap, similarity.heatmap_order(spark, odd_dir).toArrow())
    leaves = trees.order_leaves_by_height(matrix.rows.select("id"), matrix.merge_tree())
    leaves = leaves.selectExpr(
        "id AS user_id", "int(leaf_no)", "int(join_step)", "join_height"
    )
    assert_same_rows(leaves, similarity.dendrogram_order(spark, odd_dir).toArrow())


def test_ordering_leaves_of_chain_takes_logarithmic_rounds(spark, monkeypatch):
    rounds = spy_on(monkeypatch, trees, "supersede")
    n = 5_000
    chain = spark.range(1, n).selectExpr(
        "id AS step_no",
        "0L AS cluster_a",
        "id AS cluster_b",
        "1D AS height",
        "id + 1 AS size",
    )
    order = to_sorted_pandas(
        trees.order_leaves_by_height(spark.range(n), chain), "leaf_no"
    )
    assert order.id.tolist() == [*range(n - 1, 1, -1), 0, 1]
    assert len(rounds) == math.ceil(math.log2(n))


def test_single_id_is_first_leaf_with_no_merges(spark):
    merges = run_complete_linkage(spark, [5], np.zeros((1, 1)), group_size=2)
    assert trees.order_leaves_by_height(spark.range(5, 6), merges).collect() == [
        (5, 1, None, None)
    ]


@pytest.mark.parametrize(
    ("radius", "min_shared"), [(0, 1), (6, 1), (8, 15), (math.inf, 1)]
)
def test_radius_join_matches_brute_force(
    spark, odd_dir, radius, min_shared, monkeypatch
):
    monkeypatch.setattr(long_lists, "ROWS_PER_BLOCK", 8)
    users, rating_matrix = load_active_user_matrix(odd_dir, n_users=49, n_movies=36)
    distances = compute_distance_matrix(rating_matrix)
    n_shared = 1 * ~np.isnan(rating_matrix) @ ~np.isnan(rating_matrix.T)
    is_match = np.triu((distances.round(9) <= radius) & (n_shared >= min_shared), 1)
    expected = [
        (users[a], users[b], n_shared[a, b], pytest.approx(distances[a, b]))
        for a, b in np.argwhere(is_match)
    ]
    matrix = long_lists.top_user_matrix(read_usable_ratings(spark, odd_dir), 49, 36)
    assert sorted(matrix.pairs_within(radius, min_shared).collect()) == expected


def test_distant_pairs_are_pruned_early():
    matrix = np.random.default_rng(0).normal(size=(40, 640))
    matrix[1] = matrix[0] + 0.125
    sum_within = partial(sum_while_within, matrix, *np.triu_indices(40, 1))
    (remaining_pairs, bounded_sums), (_, full_sums) = sum_within(
        np.full(780, 10.001)
    ), sum_within(np.full(780, np.inf))
    assert (remaining_pairs.tolist(), bounded_sums[0]) == ([0], pytest.approx(10))
    assert bounded_sums.sum() < 0.1 * full_sums.sum()


def build_groups_sequentially(ids, distances, n_groups=1, max_height=np.inf):
    """Apply merges until only `n_groups` remain or the next would exceed `max_height`.

    Return a mapping from each ID to its group's ID, size and diameter (None if infinite).
    """
    groups = {group_id: [row] for row, group_id in enumerate(ids)}
    for _, a, b, *_ in build_tree_sequentially(ids, distances)[0]:
        rows = groups[a] + groups[b]
        if (
            len(groups) <= n_groups
            or distances[np.ix_(rows, rows)].max() > max_height + 1e-10
        ):
            break
        groups[a] += groups.pop(b)
    return {
        ids[row]: (
            group_id,
            len(rows),
            pytest.approx(diameter) if diameter < np.inf else None,
        )
        for group_id, rows in groups.items()
        for diameter in [distances[np.ix_(rows, rows)].max()]
        for row in rows
    }


def test_cut_tree_matches_sequential_groups(spark, small_or_large):
    ids = [-(2**63), *range(-10, 18), 2**63 - 1]
    values = np.triu(
        np.random.default_rng(3).choice([0, 1, 2, 2, 3.5, np.inf], (30, 30)), 1
    )
    distances = values + values.T
    ids_df = create_small_dataframe(spark, zip(ids), "id bigint")
    merges = run_complete_linkage(spark, ids, distances, 64)
    for limits in (
        {},
        {"n_groups": 99},
        {"max_height": 2},
        {"n_groups": 25, "max_height": 0},
    ):
        actual = {
            row.id: row[1:]
            for row in trees.cut_tree(ids_df, merges, **limits).collect()
        }
        assert actual == build_groups_sequentially(ids, distances, **limits)
    with pytest.raises(ValueError, match="one group"):
        trees.cut_tree(ids_df, merges, n_groups=0)


@parametrize_data_dirs("sample", "odd", "empty")
def test_active_user_groups_match_sequential_cut_at_max_height(spark, data_dir):
    users, matrix = load_active_user_matrix(data_dir)
    expected = build_groups_sequentially(
        users, compute_distance_matrix(matrix), max_height=math.sqrt(matrix.shape[1])
    )
    actual = similarity.active_user_groups(spark, data_dir).collect()
    assert len(actual) == len(users)
    assert {row.user_id: row[1:] for row in actual} == expected


def test_large_input_rounds_read_short_edges_without_sort_aggregate(spark, monkeypatch):
    monkeypatch.setattr(linkage, "_LARGE_IN_GROUPS", 2)
    merge_round = linkage._merge_round
    edge_counts = []

    def count_edges_and_merge(clusters, edges, group_size):
        edge_counts.append(edges.count())
        return merge_round(clusters, edges, group_size)

    monkeypatch.setattr(linkage, "_merge_round", count_edges_and_merge)
    choices = [0, 1, 1 + 1e-12, *range(2, 14), np.inf]
    values = np.triu(np.random.default_rng(2).choice(choices, (48, 48)), 1)
    ids = list(range(48))
    distances = values + values.T
    with written_plans() as plans:
        merges = sorted(
            run_complete_linkage(spark, ids, distances, group_size=20).collect()
        )
    assert merges == [
        merge[:-1] for merge in build_tree_sequentially(ids, distances)[0]
    ]
    assert edge_counts[0] < 48 * 47 / 2 / 4
    assert not any("SortAggregate" in plan.toString() for plan in plans)


def test_sparse_ties_exceeding_group_size_merge_in_one_round(spark, monkeypatch):
    rounds = spy_on(monkeypatch, linkage, "_merge_round")
    ids = list(range(90))
    distances = np.where(np.abs(np.subtract.outer(ids, ids)) <= 2, 0, np.inf)
    merges = sorted(
        run_complete_linkage(spark, ids, distances, group_size=20).collect()
    )
    assert merges == [
        merge[:-1] for merge in build_tree_sequentially(ids, distances)[0]
    ]
    assert len(rounds) == 1


def test_partition_clusters_respects_edge_and_group_size_limits(spark):
    # A long path graph with a clique in the middle.
    pairs = {(a, a + 1) for a in range(499)} | {
        (a, b) for b in range(300) for a in range(200, b)
    }
    edges = create_small_dataframe(spark, pairs, "a bigint, b bigint").selectExpr(
        "*", "0D AS distance"
    )
    group_by_cluster = dict(linkage._partition_clusters(edges, group_size=20).collect())
    internal_edge_groups = [
        group_by_cluster[a]
        for a, b in pairs
        if group_by_cluster[a] == group_by_cluster[b]
    ]
    assert sorted(group_by_cluster) == list(range(500))
    assert (
        np.bincount(list(group_by_cluster.values())).max()
        == 20 * linkage._MAX_GROUP_SIZE_FACTOR
    )
    assert np.bincount(internal_edge_groups).max() <= 20**2 / 2


def test_linkage_ignores_null_ids_self_pairs_and_non_finite_distances(spark):
    invalid_pairs = [
        (None, 2, 0.0),
        (1, None, 0.0),
        (3, 3, 0.0),
        (1, 3, None),
        (2, 3, math.nan),
    ]
    pairs = create_small_dataframe(
        spark, [*invalid_pairs, (1, 2, 2.0)], "a bigint, b bigint, distance double"
    )
    merges = linkage.complete_linkage(spark.range(1, 4), pairs)
    assert sorted(merges.collect()) == [(1, 1, 2, 2.0, 2), (2, 1, 3, None, 3)]
