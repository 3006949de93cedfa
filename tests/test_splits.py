"""Tests for stratified sampling, holdout splits and cross-validation folds."""

import math

import numpy as np
import pytest

from starsift.functions.ratings import RATING_COLUMNS
from starsift.operators import sampling, splits
from starsift.operators.quantiles import exact_quantiles
from starsift.queries import splits as queries
from starsift.sources.tables import read_usable_ratings
from tests.brute_force import is_warm, assign_strata
from tests.support import (
    to_multiset,
    to_sorted_pandas,
    parametrize_data_dirs,
    make_ratings_df,
    read_usable_as_pandas,
)

COLUMNS = list(RATING_COLUMNS)


def assert_stratum_quotas_met(population, is_sampled):
    if len(population):
        for _, stratum in is_sampled.groupby(assign_strata(population.rating)):
            assert stratum.sum() == math.ceil(len(stratum) / 10)


def make_sequential_ratings(spark, n_rows, rating_expr):
    rated_at_expr = "CAST(NULL AS timestamp_ntz) AS rated_at"
    return spark.range(n_rows).selectExpr(
        "id AS user_id", "1L AS movie_id", f"{rating_expr} AS rating", rated_at_expr
    )


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_stratified_sample_meets_quotas_and_preserves_all_rows(spark, data_dir):
    result = to_sorted_pandas(queries.stratified_sample(spark, data_dir))
    assert to_multiset(result[COLUMNS]) == to_multiset(read_usable_as_pandas(data_dir))
    assert_stratum_quotas_met(result, result.sampled)
    assert result.empty or np.array_equal(result.stratum, assign_strata(result.rating))


@pytest.mark.parametrize(
    "operator", [sampling.stratified_sample, splits.nested_split, splits.assign_folds]
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, odd_dir, operator, monkeypatch
):
    ratings = read_usable_ratings(spark, odd_dir)
    expected = to_multiset(operator(ratings))
    monkeypatch.setattr(sampling, "MAX_COPIES_PER_TASK", 2)
    assert (
        to_multiset(operator(ratings.repartition(7).sortWithinPartitions("rated_at")))
        == expected
    )


def test_different_seeds_give_independent_unbiased_samples(spark):
    ratings = make_sequential_ratings(spark, 40_000, "double(id % 5)")
    first, second = (
        to_sorted_pandas(
            sampling.stratified_sample(ratings, seed=seed), "user_id"
        ).sampled
        for seed in (1, 2)
    )
    assert (first & second).mean() == pytest.approx(0.01, abs=0.002)
    for group in (first.index // 10_000, first.index % 5, first.index % 2):
        np.testing.assert_allclose(first.groupby(group).mean(), 0.1, atol=0.012)


def test_heavily_duplicated_rows_are_sampled_at_same_rate(spark):
    ratings = make_sequential_ratings(spark, 60_000, "3D").selectExpr(
        "if(user_id % 3 = 0, 0, user_id) AS user_id", *COLUMNS[1:]
    )
    sample = to_sorted_pandas(sampling.stratified_sample(ratings))
    assert (len(sample), sample.sampled.sum()) == (60_000, 6_000)
    assert sample.sampled[sample.user_id == 0].mean() == pytest.approx(0.1, abs=0.01)


def test_quotas_avoid_floating_point_error(spark):
    ratings = make_sequential_ratings(spark, 100, "3D")
    assert [stratum.quota for stratum in sampling.plan_strata(ratings, 0.07)] == [7]
    assert to_sorted_pandas(
        sampling.stratified_sample(ratings, fraction=1)
    ).sampled.all()
    with pytest.raises(ValueError, match="fraction"):
        sampling.plan_strata(ratings, 0)


def test_interpolated_edges_can_leave_a_stratum_empty(spark):
    ratings = make_ratings_df(spark, [(1, 1, 1.0), (2, 2, 5.0)])
    assert sampling.plan_strata(ratings) == [
        (0, 1.0, 2.0, 1, 1),
        (1, 2.0, 3.0, 0, 0),
        (2, 3.0, 4.0, 0, 0),
        (3, 4.0, 5.0, 1, 1),
    ]
    assert to_sorted_pandas(sampling.stratified_sample(ratings)).sampled.all()


@pytest.mark.usefixtures("small_or_large")
def test_strata_match_quartiles_for_continuous_ratings(spark):
    ratings = make_sequential_ratings(
        spark, 3_002, "if(id % 3 = 0, 2.5D, sqrt(id) / 11)"
    )
    values = to_sorted_pandas(ratings).rating
    strata = sampling.plan_strata(ratings)
    edges = np.unique(np.quantile(values, sampling.QUARTILES))
    assert [stratum.upper_edge for stratum in strata] == pytest.approx(edges[1:])
    assert [stratum.n_ratings for stratum in strata] == np.bincount(
        assign_strata(values)
    ).tolist()


@pytest.mark.usefixtures("small_or_large")
def test_exact_quantiles_per_group(spark):
    df = spark.range(1_001).selectExpr(
        "if(id = 0, 9, id % 3) AS side", "sin(id DIV 5) AS value"
    )
    probabilities = (0, 0.1, 0.5, 0.75, 1)
    actual = exact_quantiles(df, "value", probabilities, ["side"])
    for side, values in to_sorted_pandas(df).groupby("side").value:
        assert actual[side,] == pytest.approx(np.quantile(values, probabilities))


@parametrize_data_dirs("tiny", "odd", "empty")
def test_holdout_is_sample_without_cold_start_rows(spark, data_dir, output):
    result = to_sorted_pandas(queries.warm_holdout(spark, data_dir, output.path))
    assert to_multiset(result[COLUMNS]) == to_multiset(read_usable_as_pandas(data_dir))
    assert_stratum_quotas_met(result, result.drawn)
    held_out = result.drawn & is_warm(result, result[~result.drawn])
    assert result.split.tolist() == np.where(held_out, "validation", "dev").tolist()
    assert result.empty or held_out.sum() < result.drawn.sum()
    assert to_multiset(output.read("splits")) == to_multiset(result)


@parametrize_data_dirs("tiny", "odd", "empty")
def test_nested_split_samples_test_set_from_non_validation_rows(spark, data_dir):
    result = to_sorted_pandas(queries.nested_split(spark, data_dir))
    assert to_multiset(result[COLUMNS]) == to_multiset(read_usable_as_pandas(data_dir))
    remaining = result
    for sampled_col, split_name in (
        ("drawn_first", "validation"),
        ("drawn_second", "test"),
    ):
        assert_stratum_quotas_met(remaining, remaining[sampled_col])
        held_out = remaining[sampled_col] & is_warm(
            remaining, remaining[~remaining[sampled_col]]
        )
        assert (held_out == (remaining.split == split_name)).all()
        remaining = remaining[~held_out]
    assert (remaining.split == "train").all()
    assert is_warm(result, remaining).all()
    assert not result.drawn_second[result.split == "validation"].any()


def test_nested_split_is_unchanged_without_broadcast_joins(spark, odd_dir, request):
    ratings = read_usable_ratings(spark, odd_dir)
    expected = to_multiset(splits.nested_split(ratings))
    request.getfixturevalue("without_broadcasts")
    assert to_multiset(splits.nested_split(ratings)) == expected


@parametrize_data_dirs("sample", "odd", "empty")
def test_folds_are_balanced_and_flag_warm_start_rows(spark, data_dir):
    result = to_sorted_pandas(queries.assign_folds(spark, data_dir))
    assert to_multiset(result[COLUMNS]) == to_multiset(read_usable_as_pandas(data_dir))
    assert result.fold.between(0, 4).all()
    for fold in range(5):
        validation = result[result.fold == fold]
        train = result[result.fold != fold]
        assert abs(len(validation) - len(result) / 5) <= 3 * math.sqrt(len(result))
        assert (validation.warm == is_warm(validation, train)).all()


def test_partitioned_split_write_does_not_sort(spark, output):
    df = spark.range(100).selectExpr(
        "id", "if(id % 10 = 0, 'validation', 'dev') AS split"
    )
    written_df = output.table("splits", df, partition_by=["split"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    assert "WriteFiles" in last_execution.physicalPlanDescription()
    assert "Sort" not in last_execution.physicalPlanDescription()
    assert sorted(written_df.collect()) == sorted(df.collect())
