"""Tests for bias models, penalty tuning and the queries that use them."""

import numpy as np
import pandas as pd
import pytest

from starsift.functions.metrics import rmse
from starsift.models import evaluation, rankings
from starsift.models.bias import BiasModel, fit_raw, fit_regularized
from starsift.models.joint_bias import fit_joint
from starsift.plans import skew
from starsift.queries import bias, bias_sql
from starsift.sources.tables import read_usable_ratings
from tests.brute_force import predict_with_biases
from tests.support import (
    EXAMPLE_TEST_RATINGS,
    EXAMPLE_TRAIN_RATINGS,
    assert_same_rows,
    to_multiset,
    to_sorted_pandas,
    parametrize_data_dirs,
    make_ratings_df,
    root_mean_square,
    run_sql,
    read_usable_as_pandas,
)


@pytest.fixture
def train(spark):
    return make_ratings_df(spark, EXAMPLE_TRAIN_RATINGS)


@pytest.fixture
def held_out(spark):
    return make_ratings_df(spark, EXAMPLE_TEST_RATINGS)


@pytest.mark.parametrize(
    ("penalty", "movies", "users", "error"),
    [
        (None, [1, -1 / 2, -1, 3 / 2], [1 / 2, 0, -1 / 2, -1 / 6], 0.463980),
        (0, [1, -1 / 2, -1, 3 / 2], [2 / 3, -1 / 4, -1 / 2, -1 / 6], 0.465847),
        (
            1,
            [3 / 4, -3 / 8, -3 / 4, 3 / 4],
            [15 / 32, -1 / 8, -1 / 3, -1 / 32],
            0.374493,
        ),
        (
            5,
            [3 / 8, -3 / 16, -3 / 8, 1 / 4],
            [27 / 128, -3 / 112, -1 / 7, -3 / 128],
            0.764287,
        ),
    ],
)
def test_effects_match_hand_computed_values(
    train, held_out, penalty, movies, users, error
):
    model = fit_raw(train) if penalty is None else fit_regularized(train, penalty)
    assert model.mu == 3.5
    assert to_sorted_pandas(model.movies, "movie_id").effect.tolist() == pytest.approx(
        movies
    )
    assert to_sorted_pandas(model.users, "user_id").effect.tolist() == pytest.approx(
        users
    )
    assert model.predict(held_out).agg(rmse()).first()[0] == pytest.approx(
        error, abs=1e-6
    )


def test_scoreboard_matches_hand_computed_values(train, held_out):
    scores = {
        row.method: row for row in evaluation.bias_scoreboard(train, held_out).collect()
    }
    assert scores[evaluation.REGULARIZED].penalty == 0.5
    expected_rmses = [0.8649, 1.118034, 0.353553, 0.463980, 0.324182]
    assert [row.rmse for row in scores.values()] == pytest.approx(
        expected_rmses, abs=1e-6
    )


def test_predictions_are_unclipped_and_null_predictions_make_rmse_null(spark, train):
    scored_df = fit_raw(train).predict(
        make_ratings_df(spark, [(1, 40, 5.0), (99, 40, 5.0)])
    )
    assert [row.prediction for row in sorted(scored_df.collect())] == [5.5, None]
    assert scored_df.agg(rmse()).first()[0] is None


def test_model_save_load_round_trip(train, output):
    model = fit_regularized(train, 2.0)
    loaded = output.model("model", BiasModel, lambda: model)
    assert (loaded.mu, loaded.penalty) == (3.5, 2.0)
    assert to_multiset(loaded.effects()) == to_multiset(model.effects())


@parametrize_data_dirs("sample", "odd", "uniform", "empty")
def test_joint_effects_are_a_fixed_point(spark, data_dir):
    ratings = read_usable_as_pandas(data_dir)
    fitted = to_sorted_pandas(bias.converged_effects(spark, data_dir), "entity_id")
    by_id = fitted.set_index("entity_id")
    effects = {
        f"{entity}_id": by_id[by_id.entity == entity] for entity in ("user", "movie")
    }
    for key, other_key in (("user_id", "movie_id"), ("movie_id", "user_id")):
        baseline = ratings.rating.mean() + ratings[other_key].map(
            effects[other_key].effect
        )
        residuals = ratings.rating - baseline
        grouped = residuals.groupby(ratings[key])
        assert effects[key].n_ratings.to_dict() == grouped.size().to_dict()
        refitted = grouped.sum() / (grouped.size() + 5)
        np.testing.assert_allclose(effects[key].effect, refitted, rtol=0, atol=1e-3)


def test_joint_fit_raises_when_not_converged(spark, odd_dir):
    with pytest.raises(RuntimeError, match="didn't settle"):
        fit_joint(read_usable_ratings(spark, odd_dir), tolerance=1e-12, max_steps=1)


@parametrize_data_dirs("tiny", "odd")
def test_cross_validation_matches_separate_fits_on_saved_folds(spark, data_dir, output):
    result = to_sorted_pandas(
        bias.cross_validate_lambda(spark, data_dir, output.path), "penalty"
    )
    folds = to_sorted_pandas(output.read("folds"))
    assert to_multiset(folds.drop(columns="fold")) == to_multiset(
        read_usable_as_pandas(data_dir)
    )
    assert result.penalty.tolist() == [step / 4 for step in range(41)]
    for penalty, n_scored, cv_rmse, _ in result.itertuples(index=False):
        errors = pd.concat(
            validation.rating
            - predict_with_biases(folds[folds.fold != fold], validation, penalty)
            for fold, validation in folds.groupby("fold")
        ).dropna()
        assert (n_scored, cv_rmse) == (
            len(errors),
            pytest.approx(root_mean_square(errors), 1e-10),
        )
    assert result.index[result.is_best].tolist() == [result.cv_rmse.idxmin()]


def test_lambda_sweep_matches_sql_when_repartitioned_by_user(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_GATHER_BYTES", 0)
    assert_same_rows(
        bias.lambda_sweep(spark, odd_dir), run_sql(odd_dir, bias_sql.LAMBDA_SWEEP)
    )


@parametrize_data_dirs("tiny", "odd")
def test_users_who_exhaust_top_candidates_still_get_ten_recommendations(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(rankings, "HEAD_SIZE", 14)
    expected = run_sql(data_dir, bias_sql.RECOMMEND_BY_BIAS)
    assert_same_rows(bias.recommend_by_bias(spark, data_dir), expected)


def test_neighbour_predictions_match_saved_neighbours(spark, odd_dir, output):
    result = to_sorted_pandas(
        bias.neighbour_predictions(spark, odd_dir, output.path)
    ).set_index("probe_id")
    ratings = read_usable_as_pandas(odd_dir)
    neighbours = to_sorted_pandas(output.read("neighbours"))
    residuals = ratings.rating - predict_with_biases(ratings, ratings, 5)
    mean_residuals = (
        residuals.groupby([ratings.user_id, ratings.movie_id]).mean().to_dict()
    )
    probes = run_sql(odd_dir, bias_sql.PREDICT_REGULARIZED).to_pylist()
    assert len(result) == len(probes)
    for probe in probes:
        rated = [
            (row.weight, mean_residuals[probe["user_id"], row.neighbour_id])
            for row in neighbours[neighbours.movie_id == probe["movie_id"]].itertuples()
            if (probe["user_id"], row.neighbour_id) in mean_residuals
        ]
        baseline = np.nan if probe["prediction"] is None else probe["prediction"]
        correction = sum(w * residual for w, residual in rated) / (
            sum(w for w, _ in rated) + 0.2
        )
        expected = [baseline, len(rated), baseline + correction]
        np.testing.assert_allclose(result.loc[probe["probe_id"]], expected)


def test_neighbour_correction_reduces_held_out_rmse(spark, sample_dir, output):
    result = to_sorted_pandas(
        bias.neighbour_predictions(spark, sample_dir, output.path)
    )
    rows = result.dropna().merge(read_usable_as_pandas(sample_dir, "probe_ratings"))
    baseline_rmse = root_mean_square(rows.rating - rows.base_prediction)
    corrected_rmse = root_mean_square(rows.rating - rows.prediction)
    assert corrected_rmse < 0.95 * baseline_rmse
    assert (
        to_sorted_pandas(output.read("neighbours")).groupby("movie_id").size().max()
        == 50
    )


def test_bootstrap_std_matches_standard_error(spark, sample_dir):
    squared_errors = (
        run_sql(sample_dir, bias_sql.PREDICT_REGULARIZED)
        .to_pandas()
        .squared_error.dropna()
    )
    full_rmse = np.sqrt(squared_errors.mean())
    standard_error = squared_errors.std() / (
        2 * full_rmse * np.sqrt(len(squared_errors))
    )
    replicates = to_sorted_pandas(bias.bootstrap_rmse(spark, sample_dir), "replicate")
    assert replicates.replicate.tolist() == list(range(1, 201))
    np.testing.assert_allclose(replicates.full_rmse, full_rmse)
    np.testing.assert_allclose(
        replicates.n_drawn, len(squared_errors), atol=5 * np.sqrt(len(squared_errors))
    )
    assert replicates.rmse.mean() == pytest.approx(full_rmse, abs=0.5 * standard_error)
    assert replicates.rmse.std() == pytest.approx(standard_error, rel=0.25)


def test_bootstrap_is_deterministic(spark, odd_dir):
    first_run = bias.bootstrap_rmse(spark, odd_dir).toArrow()
    assert_same_rows(bias.bootstrap_rmse(spark, odd_dir), first_run)


@pytest.mark.parametrize("query", [bias.bootstrap_rmse, bias.neighbour_predictions])
def test_empty_probe_set_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
