"""Tests for factor models: solvers, accuracy and the queries that use them."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count
from starsift.jobs.promotion import ModelRegistry
from starsift.jobs.updates import FoldedInUsers
from starsift.kernels import factor_blocks, least_squares
from starsift.models import als, hierarchy, retrieval
from starsift.models.factors import FactorModel, FactorSettings, FitSpec, Regularization
from starsift.models.hybrid import HybridModel
from starsift.operators.entities import aggregate_by_entity
from starsift.plans import skew
from starsift.queries import factors
from starsift.sources.tables import read_usable_ratings, create_small_dataframe
from tests import brute_force
from tests.brute_force import predict_with_biases, is_warm, ridge
from tests.datasets import GUEST_USER_ID
from tests.support import (
    to_multiset,
    get_final_plan,
    to_sorted_pandas,
    parametrize_data_dirs,
    root_mean_square,
    read_usable_as_pandas,
)

FAST_SETTINGS = FactorSettings(rank=3, iterations=2)


@pytest.fixture(scope="module")
def model_dirs(tmp_path_factory, sample_dir, odd_dir, empty_dir):
    """Map each dataset to a shared output directory so its default model is trained only once."""
    data_dirs = (sample_dir, odd_dir, empty_dir)
    return {data_dir: str(tmp_path_factory.mktemp("model")) for data_dir in data_dirs}


@pytest.fixture(scope="module")
def brief_model(spark, odd_dir):
    return als.fit_factors(read_usable_ratings(spark, odd_dir), FAST_SETTINGS)


def collect_factor_matrices(model):
    """Return the user and movie factor matrices as pandas DataFrames indexed by id."""
    tables = (
        to_sorted_pandas(model.users, "user_id"),
        to_sorted_pandas(model.movies, "movie_id"),
    )
    return [pd.DataFrame(t.factors.tolist(), t.iloc[:, 0], dtype=float) for t in tables]


def predict(model, rows):
    users, movies = collect_factor_matrices(model)
    products = (
        users.reindex(rows.user_id).to_numpy()
        * movies.reindex(rows.movie_id).to_numpy()
    )
    return pd.Series(products.sum(axis=1), rows.index)


def assert_same_model(actual, expected):
    for actual_matrix, expected_matrix in zip(
        collect_factor_matrices(actual), collect_factor_matrices(expected), strict=True
    ):
        pd.testing.assert_frame_equal(actual_matrix, expected_matrix, atol=2e-4, rtol=0)
    assert to_multiset(actual.factors().drop("factors")) == to_multiset(
        expected.factors().drop("factors")
    )


def assert_best_matches(result, scores):
    """Assert that `result` ranks the top 10 items per query by score, breaking ties by id.

    `result` has query, rank, item and score columns; `scores` is NaN for excluded items.
    """
    rows_by_query = dict(
        list(
            to_sorted_pandas(
                result.toDF("query", "rank", "id", "score"), "rank"
            ).groupby("query")
        )
    )
    assert set(rows_by_query) == set(scores.dropna(how="all").index)
    for query, rows in rows_by_query.items():
        candidate_scores = scores.loc[query].dropna()
        assert rows["rank"].tolist() == list(
            range(1, min(10, len(candidate_scores)) + 1)
        )
        assert rows.id.is_unique
        np.testing.assert_allclose(rows.score, candidate_scores[rows.id], atol=1e-9)
        np.testing.assert_allclose(rows.score, candidate_scores.nlargest(10), atol=1e-9)
        sort_keys = list(zip(-rows.score, rows.id, strict=True))
        assert sort_keys == sorted(sort_keys)


def compute_unrated_scores(model, ratings):
    users, movies = collect_factor_matrices(model)
    is_rated = pd.crosstab(ratings.user_id, ratings.movie_id) > 0
    return (users @ movies.T).mask(is_rated)


def test_als_iteration_solves_movies_then_users(spark, odd_dir, brief_model):
    ratings = read_usable_as_pandas(odd_dir)
    previous_model = als.fit_factors(
        read_usable_ratings(spark, odd_dir), replace(FAST_SETTINGS, iterations=1)
    )
    (previous_users, _), (users, movies) = collect_factor_matrices(
        previous_model
    ), collect_factor_matrices(brief_model)
    for key, solved, other_key, fixed in (
        ("movie_id", movies, "user_id", previous_users),
        ("user_id", users, "movie_id", movies),
    ):
        for entity_id, rows in ratings.groupby(key):
            expected = ridge(
                fixed.loc[rows[other_key]].to_numpy(), rows.rating.to_numpy(), 0.1
            )
            np.testing.assert_allclose(solved.loc[entity_id], expected, atol=1e-4)


@pytest.mark.parametrize(
    "heavy", [0, 2, 10**6], ids=["all heavy", "some heavy", "none heavy"]
)
def test_model_is_independent_of_block_layout(
    spark, odd_dir, brief_model, heavy, monkeypatch
):
    monkeypatch.setattr(als, "RATINGS_PER_BLOCK", (1, 150))
    monkeypatch.setattr(als, "HEAVY_RATINGS_PER_BLOCK", heavy)
    monkeypatch.setattr(factor_blocks, "MAX_CELLS_PER_STACK", 30)
    assert_same_model(
        als.fit_factors(read_usable_ratings(spark, odd_dir), FAST_SETTINGS), brief_model
    )


def test_hot_keys_are_distributed_evenly_across_blocks(spark):
    ratings = spark.range(9_000).selectExpr(
        f"if(id % 3 = 0, {GUEST_USER_ID}, id) AS user_id",
        "if(id % 3 = 1, 0, id) AS movie_id",
        "3D AS rating",
    )
    hot_keys = aggregate_by_entity(ratings, count("*").alias("n")).where("n > 100")
    blocks = als._build_rating_blocks(
        als.union_as_parts(ratings), hot_keys, n_blocks=10
    ).where("rating IS NOT NULL")
    block_sizes = (
        to_sorted_pandas(blocks.selectExpr("block", "size(rating) AS n"))
        .groupby("block")
        .n.sum()
    )
    assert block_sizes.max() < 0.12 * block_sizes.sum()


def test_training_survives_cache_loss_shuffles_only_messages_and_cleans_up_checkpoints(
    spark, odd_dir, brief_model, monkeypatch
):
    original_supersede = als.supersede
    evicted_rdds = []
    plans = []
    checkpoint_counts = []
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "starsift-scratch")

    def supersede_and_evict_cache(old, messages):
        plans.append(get_final_plan(messages))
        checkpoint = original_supersede(old, messages)
        evicted_rdds.extend(
            rdd.unpersist(True) for rdd in spark._jsc.getPersistentRDDs().values()
        )
        checkpoint_counts.append(len(list(scratch_dir.iterdir())))
        return checkpoint

    monkeypatch.setattr(als, "_HALF_STEPS_PER_CHECKPOINT", 1)
    monkeypatch.setattr(als, "supersede", supersede_and_evict_cache)
    assert_same_model(
        als.fit_factors(read_usable_ratings(spark, odd_dir), FAST_SETTINGS), brief_model
    )
    assert evicted_rdds
    assert len(set(checkpoint_counts)) == 1
    assert all("Exchange" not in plan.split("InMemoryTableScan")[0] for plan in plans)


def test_model_and_curve_are_unchanged_when_size_thresholds_are_exceeded(
    spark, odd_dir, brief_model, monkeypatch, request
):
    tables = [
        read_usable_ratings(spark, odd_dir, name)
        for name in ("ratings", "probe_ratings")
    ]
    expected = to_sorted_pandas(
        als.fit_with_curve(*tables, FAST_SETTINGS)[1], "iteration"
    )
    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(skew, "MIN_GATHER_BYTES", 0)
    model, curve = als.fit_with_curve(*tables, FAST_SETTINGS)
    assert_same_model(model, brief_model)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(curve, "iteration"), expected, rtol=1e-4
    )


@pytest.mark.parametrize("per_group", [1, 2])
def test_fit_many_matches_separate_fits(
    spark, odd_dir, brief_model, per_group, monkeypatch
):
    monkeypatch.setattr(als, "FITS_PER_GROUP", per_group)
    ratings, probes = (
        read_usable_ratings(spark, odd_dir, name)
        for name in ("ratings", "probe_ratings")
    )
    combined_df = als.union_as_parts(ratings, probes)
    strong_penalties = Regularization.ridge(0.3)
    full_model = als.fit_factors(
        combined_df, replace(FAST_SETTINGS, penalties=strong_penalties)
    )
    models = als.fit_many(
        combined_df,
        FAST_SETTINGS,
        [FitSpec(strong_penalties), FitSpec(Regularization(), left_out=1)],
    )
    assert_same_model(models[0], full_model)
    assert_same_model(models[1], brief_model)
    errors = read_usable_as_pandas(odd_dir).rating - predict(
        brief_model, read_usable_as_pandas(odd_dir)
    )
    sum_squared_errors = to_sorted_pandas(
        models.users.where("fit_no = 1")
    ).squares.sum()
    assert sum_squared_errors == pytest.approx(np.square(errors).sum(), 1e-4)


def test_user_and_movie_factors_minimize_loss_with_separate_penalties(spark, odd_dir):
    ratings = read_usable_as_pandas(odd_dir)
    penalties = Regularization(0.1, 0.05, 0.2, 0.3)
    settings = replace(FAST_SETTINGS, penalties=penalties)
    previous_model = als.fit_factors(
        read_usable_ratings(spark, odd_dir), replace(settings, iterations=1)
    )
    users, movies = collect_factor_matrices(
        als.fit_factors(read_usable_ratings(spark, odd_dir), settings)
    )
    assert (users == 0).any(axis=None)
    for side, solved, other_key, fixed in (
        ("movie", movies, "user_id", collect_factor_matrices(previous_model)[0]),
        ("user", users, "movie_id", movies),
    ):
        l1_penalty, l2_penalty = penalties.of(side)
        for entity_id, rows in ratings.groupby(f"{side}_id"):
            design = fixed.loc[rows[other_key]].to_numpy()
            solution = solved.loc[entity_id].to_numpy()
            gradient = 2 * design.T @ (design @ solution - rows.rating) / len(rows)
            gradient += 2 * l2_penalty * solution
            slack = np.where(solution == 0, l1_penalty, 0)
            assert (abs(gradient + l1_penalty * np.sign(solution)) < slack + 1e-3).all()


def test_l1_solver_converges_on_nearly_collinear_vectors_or_raises(monkeypatch):
    rng = np.random.default_rng(0)
    design = 1 + rng.normal(0, 0.03, (500, 30, 10))
    ratings = rng.uniform(1, 5, (500, 30, 1))
    augmented = np.concatenate([design, ratings], axis=2)
    gram_sums = np.column_stack(
        [(augmented.mT @ augmented)[:, *np.triu_indices(11)], np.full(500, 30)]
    )
    solution = least_squares.solve(gram_sums, 10, 0.1, 0.001).astype(float)
    gradient = (design.mT @ (design @ solution[:, :, None] - ratings))[
        :, :, 0
    ] / 15 + 0.002 * solution
    assert (
        abs(gradient + 0.1 * np.sign(solution)) < 0.1 * (solution == 0) + 1e-5
    ).all()
    monkeypatch.setattr(least_squares, "MAX_SWEEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        least_squares.solve(gram_sums, 10, 0.1, 0.001)


def test_settings_reject_zero_ridge_penalty():
    with pytest.raises(ValueError, match="positive"):
        FactorSettings(penalties=Regularization.ridge(0))


@parametrize_data_dirs("sample", "odd", "empty")
def test_every_id_gets_ten_finite_factors(spark, data_dir, model_dirs):
    fitted = to_sorted_pandas(
        factors.fit_factors(spark, data_dir, model_dirs[data_dir])
    )
    for entity in ("user", "movie"):
        counts = fitted[fitted.entity == entity].set_index("entity_id").n_ratings
        assert (
            counts.to_dict()
            == read_usable_as_pandas(data_dir)[f"{entity}_id"].value_counts().to_dict()
        )
    assert all(
        np.isfinite(vector).sum() == len(vector) == 10 for vector in fitted.factors
    )


@parametrize_data_dirs("sample", "odd")
def test_predictions_are_dot_products_of_saved_factors(spark, data_dir, model_dirs):
    rows = to_sorted_pandas(
        factors.predict_factors(spark, data_dir, model_dirs[data_dir])
    )
    rows_with_ids = rows.dropna(subset=["user_id", "movie_id"])
    model = FactorModel.load(spark, f"{model_dirs[data_dir]}/model")
    np.testing.assert_allclose(
        rows.prediction, predict(model, rows_with_ids).reindex(rows.index)
    )


def test_factor_model_outperforms_bias_model_on_held_out_ratings(
    spark, sample_dir, model_dirs
):
    ratings = read_usable_as_pandas(sample_dir)
    probes = read_usable_as_pandas(sample_dir, "probe_ratings")
    predicted = to_sorted_pandas(
        factors.predict_factors(spark, sample_dir, model_dirs[sample_dir])
    ).dropna()
    bias_rmse = root_mean_square(
        (probes.rating - predict_with_biases(ratings, probes, 5)).dropna()
    )
    assert root_mean_square(predicted.rating - predicted.prediction) < 0.9 * bias_rmse


def test_factor_model_rmse_matches_reference_als(spark, sample_dir, model_dirs):
    rows = to_sorted_pandas(
        factors.predict_factors(spark, sample_dir, model_dirs[sample_dir]).dropna()
    )
    users, movies = brute_force.fit_als(
        read_usable_as_pandas(sample_dir), iterations=15
    )
    reference_predictions = (
        users.loc[rows.user_id].to_numpy() * movies.loc[rows.movie_id].to_numpy()
    ).sum(axis=1)
    expected = root_mean_square(rows.rating - reference_predictions)
    assert root_mean_square(rows.rating - rows.prediction) == pytest.approx(
        expected, rel=0.01
    )


@parametrize_data_dirs("sample", "odd")
def test_recommendations_are_top_scoring_unrated_movies(spark, data_dir, model_dirs):
    result = factors.recommend_by_factors(spark, data_dir, model_dirs[data_dir])
    model = FactorModel.load(spark, f"{model_dirs[data_dir]}/model")
    assert_best_matches(
        result, compute_unrated_scores(model, read_usable_as_pandas(data_dir))
    )


def test_recommendations_are_merged_across_movie_blocks(
    spark, odd_dir, brief_model, monkeypatch
):
    monkeypatch.setattr(retrieval, "MAX_ITEMS_PER_BLOCK", 6)
    result = retrieval.recommend_by_factors(
        brief_model, read_usable_ratings(spark, odd_dir)
    )
    assert_best_matches(
        result, compute_unrated_scores(brief_model, read_usable_as_pandas(odd_dir))
    )


@parametrize_data_dirs("sample", "odd")
def test_similar_movies_have_highest_cosine_similarity(spark, data_dir, model_dirs):
    result = factors.similar_movies_by_factors(spark, data_dir, model_dirs[data_dir])
    _, movies = collect_factor_matrices(
        FactorModel.load(spark, f"{model_dirs[data_dir]}/model")
    )
    normalized = movies.div(np.linalg.norm(movies, axis=1), axis=0)
    assert_best_matches(
        result, (normalized @ normalized.T).mask(np.eye(len(normalized), dtype=bool))
    )


def test_zero_vector_has_zero_similarity(spark):
    movies = spark.range(3).selectExpr(
        "id AS movie_id", "array(float(id), 0F) AS factors"
    )
    similar = retrieval.similar_movies_by_factors(
        FactorModel(FAST_SETTINGS, movies, movies), k=1
    )
    assert sorted(similar.collect()) == [(0, 1, 1, 0.0), (1, 1, 2, 1.0), (2, 1, 1, 1.0)]


def test_fold_in_deduplicates_overlapping_batches_and_preserves_existing_factors(
    spark, odd_dir, output
):
    factors.fit_factors(spark, odd_dir, output.path)
    users, movies = collect_factor_matrices(
        FactorModel.load(spark, f"{output.path}/model")
    )
    recommendations = to_multiset(
        factors.recommend_by_factors(spark, odd_dir, output.path)
    )
    events = read_usable_as_pandas(odd_dir, "rating_feed").drop_duplicates("event_id")
    events = events[
        ~events.user_id.isin(users.index) & events.movie_id.isin(movies.index)
    ]
    store = FoldedInUsers(output / "model")
    for batch_filter in ("event_id > 100", "event_id BETWEEN -200 AND 300"):
        store.add(
            read_usable_ratings(spark, odd_dir, "rating_feed").where(batch_filter)
        )
    for _ in range(2):
        new_users = to_sorted_pandas(
            factors.fold_in_new_users(spark, odd_dir, output.path), "user_id"
        )
        assert new_users.user_id.tolist() == [800, 801]
        for user_id, n_events, vector in new_users.itertuples(index=False):
            user_events = events[events.user_id == user_id]
            expected = ridge(
                movies.loc[user_events.movie_id].to_numpy(),
                user_events.rating.to_numpy(),
                0.1,
            )
            assert n_events == len(user_events)
            np.testing.assert_allclose(vector, expected, atol=1e-5)
    users_after, movies_after = collect_factor_matrices(
        FactorModel.load(spark, f"{output.path}/model")
    )
    pd.testing.assert_frame_equal(users_after, users)
    pd.testing.assert_frame_equal(movies_after, movies)
    assert (
        to_multiset(factors.recommend_by_factors(spark, odd_dir, output.path))
        == recommendations
    )

    extended = store.extended_model()
    pd.testing.assert_frame_equal(
        collect_factor_matrices(extended)[0].drop([800, 801]), users
    )
    all_ratings = als.union_as_parts(
        read_usable_ratings(spark, odd_dir), store.events()
    )
    result = retrieval.recommend_by_factors(extended, all_ratings)
    assert_best_matches(
        result, compute_unrated_scores(extended, to_sorted_pandas(all_ratings))
    )


def test_registry_promotes_model_with_lowest_rmse_on_recent_holdout(
    spark, odd_dir, output, monkeypatch
):
    def interrupt_save(*_):
        raise InterruptedError

    registry = ModelRegistry(output)
    tables = [
        read_usable_ratings(spark, odd_dir, name) for name in ("ratings", "rating_feed")
    ]
    decision = to_sorted_pandas(
        registry.challenge(*tables, FAST_SETTINGS, trial_days=2), "model"
    )
    ratings = read_usable_as_pandas(odd_dir)
    events = read_usable_as_pandas(odd_dir, "rating_feed").drop_duplicates("event_id")
    holdout = events[
        events.logged_at >= events.logged_at.max().normalize() - timedelta(days=1)
    ]
    versions = output / "versions"
    models = [
        FactorModel.load(spark, (versions / name).path) for name in decision.version
    ]
    errors = pd.concat(
        [holdout.rating - predict(model, holdout) for model in models], axis=1
    )
    assert decision.n_fit.tolist() == [
        len(ratings),
        len(ratings) + len(events) - len(holdout),
    ]
    assert decision.n_trial.tolist() == [len(holdout)] * 2
    assert decision.n_covered.tolist() == errors.count().tolist()
    assert decision.n_compared.tolist() == [len(errors.dropna())] * 2
    assert decision.rmse.tolist() == pytest.approx(
        errors.dropna().apply(root_mean_square).tolist()
    )
    assert (
        decision.in_service.tolist() == (decision.rmse == decision.rmse.min()).tolist()
    )

    monkeypatch.setattr(FactorModel, "save", interrupt_save)
    assert to_multiset(
        registry.challenge(*tables, FAST_SETTINGS, trial_days=2)
    ) == to_multiset(decision)
    with pytest.raises(InterruptedError):
        registry.challenge(*tables, FAST_SETTINGS, trial_days=1)
    assert versions.names() == decision.version.tolist()
    assert_same_model(registry.in_service(), models[decision.rmse.idxmin()])


def test_ranking_metrics_match_saved_recommendations(spark, odd_dir, output):
    metrics = factors.evaluate_top_lists(spark, odd_dir, output.path).collect()
    ratings = read_usable_as_pandas(odd_dir)
    probes = read_usable_as_pandas(odd_dir, "probe_ratings")
    rated = ratings.groupby("user_id").movie_id.agg(set)
    key_cols = ["user_id", "movie_id"]
    positives = (
        probes[is_warm(probes, ratings) & (probes.rating >= 4)]
        .groupby("user_id")
        .movie_id
    )
    relevant = {
        user: unseen
        for user, movies in positives
        if (unseen := set(movies) - rated[user])
    }
    assert sorted(row.method for row in metrics) == ["bias", "factors", "popular"]
    for method, *actual in metrics:
        recommendations = to_sorted_pandas(output.read(f"lists/{method}"), "rank_no")
        rank = recommendations.set_index(key_cols).rank_no.to_dict()
        hits = {
            u: np.array([rank[u, m] for m in relevant[u] if (u, m) in rank])
            for u in relevant
        }
        ideal_dcg = {
            u: (1 / np.log2(np.arange(min(10, len(relevant[u]))) + 2)).sum()
            for u in relevant
        }
        assert actual == pytest.approx(
            [
                len(relevant),
                sum(map(len, hits.values())),
                np.mean([len(hits[u]) / 10 for u in relevant]),
                np.mean([len(hits[u]) / len(relevant[u]) for u in relevant]),
                np.mean(
                    [(1 / np.log2(hits[u] + 1)).sum() / ideal_dcg[u] for u in relevant]
                ),
                recommendations.movie_id.nunique() / ratings.movie_id.nunique(),
            ]
        )
    by_popularity = brute_force.get_top_ids(ratings, "movie_id", k=len(ratings))
    popular = (
        to_sorted_pandas(output.read("lists/popular"), "rank_no")
        .groupby("user_id")
        .movie_id.agg(list)
    )
    assert popular.to_dict() == {
        user: [m for m in by_popularity if m not in seen][:10]
        for user, seen in rated.items()
    }


@parametrize_data_dirs("sample", "odd")
def test_final_curve_iteration_matches_saved_model(spark, data_dir, output):
    curve = to_sorted_pandas(
        factors.factor_training_curve(spark, data_dir, output.path), "iteration"
    )
    model = FactorModel.load(spark, f"{output.path}/model")
    last = curve.iloc[-1]
    assert curve.iteration.tolist() == list(range(1, 21))
    for table, n_rows, rmse in (
        ("ratings", last.n_train, last.train_rmse),
        ("probe_ratings", last.n_scored, last.probe_rmse),
    ):
        rows = read_usable_as_pandas(data_dir, table)
        errors = (rows.rating - predict(model, rows)).dropna()
        assert (n_rows, rmse) == (
            len(errors),
            pytest.approx(root_mean_square(errors), 1e-7),
        )
    assert last.train_rmse < min(curve.train_rmse[0], last.probe_rmse)


@parametrize_data_dirs("sample", "odd")
def test_tuning_rmse_matches_saved_predictions(spark, data_dir, sample_dir, output):
    cv_results = to_sorted_pandas(
        factors.tune_factors(spark, data_dir, output.path), "l2_penalty", "fold"
    )
    folds = to_sorted_pandas(output.read("folds"))
    predictions = to_sorted_pandas(output.read("predictions"))
    assert len(cv_results) == 10
    for (
        l2_penalty,
        fold,
        n_scored,
        fold_rmse,
        cv_rmse,
        is_best,
    ) in cv_results.itertuples(index=False):
        rows = predictions[
            (predictions.l2_penalty == l2_penalty) & (predictions.fold == fold)
        ]
        assert to_multiset(rows[folds.columns]) == to_multiset(
            folds[folds.fold == fold]
        )
        assert (
            rows.prediction.notna() == is_warm(rows, folds[folds.fold != fold])
        ).all()
        residuals = (rows.rating - rows.prediction).dropna()
        assert (n_scored, fold_rmse) == (
            len(residuals),
            pytest.approx(root_mean_square(residuals)),
        )
        assert cv_rmse == pytest.approx(
            cv_results.rmse[cv_results.l2_penalty == l2_penalty].mean()
        )
        assert is_best == (cv_rmse == cv_results.cv_rmse.min())
    assert (
        data_dir != sample_dir or cv_results.cv_rmse.min() < 0.75 * folds.rating.std()
    )


@parametrize_data_dirs("sample", "odd")
def test_hybrid_model_scores_every_probe_and_outperforms_bias_baseline(
    spark, data_dir, output
):
    result = to_sorted_pandas(
        factors.predict_bias_plus_factors(spark, data_dir, output.path)
    )
    assert result.notna().all(axis=None)
    model = HybridModel.load(spark, f"{output.path}/model")
    rows = result.merge(read_usable_as_pandas(data_dir, "probe_ratings"))
    baseline = model.bias.mu + sum(
        rows[key].map(to_sorted_pandas(table).set_index(key).effect).fillna(0)
        for key, table in (
            ("user_id", model.bias.users),
            ("movie_id", model.bias.movies),
        )
    )
    np.testing.assert_allclose(rows.base_prediction, baseline)
    np.testing.assert_allclose(
        rows.prediction, baseline + predict(model.factors, rows).fillna(0)
    )
    baseline_rmse = root_mean_square(rows.rating - baseline)
    assert root_mean_square(rows.rating - rows.prediction) < 0.9 * baseline_rmse


def test_user_embeddings_preserve_predicted_rating_distances(brief_model):
    users, movies = collect_factor_matrices(brief_model)
    predicted = (users @ movies.T).to_numpy()
    embeddings = np.stack(
        to_sorted_pandas(hierarchy.embed_users(brief_model), "user_id").vector
    )
    expected = np.sqrt(np.square(predicted - predicted[0]).mean(axis=1))
    np.testing.assert_allclose(
        np.linalg.norm(embeddings - embeddings[0], axis=1), expected
    )


def assert_full_tree(leaves, merges):
    assert leaves.path.nunique() == len(leaves) == len(merges) + 1
    assert sum(0.5 ** len(path) for path in leaves.path) == 1
    prefixes = pd.Series(path[:end] for path in leaves.path for end in range(len(path)))
    assert (
        merges.set_index("path").n_users.to_dict() == prefixes.value_counts().to_dict()
    )
    heights = merges.set_index("path").height[leaves.path.str[:-1]]
    assert leaves.join_height.tolist() == heights.tolist()


def collect_hierarchy(spark, points, cluster_size):
    users = create_small_dataframe(
        spark, enumerate(points.tolist()), "user_id bigint, vector array<double>"
    )
    leaves, merges = hierarchy.build_user_hierarchy(users, cluster_size)
    return to_sorted_pandas(leaves, "user_id"), to_sorted_pandas(merges)


@parametrize_data_dirs("sample", "odd")
def test_hierarchy_is_full_binary_tree_over_all_users(spark, data_dir, output):
    leaves = to_sorted_pandas(
        factors.cluster_all_users(spark, data_dir, output.path), "user_id"
    )
    assert leaves.user_id.tolist() == sorted(
        set(read_usable_as_pandas(data_dir).user_id)
    )
    assert_full_tree(leaves, to_sorted_pandas(output.read("hierarchy/merges")))


def test_single_task_cluster_matches_exact_ward_linkage(spark):
    points = np.random.default_rng(0).normal(size=(30, 3))
    leaves, merges = collect_hierarchy(spark, points, cluster_size=30)
    actual_heights = {
        frozenset(leaves.user_id[leaves.path.str.startswith(path)]): height
        for path, height in zip(merges.path, merges.height, strict=True)
    }
    assert actual_heights == pytest.approx(brute_force.compute_ward_heights(points))


def test_hierarchy_recovers_nested_clusters_and_splits_identical_points_evenly(spark):
    group = np.arange(3_000) % 6
    centres = np.array([[0, 0], [0, 0], [0, 1], [0, 1], [10, 0], [10, 1]])[group]
    noise = np.random.default_rng(0).normal(0, 0.02, centres.shape) * (
        group[:, None] > 1
    )
    leaves, merges = collect_hierarchy(spark, centres + noise, cluster_size=60)
    assert_full_tree(leaves, merges)
    assert len(set(zip(leaves.path.str[:1], centres[:, 0], strict=True))) == 2
    assert len(set(zip(leaves.path.str[:2], *centres.T, strict=True))) == 4
    assert leaves.path.str[:2].nunique() == 4
    assert leaves.path.str.len().max() < 25


def test_root_split_separates_users_with_opposite_preferences(spark):
    ratings = (
        spark.range(1_200)
        .where("hash(id) % 3 != 0")
        .selectExpr(
            "id DIV 30 AS user_id",
            "id % 30 AS movie_id",
            "if((id DIV 30 + id) % 2 = 0, 4.5D, 1.5D) + hash(id, 1) % 2 / 2 AS rating",
        )
    )
    model = als.fit_factors(ratings, replace(FAST_SETTINGS, iterations=5))
    leaves = to_sorted_pandas(
        hierarchy.build_user_hierarchy(hierarchy.embed_users(model), cluster_size=20)[0]
    )
    root_branches = leaves.groupby(leaves.user_id % 2).path.agg(
        lambda paths: {path[0] for path in paths}
    )
    assert sorted(map(sorted, root_branches)) == [["0"], ["1"]]


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (factors.recommend_by_factors, 0),
        (factors.fold_in_new_users, 0),
        (factors.cluster_all_users, 0),
        (factors.factor_training_curve, 20),
        (factors.search_factor_penalties, 16),
        (factors.promote_factor_model, 2),
        (factors.evaluate_top_lists, 3),
    ],
)
def test_queries_handle_empty_ratings(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
