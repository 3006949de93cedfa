"""Tests for bucketed tables and the ratings store bucketed by user."""

from pathlib import Path

import pytest
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from starsift.jobs.user_store import UserStore
from starsift.models.bias import fit_regularized
from starsift.models.bias_tuning import sweep_penalty
from starsift.models.factors import FactorModel, FactorSettings
from starsift.queries import bias
from starsift.sources.buckets import read_bucketed_table, write_bucketed_table
from starsift.sources.output import OutputFolder
from starsift.sources.tables import read_usable_ratings
from tests.datasets import GUEST_USER_ID
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_final_plan,
    to_sorted_pandas,
    root_mean_square,
)


def create_user_store(folder, data_dir, fit_fn=fit_regularized):
    spark = folder.spark
    ratings_df, probes_df = (
        read_usable_ratings(spark, data_dir, name)
        for name in ("ratings", "probe_ratings")
    )
    return UserStore(folder).create(
        lambda: fit_fn(ratings_df), ratings=ratings_df, probes=probes_df
    )


@pytest.fixture(scope="module")
def store(spark, odd_dir, tmp_path_factory):
    return create_user_store(
        OutputFolder(spark, str(tmp_path_factory.mktemp("store"))), odd_dir
    )


def test_bucketing_persists_across_sessions_without_catalog_entries(spark, tmp_path):
    path = str(tmp_path / "it's 100% odd")
    df = spark.range(100).selectExpr("id % 9 AS key", "id")
    write_bucketed_table(df, path, ["key"], 3)
    reloaded_df = read_bucketed_table(spark.newSession(), path)
    assert to_multiset(reloaded_df) == to_multiset(df)
    assert "Exchange" not in get_final_plan(reloaded_df.groupBy("key").count())
    assert len(list(Path(path).glob("*.parquet"))) == 3
    assert spark.catalog.listTables() == []
    with pytest.raises(FileExistsError):
        write_bucketed_table(df, path, ["key"], 3)


@pytest.mark.parametrize("name", ["ratings", "probes"])
def test_user_effects_join_avoids_shuffle_with_broadcast_disabled(
    store, name, without_broadcasts
):
    plan = get_final_plan(store.with_user_effects(name))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_scorecards_shuffle_only_partial_aggregates_of_salted_users(store):
    plan = get_final_plan(store.scorecards("ratings", "probes"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_user_is_salted_even_with_identical_rows(spark, output):
    ratings_df = spark.range(30_000, numPartitions=40).selectExpr(
        f"if(id % 3 = 0, {GUEST_USER_ID}, id) AS user_id",
        "1L AS movie_id",
        "4D AS rating",
    )
    store = UserStore(output).create(
        lambda: fit_regularized(ratings_df), ratings=ratings_df
    )
    rows = to_sorted_pandas(
        store.predict("ratings").withColumn("task", spark_partition_id())
    )
    assert len(rows.dropna()) == 30_000
    assert ((rows.slice > 0) == (rows.user_id == GUEST_USER_ID)).all()
    assert (
        rows.task[rows.user_id == GUEST_USER_ID].value_counts(normalize=True).max()
        < 0.5
    )


def test_added_table_predictions_match_model(spark, odd_dir, store, small_or_large):
    feed_df = read_usable_ratings(spark, odd_dir, "rating_feed")
    reopened_store = UserStore(store.folder)
    reopened_store.add("feed", feed_df)
    expected_df = fit_regularized(read_usable_ratings(spark, odd_dir)).predict(feed_df)
    assert_same_rows(
        reopened_store.predict("feed").select(*expected_df.columns),
        expected_df.toArrow(),
    )
    with pytest.raises(ValueError, match="new output folder"):
        reopened_store.add("feed", feed_df.where("rating > 2"))


def test_aggregated_scorecards_match_overall_rmse(spark, odd_dir, store):
    scorecards = to_sorted_pandas(store.scorecards("ratings", "probes"))
    overall_rmse = (
        to_sorted_pandas(bias.prediction_rmse(spark, odd_dir)).set_index("scope").rmse
    )
    for scope, user_rmse, counts in (
        ("train", scorecards.train_rmse, scorecards.n_ratings),
        ("warm_probes", scorecards.probe_rmse, scorecards.n_scored),
    ):
        assert (user_rmse**2 * counts).sum() / counts.sum() == pytest.approx(
            overall_rmse[scope] ** 2
        )


def test_create_resumes_after_interruption_and_is_idempotent(
    odd_dir, uniform_dir, store, output
):
    def failing_fit(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        create_user_store(output, odd_dir, failing_fit)
    with pytest.raises(ValueError, match="new output folder"):
        create_user_store(output, uniform_dir)
    scorecards_df = create_user_store(output, odd_dir).scorecards("ratings", "probes")
    assert_same_rows(scorecards_df, store.scorecards("ratings", "probes").toArrow())
    written_paths = set(Path(output.path).rglob("*"))
    create_user_store(output, odd_dir, failing_fit)
    assert set(Path(output.path).rglob("*")) == written_paths


def test_penalty_sweep_avoids_shuffle_by_user(store):
    plan = get_final_plan(store.sweep_penalty("ratings", "probes", [5.0, 0.0, 5.0]))
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_tuned_store_rmse_matches_best_sweep_result(spark, odd_dir, output):
    best_result = (
        bias.stored_lambda_sweep(spark, odd_dir, output.path).where("is_best").first()
    )
    scored = to_sorted_pandas(
        UserStore(output).predict("probes").where("prediction IS NOT NULL")
    )
    assert output.read("model/overall").first().penalty == best_result.penalty
    assert len(scored) == best_result.n_scored
    assert root_mean_square(scored.rating - scored.prediction) == pytest.approx(
        best_result.rmse
    )


@pytest.fixture(scope="module")
def surge(spark, tmp_path_factory):
    """Build a store, then add a larger table whose hot keys are the guest, user 7 and new user -1."""
    common_exprs = ("id % 11 AS movie_id", "double(id % 9) / 2 + 1 AS rating")
    history_df = spark.range(3_000).selectExpr(
        f"if(id % 10 = 0, {GUEST_USER_ID}, id % 300) AS user_id", *common_exprs
    )
    user_expr = f"CASE id % 4 WHEN 0 THEN {GUEST_USER_ID} WHEN 1 THEN 7 WHEN 2 THEN -1 ELSE id % 401 END"
    later_df = spark.range(24_000, numPartitions=8).selectExpr(
        f"{user_expr} AS user_id", *common_exprs
    )
    model = fit_regularized(history_df)
    store = UserStore(OutputFolder(spark, str(tmp_path_factory.mktemp("surge"))))
    store.create(lambda: model, history=history_df).add("later", later_df)
    return store, model, history_df, later_df


def test_new_hot_users_are_salted_in_added_table(surge, small_or_large):
    store, model, _, later_df = surge
    rows = to_sorted_pandas(store.table("later").withColumn("file", input_file_name()))
    assert ((rows.slice < 0) == rows.user_id.isin([GUEST_USER_ID, 7, -1])).all()
    for _, user_rows in rows[rows.slice < 0].groupby("user_id"):
        assert user_rows.file.value_counts(normalize=True).max() < 0.6
    expected_df = model.predict(later_df)
    assert_same_rows(
        store.predict("later").select(*expected_df.columns), expected_df.toArrow()
    )


def test_new_hot_user_has_one_scorecard_and_predict_avoids_shuffle(surge):
    store, model, history_df, later_df = surge
    assert "Exchange hashpartitioning" not in get_final_plan(store.predict("later"))
    scorecards = to_sorted_pandas(store.scorecards("history", "later")).set_index(
        "user_id"
    )
    assert scorecards.index.is_unique
    for ratings_df, counts, user_rmse in (
        (history_df, scorecards.n_ratings, scorecards.train_rmse),
        (later_df, scorecards.n_probes, scorecards.probe_rmse),
    ):
        scored = to_sorted_pandas(model.predict(ratings_df))
        squared_errors = ((scored.rating - scored.prediction) ** 2).groupby(
            scored.user_id
        )
        assert counts[counts > 0].to_dict() == squared_errors.size().to_dict()
        expected = (squared_errors.mean() ** 0.5).dropna().to_dict()
        assert user_rmse.dropna().to_dict() == pytest.approx(expected)


@pytest.mark.parametrize("names", [("history", "later"), ("later", "history")])
def test_penalty_sweep_handles_new_hot_users_on_either_join_side(surge, names):
    store, _, history_df, later_df = surge
    dfs = map({"history": history_df, "later": later_df}.get, names)
    expected = sweep_penalty(*dfs, [0.0, 5.0]).toArrow()
    assert_same_rows(store.sweep_penalty(*names, [0.0, 5.0]), expected)


def test_stored_factors_match_model_predictions_and_join_without_shuffle(
    spark, odd_dir, store, without_broadcasts
):
    def make_factors_df(id_col):
        counts_df = (
            read_usable_ratings(spark, odd_dir)
            .groupBy(id_col)
            .agg(count("*").alias("n_ratings"))
        )
        return counts_df.selectExpr(
            "*", f"array(float({id_col} % 7), float({id_col} % 3) / 2) AS factors"
        )

    model = FactorModel(
        FactorSettings(rank=2), make_factors_df("user_id"), make_factors_df("movie_id")
    )
    store.add_factors(lambda: model)
    store.add_factors(lambda: pytest.fail("a stored model is not fitted again"))
    assert "Exchange" not in get_final_plan(store.with_user_factors("probes"))
    expected_df = model.predict(read_usable_ratings(spark, odd_dir, "probe_ratings"))
    actual_df = store.predict_by_factors("probes").select(*expected_df.columns)
    assert_same_rows(actual_df, expected_df.toArrow())
