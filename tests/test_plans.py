"""Tests that query plans keep work distributed across partitions."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from starsift.models import bias_tuning
from starsift.plans import joins, skew
from starsift.plans.concurrency import run_concurrently
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import (
    explode_range,
    with_global_row_number,
    with_running_total,
)
from starsift.plans.scratch import materialize, release, get_checkpoint_dir
from starsift.plans.sessions import AQE_DISABLED, rebind_to_session, clone_session
from starsift.queries import bias, ingest, profiles
from starsift.sources import files
from tests.support import (
    to_multiset,
    get_final_plan,
    to_sorted_pandas,
    session_settings,
)


@pytest.fixture
def all_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def many_partitions(spark, all_partitions):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000, numPartitions=16).selectExpr(key_expr)


def compute_max_partition_share(df):
    sizes = to_sorted_pandas(
        df.select(spark_partition_id().alias("task"), "*")
    ).task.value_counts()
    return sizes.max() / sizes.sum()


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert to_multiset(lookup_join(skewed, lookup_df, "key", how=how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
def test_lookup_join_distributes_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert compute_max_partition_share(skewed.join(lookup_df, "key", "left")) > 0.33
    joined_df = lookup_join(skewed, lookup_df, "key")
    assert compute_max_partition_share(joined_df) < 0.16
    assert "Broadcast" not in get_final_plan(joined_df)


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
def test_lookup_join_distributes_hot_key_from_single_input_partition(spark):
    df = spark.range(9_000, numPartitions=1).selectExpr(
        "0L AS user_id", "id AS movie_id"
    )
    assert (
        compute_max_partition_share(
            lookup_join(df, spark.range(5).toDF("user_id"), "user_id")
        )
        < 0.16
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_repartition_colocates_regular_keys_and_distributes_hot_keys(
    skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_GATHER_BYTES", 0)
    repartitioned_df = skew.repartition_with_hot_key_salting(skewed, "key")
    assert to_multiset(repartitioned_df) == to_multiset(skewed)
    assert compute_max_partition_share(repartitioned_df) < 0.16
    key_partitions = to_sorted_pandas(
        repartitioned_df.select("key", spark_partition_id().alias("task"))
    )
    assert key_partitions.groupby("key").task.nunique().median() == 1


@pytest.mark.usefixtures("all_partitions")
def test_running_totals_and_row_numbers_span_partitions(spark):
    df = spark.range(2_000).selectExpr("xxhash64(id) AS key", "id % 7 AS weight")
    totals = to_sorted_pandas(
        with_running_total(df, ["key"], col("weight"), "upto"), "key"
    )
    assert totals.upto.tolist() == totals.weight.cumsum().tolist()
    numbered_df = with_global_row_number(df, [desc("key")], "place")
    assert to_sorted_pandas(numbered_df, "key").place.tolist() == list(
        range(2_000, 0, -1)
    )
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_explode_range_distributes_large_range_across_partitions(spark):
    counts_df = spark.range(1).selectExpr(
        "explode(array(1L, 1024L, 1025L, 50001L)) AS n"
    )
    exploded_df = explode_range(counts_df, "n", "number")
    for n, numbers in to_sorted_pandas(exploded_df, "number").groupby("n").number:
        assert np.array_equal(numbers, np.arange(1, n + 1))
    assert compute_max_partition_share(exploded_df) < 0.55


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    scratch_df = materialize(spark.range(3))
    path, *_ = scratch_df.inputFiles()
    release(external_df, scratch_df)
    assert external_df.count() == 3
    assert not files.exists(spark, path)


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_detection_runs_no_joins(spark, odd_dir, monkeypatch):
    sampled_plans = []

    def record_plan(df, keys):
        sampled_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return skew.salt_count(df, keys)

    monkeypatch.setattr(joins, "salt_count", record_plan)
    for query in (bias.predict_regularized, bias.cross_validate_lambda):
        query(spark, odd_dir)
    assert sampled_plans
    assert not any("Join" in plan for plan in sampled_plans)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", [bias.cross_validate_lambda, bias.yearly_backtest])
def test_ratings_are_exploded_per_fit_only_after_their_last_shuffle(
    spark, odd_dir, query, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(skew, "MIN_GATHER_BYTES", 0)
    monkeypatch.setattr(
        bias_tuning,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    query(spark, odd_dir)
    plan_above_explode = get_final_plan(materialized_dfs[-1]).split(
        "Generate inline(fits"
    )[0]
    assert "partial_count" in plan_above_explode.rsplit("Exchange", 1)[1]


def test_shuffle_hash_hint_requires_build_side_to_fit_in_task_memory(spark):
    for size_per_task, is_hinted in ((2**10, True), (2**30, False)):
        plan = (
            joins.hint_shuffle_hash_if_fits(spark.range(3), size_per_task)
            ._jdf.queryExecution()
            .analyzed()
        )
        assert ("shuffle_hash" in plan.toString()) == is_hinted


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_final_plan(profiles.rating_profiles(spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    assert "rated_at" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 20, Partial" in get_final_plan(
        profiles.most_active(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query", [ingest.read_ratings, ingest.enrich_ratings, bias.predict_regularized]
)
def test_row_wise_queries_do_not_shuffle(spark, tiny_dir, query):
    assert "ShuffleQueryStage" not in get_final_plan(query(spark, tiny_dir))


def test_cloned_session_inherits_parent_config_without_modifying_it(spark):
    counts_df = spark.range(100).groupBy(col("id") % 50).count()
    for n_partitions in (3, 7):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            rebound_df = rebind_to_session(
                clone_session(spark, AQE_DISABLED), counts_df
            )
        assert (
            len(set(rebound_df.select(spark_partition_id()).collect())) == n_partitions
        )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.catalog.listTables("global_temp") == []
