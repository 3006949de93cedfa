"""Tests for ALS message volume and partition size when there are more blocks than cores."""

import pytest

from starsift.kernels import factor_blocks
from starsift.models import als
from starsift.models.factors import FactorSettings, FitSpec, Regularization
from tests.test_factors import assert_same_model

FAST_SETTINGS = FactorSettings(rank=3, iterations=1)


def make_skewed_ratings(spark, n_users):
    """Generate ten ratings per user across 40 popular movies and a few rarely rated ones."""
    return spark.range(10 * n_users).selectExpr(
        "id DIV 10 AS user_id",
        "if(id % 400 = 0, 100 + id % 7, pmod(hash(id), 40)) AS movie_id",
        "1D + pmod(hash(id, 1), 5) AS rating",
        "int(id % 3) AS part",
    )


def test_more_blocks_do_not_increase_message_bytes_or_change_models(spark, monkeypatch):
    original_exchange = als._exchange
    bytes_sent = []
    models = []

    def exchange_and_count_bytes(layout, messages, kernel, half):
        outgoing = original_exchange(layout, messages, kernel, half)
        if half.step < 2:
            bytes_sent[-1] += outgoing.selectExpr("sum(length(values))").first()[0]
        return outgoing

    monkeypatch.setattr(als, "_exchange", exchange_and_count_bytes)
    fits = [
        FitSpec(Regularization(), left_out=0),
        FitSpec(Regularization(0.1, 0.3, 0.1, 0.3), left_out=1),
    ]
    for ratings_per_block in (10**6, 250):
        monkeypatch.setattr(als, "RATINGS_PER_BLOCK", (1, ratings_per_block))
        bytes_sent.append(0)
        models.append(
            als.fit_many(make_skewed_ratings(spark, 1_000), FAST_SETTINGS, fits)
        )
    assert 0 < bytes_sent[1] <= bytes_sent[0]
    for fit_no in range(len(fits)):
        assert_same_model(models[1][fit_no], models[0][fit_no])


@pytest.mark.parametrize("n_ratings", [0, 10**7, 10**9, 10**12])
@pytest.mark.parametrize("n_ids", [0, 30_000, 400_000, 10**8])
def test_partition_size_is_bounded_at_any_scale(n_ratings, n_ids):
    n_blocks, n_partitions, n_fits = als.PartitionPlan.to_hold(
        n_ratings, n_ids, cores=12
    )
    assert n_ratings <= n_blocks * als.RATINGS_PER_BLOCK[1]
    assert n_blocks % n_partitions == 0 < n_fits
    assert n_blocks <= n_partitions * als.BLOCKS_PER_PARTITION
    assert n_blocks == n_partitions or n_ids * n_fits <= als.SUMS_PER_PARTITION


def test_rating_blocks_pack_metadata_into_three_bytes_per_cell(spark):
    no_hot_keys = spark.range(0).selectExpr("'user' AS entity", "id AS entity_id")
    blocks = als._build_rating_blocks(
        make_skewed_ratings(spark, 100), no_hot_keys, n_blocks=4
    )
    packed_size_expr = "length(sources) + length(n_ratings) + length(part)"
    n_cells, n_bytes, n_variances = blocks.selectExpr(
        "sum(size(rating))", f"sum({packed_size_expr})", "sum(size(variance))"
    ).first()
    cell_counts = (
        make_skewed_ratings(spark, 100).groupBy("user_id", "movie_id", "part").count()
    )
    assert n_bytes == 3 * n_cells
    assert n_variances == 2 * cell_counts.filter("count > 1").count()


def test_concurrent_fits_send_fewer_bytes_per_fit_without_changing_models(
    spark, monkeypatch
):
    original_exchange, bytes_sent = als._exchange, []

    def exchange_and_count_bytes(layout, messages, kernel, half):
        outgoing = original_exchange(layout, messages, kernel, half)
        if half.step == 1:
            bytes_sent.append(outgoing.selectExpr("sum(length(values))").first()[0])
        return outgoing

    monkeypatch.setattr(als, "_exchange", exchange_and_count_bytes)
    monkeypatch.setattr(als, "RATINGS_PER_BLOCK", (1, 1_250))
    fits = [
        FitSpec(Regularization.ridge(l2), part) for l2 in (0.1, 0.3) for part in (0, 1)
    ]
    single, concurrent = (
        als.fit_many(make_skewed_ratings(spark, 1_000), FAST_SETTINGS, specs)
        for specs in (fits[1:2], fits)
    )
    assert sum(bytes_sent[1:]) / len(fits) < bytes_sent[0] / 2
    assert_same_model(concurrent[1], single[0])


@pytest.mark.parametrize("n_ratings", [10**7, 10**8, 10**10])
@pytest.mark.parametrize("n_fits", [2, 10, 80])
def test_concurrent_fits_use_all_cores_with_bounded_partitions(n_ratings, n_fits):
    n_blocks, n_partitions, fits_per_group = als.PartitionPlan.to_hold(
        n_ratings, 30_000, 12, n_fits
    )
    assert n_ratings <= n_blocks * als.RATINGS_PER_BLOCK[1]
    assert n_blocks <= n_partitions * als.BLOCKS_PER_PARTITION
    assert 30_000 * fits_per_group <= als.SUMS_PER_PARTITION
    assert n_partitions * n_fits / fits_per_group >= 12


@pytest.mark.parametrize(
    "noise", ["0", "hash(user_id, movie_id) / 1E10"], ids=["stars", "fine"]
)
def test_partitioning_preserves_ratings_and_dictionary_encodes_discrete_values(
    spark, noise
):
    no_hot_keys = spark.range(0).selectExpr("'user' AS entity", "id AS entity_id")
    ratings = make_skewed_ratings(spark, 400).selectExpr(
        "* EXCEPT (rating)", f"rating + {noise} AS rating"
    )
    blocks = als._build_rating_blocks(ratings, no_hot_keys, n_blocks=1)
    original, partitioned = (
        table.filter("rating IS NOT NULL").orderBy("side", "ids").toArrow()
        for table in (blocks, als._assign_partitions(blocks, 1))
    )
    max_array_length = max(map(len, partitioned["rating"].to_pylist()))
    assert (max_array_length < 50) == (noise == "0")
    pull_layouts = (
        factor_blocks._group_layout_by_role(table)["pull"]
        for table in (original, partitioned)
    )
    for before, after in zip(*pull_layouts, strict=True):
        assert before["rating"].tolist() == after["rating"].tolist()
