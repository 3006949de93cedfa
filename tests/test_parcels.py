"""Tests for packing ratings and shuffling them to ALS blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starsift.kernels import factor_blocks
from starsift.models import als
from starsift.models.factors import FitSpec, Regularization
from tests.support import to_sorted_pandas, get_shuffle_schemas
from tests.test_factors import predict
from tests.test_lanes import FAST_SETTINGS, make_skewed_ratings


def test_ratings_are_shuffled_to_blocks_as_packed_batches(spark):
    hot_keys = spark.range(5).selectExpr("'movie' AS entity", "id AS entity_id")
    layout = als._build_rating_blocks(
        make_skewed_ratings(spark, 100), hot_keys, n_blocks=4
    )
    shuffle_schemas = get_shuffle_schemas([layout._jdf.queryExecution().executedPlan()])
    block_schemas = [schema for schema in shuffle_schemas if "block" in schema]
    assert block_schemas == [{"block": "int", "side": "string", "cells": "binary"}]


@pytest.mark.parametrize("heavy", [0, 10**6], ids=["heavy", "ordinary"])
def test_duplicates_across_packed_batches_preserve_count_and_variance(
    spark, heavy, monkeypatch
):
    monkeypatch.setattr(als, "HEAVY_RATINGS_PER_BLOCK", heavy)
    monkeypatch.setattr(factor_blocks, "CELLS_PACKED_AT_ONCE", 1)
    ratings = spark.range(24_000, numPartitions=2).selectExpr(
        f"if(id % 3 = 0, {-(2**62)}, id % 7) AS user_id",
        f"if(id % 2 = 0, {2**63 - 1}, id % 11) AS movie_id",
        "1D + pmod(hash(id), 9) / 2 AS rating",
    )
    models = als.fit_many(
        als.union_as_parts(ratings), FAST_SETTINGS, [FitSpec(Regularization())]
    )
    ratings_pdf = to_sorted_pandas(ratings)
    users_pdf = to_sorted_pandas(models.users, "user_id")
    squared_errors = np.square(
        ratings_pdf.rating - predict(models[0], ratings_pdf)
    ).groupby(ratings_pdf.user_id)
    assert users_pdf.n_ratings.tolist() == squared_errors.size().tolist()
    np.testing.assert_allclose(users_pdf.squares, squared_errors.sum(), 1e-4)


def make_rating_block(n_ratings):
    """Return random half-star ratings of hot-key movies, all assigned to one user block."""
    rng = np.random.default_rng(0)
    movie_ids = rng.integers(0, 3_000, n_ratings)
    columns = {
        "tile": 0,
        "own": rng.integers(0, 2_000, n_ratings) - 2**40,
        "own_heavy": False,
        "other_lane": movie_ids % 4,
        "other": movie_ids,
        "other_heavy": True,
        "part": rng.integers(0, 5, n_ratings),
        "n_ratings": 1,
        "rating": rng.integers(1, 11, n_ratings) / 2,
        "variance": 0.0,
    }
    return pa.record_batch(
        {name: np.full(n_ratings, values) for name, values in columns.items()}
    )


def test_packed_batches_round_trip_in_under_five_bytes_per_rating():
    ratings = make_rating_block(100_000)
    packed = pa.Table.from_batches(list(factor_blocks.pack_cells([ratings])))["cells"]
    assert packed.nbytes < 5 * len(ratings)
    expected = ratings.drop_columns("tile")
    unpacked = pa.record_batch(
        {
            name: factor_blocks._unpack_field(packed, name)
            for name in expected.column_names
        }
    )
    assert unpacked.cast(expected.schema) == expected.sort_by("own")


def test_block_layout_has_bounded_peak_memory_per_rating():
    ratings = make_rating_block(400_000)
    packed = pa.Table.from_batches(list(factor_blocks.pack_cells([ratings])))
    tracemalloc.start()
    try:
        layout = factor_blocks.lay_out(packed)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 70 * len(ratings)
    for role in ("pull", "push"):
        batches = factor_blocks._group_layout_by_role(layout)[role]
        total = sum(
            batch["n_ratings"] @ np.float64(batch["rating"]) for batch in batches
        )
        assert total == pytest.approx(ratings["rating"].to_numpy().sum(), 1e-8)
