"""Tests for training curves, which score all iterations of a training run at once."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from starsift.models import als, curves
from starsift.models.factors import FactorSettings
from starsift.sources.tables import create_small_dataframe
from tests.support import (
    RATING_TRIPLE_SCHEMA,
    to_sorted_pandas,
    make_ratings_df,
    get_shuffle_schemas,
    written_plans,
)

FAST_SETTINGS = FactorSettings(rank=2, iterations=3)


def make_factor_history_df(spark, id_col, vectors):
    rows = [
        (n, step + 1, vectors[n, step].tolist())
        for n, step in np.ndindex(vectors.shape[:2])
    ]
    return create_small_dataframe(
        spark, rows, f"{id_col} bigint, iteration int, factors array<float>"
    )


def assert_history_not_shuffled_with_ratings(plans):
    rating_schemas = [
        schema for schema in get_shuffle_schemas(plans) if "rating" in schema
    ]
    assert rating_schemas
    assert not any(
        "array<array<float>>" in schema.values() for schema in rating_schemas
    )
    assert not any("factors" in schema for schema in rating_schemas)


@pytest.mark.parametrize("vectors_per_block", [12, 10**6])
def test_blockwise_rmse_matches_rmse_over_all_rows(
    spark, vectors_per_block, monkeypatch
):
    monkeypatch.setattr(curves, "VECTORS_PER_BLOCK", vectors_per_block)
    rng = np.random.default_rng(0)
    users, movies = np.float32(rng.normal(size=(2, 8, 3, 2)))
    rows = pd.DataFrame(rng.integers(0, [9, 9, 5, 2], (400, 4)), columns=[*"umrp"])
    records = [(u, m, float(r), p) for u, m, r, p in rows.values.tolist()] + [
        (None, 1, 3.0, 1)
    ]
    ratings_df = create_small_dataframe(
        spark, records, f"{RATING_TRIPLE_SCHEMA}, part int"
    )
    histories = make_factor_history_df(spark, "user_id", users), make_factor_history_df(
        spark, "movie_id", movies
    )
    curve = to_sorted_pandas(
        curves.training_curve(ratings_df, *histories, FAST_SETTINGS), "iteration"
    )
    for part, (count_col, rmse_col) in enumerate(
        [("n_train", "train_rmse"), ("n_scored", "probe_rmse")]
    ):
        warm = rows.query(f"u < 8 and m < 8 and p == {part}")
        errors = (np.float64(users[warm.u]) * movies[warm.m]).sum(axis=2) - warm[
            ["r"]
        ].to_numpy()
        assert curve[count_col].tolist() == [len(warm)] * 3
        np.testing.assert_allclose(
            curve[rmse_col], np.sqrt(np.square(errors).mean(axis=0)), 1e-12
        )


def test_als_curve_shuffles_ratings_without_factor_vectors(spark, without_broadcasts):
    ratings = make_ratings_df(spark, [(n % 7, n % 11, n % 5 + 1.0) for n in range(60)])
    with written_plans() as plans:
        als.fit_with_curve(ratings, ratings, FAST_SETTINGS)[1].write.save(
            format="noop", mode="append"
        )
    assert_history_not_shuffled_with_ratings(plans)
