"""Tests for interrupting, resuming, extending and incrementally updating gradient descent runs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from starsift.jobs.training import GradientDescentRun
from starsift.queries import factors
from tests.support import (
    to_sorted_pandas,
    make_ratings_df,
    root_mean_square,
    read_usable_as_pandas,
)
from tests.test_factors import predict


def make_random_ratings(spark, seed, min_id, n_rows):
    id_pairs = np.random.default_rng(seed).integers(min_id, min_id + 80, (n_rows, 2))
    return make_ratings_df(
        spark, [(u, m, (u + m) % 9 / 2 + 1) for u, m in id_pairs.tolist()]
    )


def test_training_fits_sample_and_refresh_preserves_accuracy(spark, sample_dir, output):
    curve = to_sorted_pandas(
        factors.descent_training_curve(spark, sample_dir, output.path), "iteration"
    )
    assert len(curve) == 20
    assert curve.loss.is_monotonic_decreasing
    assert (
        curve.probe_rmse.iloc[-1] < 0.8 * read_usable_as_pandas(sample_dir).rating.std()
    )

    changes = to_sorted_pandas(
        factors.refresh_descent_model(spark, sample_dir, output.path)
    )
    events = read_usable_as_pandas(sample_dir, "rating_feed").drop_duplicates(
        "event_id", ignore_index=True
    )
    assert changes.n_new.sum() == 2 * len(events)
    run = GradientDescentRun(output)
    for ratings, max_rmse_ratio in (
        (events, 0.95),
        (read_usable_as_pandas(sample_dir, "probe_ratings"), 1.02),
    ):
        errors = [
            ratings.rating - predict(model, ratings)
            for model in (run.trained(), run.current())
        ]
        assert errors[1].count() >= errors[0].count()
        rmse_before, rmse_after = (
            pd.concat(errors, axis=1).dropna().apply(root_mean_square)
        )
        assert rmse_after < max_rmse_ratio * rmse_before
