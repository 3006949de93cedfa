"""Tests for the data shuffled during neighbour-based scoring."""

import pytest

from starsift.models import neighbours
from starsift.models.bias import fit_regularized
from starsift.operators import co_ratings
from starsift.sources.tables import create_small_dataframe
from tests.support import (
    to_sorted_pandas,
    make_ratings_df,
    get_shuffle_schemas,
    written_plans,
)


def test_pairs_are_joined_to_neighbours_only_after_last_shuffle(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", (1, 10))
    rated_pairs = [(user, movie) for user in range(6) for movie in range(user + 1)]
    ratings = make_ratings_df(
        spark, [(user, movie, 1.0 + user * movie % 5) for user, movie in rated_pairs]
    )
    model = fit_regularized(ratings)
    neighbour_rows = [
        (0, neighbour_id, 1 / neighbour_id) for neighbour_id in range(1, 6)
    ]
    neighbours_df = create_small_dataframe(
        spark, neighbour_rows, "movie_id bigint, neighbour_id bigint, weight double"
    )
    probe_rows = [(user, 0) for user in (*range(6), 5)]
    probes_df = create_small_dataframe(
        spark, probe_rows, "user_id int, movie_id bigint"
    )
    residuals = neighbours.residual_cells(model, ratings)
    with written_plans() as plans:
        predictions = neighbours.predict_with_neighbours(
            model, neighbours_df, residuals, probes_df
        )
    assert to_sorted_pandas(predictions, "user_id").n_neighbours.tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert not any(
        {"user_id", "weight"} <= set(columns) for columns in get_shuffle_schemas(plans)
    )


@pytest.mark.parametrize(
    ("n_movies", "n_blocks"), [(0, 4), (12_000, 8), (24_000, 8), (90_000, 30)]
)
def test_movie_blocks_reach_max_size_before_replication_increases(n_movies, n_blocks):
    assert co_ratings._block_count(n_movies) == n_blocks
