"""Tests that check queries against hand-computed results on small tables."""

import math
from datetime import datetime

import pytest

from starsift.queries import bias, profiles, similarity
from tests.datasets import write_tables
from tests.support import EXAMPLE_TRAIN_RATINGS


@pytest.fixture
def hand_dir(tmp_path):
    return write_tables(
        tmp_path, ratings=[(*rating, None) for rating in EXAMPLE_TRAIN_RATINGS]
    )


def assert_rows(actual_df, expected):
    assert [tuple(row) for row in sorted(actual_df.collect())] == list(
        map(pytest.approx, expected)
    )


def test_yearly_backtest(spark, tmp_path):
    by_year = [(1, 10, 5, 2020), (2, 20, 3, 2020), (1, 10, 4, 2021), (3, 10, 1, 2021)]
    by_year.append((2, 10, 3, 2023))
    ratings = [(*rating, datetime(year, 6, 1)) for *rating, year in by_year]
    assert_rows(
        bias.yearly_backtest(spark, write_tables(tmp_path, ratings=ratings)),
        [
            (2020, 0, 2, 0, None, None),
            (2021, 2, 2, 1, 1 / 6 + 5 / 36, 0),
            (2023, 4, 1, 1, 1 / 4 + 1 / 32 - 5 / 144, 1 / 4),
        ],
    )


def test_genre_preference_predictions(spark, tmp_path):
    """Residuals of 5/6 and -5/6 give genre preferences of 0 for Drama and 5/36 for Noir."""
    data_dir = write_tables(
        tmp_path,
        ratings=[(1, 10, 5.0, None), (1, 20, 3.0, None)],
        movies=[(10, "a", "Drama|Noir"), (20, "b", "Drama")],
        probe_ratings=[
            (0, 1, 10, None, None),
            (1, 1, 20, None, None),
            (2, 9, 10, None, None),
        ],
    )
    expected = [(0, 25 / 6, 25 / 6 + 5 / 72), (1, 23 / 6, 23 / 6), (2, None, None)]
    assert_rows(bias.predict_genre_taste(spark, data_dir), expected)


def test_nearest_top_user(spark, hand_dir):
    expected = [(1, 2, 2, 2.0), (2, 3, 1, 1.0), (3, 2, 1, 1.0), (4, 2, 1, 2.0)]
    assert_rows(similarity.nearest_top_user(spark, hand_dir), expected)


def test_rating_sd_density(spark, hand_dir):
    """The low-activity users have rating standard deviations of 1/sqrt(2) and 3/sqrt(2)."""
    min_sd = math.sqrt(0.5)
    bandwidth = 0.9 * math.sqrt(0.5) / 1.34 / 2**0.2
    density = (1 + math.exp(-1 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    endpoint_filter = (
        "entity = 'user' AND activity_group = 'low' AND point_no IN (0, 511)"
    )
    assert_rows(
        profiles.spread_density(spark, hand_dir)
        .filter(endpoint_filter)
        .select("x", "bandwidth", "density"),
        [(min_sd, bandwidth, density), (3 * min_sd, bandwidth, density)],
    )


def test_activity_concentration(spark, hand_dir):
    """The four movies have 3, 3, 3 and 1 ratings."""
    percent_filter = "entity = 'movie' AND top_percent IN (25, 26, 75, 76)"
    assert_rows(
        profiles.activity_concentration(spark, hand_dir)
        .filter(percent_filter)
        .drop("entity"),
        [
            (25, 1, 3, 0.3, 3),
            (26, 2, 6, 0.6, 3),
            (75, 3, 9, 0.9, 3),
            (76, 4, 10, 1.0, 1),
        ],
    )
