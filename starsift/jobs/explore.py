"""Profile a ratings table, producing the data for all exploratory charts in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.functions.ratings import RATING_COLUMNS, is_valid_rating
from starsift.operators import catalogue, distributions, profiles, smoothing
from starsift.sources.output import OutputFolder


def explore_ratings(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the profile tables and return the single-row summary table, `headline_figures`.

    The shape and preview tables use all rows; the others use only valid ratings. User and movie
    statistics are aggregated once and reused by every table that needs them.
    """
    output.claim("explore", ratings=ratings, movies=movies)
    valid_df = ratings.filter(is_valid_rating())
    stats_df = output.table("entity_stats", profiles.entity_stats(valid_df))
    summary_df, *_ = output.tables(
        headline_figures=lambda: profiles.summary_stats(valid_df, stats_df),
        table_shape=lambda: profiles.table_shape(
            catalogue.with_movie_metadata(ratings.select(*RATING_COLUMNS), movies)
        ),
        preview_ratings=lambda: catalogue.preview(ratings, movies),
        rating_distribution=lambda: profiles.rating_distribution(valid_df),
        rating_profiles=lambda: profiles.rating_profiles(stats_df),
        rating_spread=lambda: profiles.rating_spread(stats_df),
        most_active=lambda: profiles.most_active(stats_df),
        activity_histogram=lambda: distributions.activity_histogram(stats_df),
        spread_density=lambda: distributions.rating_sd_density(stats_df),
        rating_trend=lambda: smoothing.rating_trend(stats_df),
    )
    return summary_df
