"""Queries that compute descriptive statistics for ratings, users, movies and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import explore
from starsift.operators import distributions, profiles, sketches, smoothing
from starsift.plans.scratch import materialize
from starsift.queries.folders import claim_output_folder
from starsift.sources.tables import read_table, read_usable_ratings


def explore_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data for each exploratory chart and return summary statistics."""
    output = claim_output_folder(spark, "explore_ratings", data_dir, out_dir)
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return explore.explore_ratings(ratings, movies, output)


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for each user and movie."""
    return profiles.rating_profiles(_compute_entity_stats(spark, data_dir))


def rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating standard deviation and activity group for each user and movie."""
    return profiles.rating_spread(materialize(_compute_entity_stats(spark, data_dir)))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return profiles.rating_distribution(read_usable_ratings(spark, data_dir))


def most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users and top 20 movies by rating count."""
    return profiles.most_active(_compute_entity_stats(spark, data_dir))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin users and movies by rating count on a log scale."""
    return distributions.activity_histogram(_compute_entity_stats(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of ratings for the top N% of users and movies by activity."""
    return profiles.activity_concentration(_compute_entity_stats(spark, data_dir))


def spread_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of rating standard deviation per activity group."""
    return distributions.rating_sd_density(
        materialize(_compute_entity_stats(spark, data_dir))
    )


def binned_spread_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely approximate `spread_density` using linear binning (two bins per id)."""
    return distributions.rating_sd_density(
        materialize(_compute_entity_stats(spark, data_dir)), binned=True
    )


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed trend of mean rating against rating count, for users and for movies."""
    return smoothing.rating_trend(_compute_entity_stats(spark, data_dir))


def rating_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence band for the movie rating trend."""
    return smoothing.movie_trend_band(_compute_entity_stats(spark, data_dir))


def rating_trend_t_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% Student's t bands for the user and movie trends with exact degrees of freedom."""
    return smoothing.rating_trend_t_band(_compute_entity_stats(spark, data_dir))


def genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, user and movie counts, mean rating and standard deviation per genre."""
    movies = read_table(spark, data_dir, "movies")
    return profiles.genre_profiles(read_usable_ratings(spark, data_dir), movies)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, per year and overall."""
    return sketches.approx_distinct_counts(read_usable_ratings(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating count and mean rating, for users and for movies."""
    return sketches.approx_profile_quantiles(_compute_entity_stats(spark, data_dir))


def approx_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: users and movies with at least 0.1% of all ratings."""
    return sketches.approx_heavy_hitters(read_usable_ratings(spark, data_dir))


def _compute_entity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.entity_stats(read_usable_ratings(spark, data_dir))
