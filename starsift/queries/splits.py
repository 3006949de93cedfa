"""Queries for sampling and splitting ratings and inspecting holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.ratings import RATING_COLUMNS
from starsift.operators import sampling, splits
from starsift.operators.catalogue import with_movie_metadata
from starsift.queries.folders import claim_output_folder
from starsift.sources.tables import (
    read_table,
    read_usable_ratings,
    create_small_dataframe,
)


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartile strata with their row counts and sample quotas for a 10% holdout."""
    strata = sampling.plan_strata(read_usable_ratings(spark, data_dir))
    return create_small_dataframe(spark, strata, sampling.STRATUM_SCHEMA)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible sample of exactly 10% of each rating stratum."""
    return sampling.stratified_sample(read_usable_ratings(spark, data_dir))


def warm_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write development and validation sets with movie metadata and no cold-start validation IDs."""

    def build_enriched_splits() -> DataFrame:
        splits_df = splits.split_warm_holdout(read_usable_ratings(spark, data_dir))
        enriched_df = with_movie_metadata(
            splits_df, read_table(spark, data_dir, "movies")
        )
        return enriched_df.select(*RATING_COLUMNS, "title", "genres", "drawn", "split")

    output = claim_output_folder(
        spark, "warm_holdout", data_dir, out_dir, "ratings", "movies"
    )
    return output.table("splits", build_enriched_splits, partition_by=["split"])


def nested_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write train, test and validation sets, so that validation data never leaks into tuning."""
    ratings = read_usable_ratings(spark, data_dir)
    output = claim_output_folder(spark, "nested_split", data_dir, out_dir, "ratings")
    return output.table(
        "splits", lambda: splits.nested_split(ratings), partition_by=["split"]
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ratings to five folds and flag those whose user and movie occur in the other folds."""
    return splits.mark_warm_in_folds(
        splits.assign_folds(read_usable_ratings(spark, data_dir))
    )


def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe ratings whose user and movie both occur in the training ratings."""
    probes = read_usable_ratings(spark, data_dir, "probe_ratings")
    return splits.filter_warm_rows(probes, read_usable_ratings(spark, data_dir))


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start probe ratings with movie metadata and flags for which IDs are unseen."""
    probes = read_usable_ratings(spark, data_dir, "probe_ratings")
    cold_start_df = splits.filter_cold_rows(
        probes, read_usable_ratings(spark, data_dir)
    )
    enriched_df = with_movie_metadata(
        cold_start_df, read_table(spark, data_dir, "movies")
    )
    return enriched_df.select(
        *probes.columns, "title", "genres", "new_user", "new_movie"
    )


def holdout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating distributions of the training ratings and the warm-start probes."""
    probes = read_usable_ratings(spark, data_dir, "probe_ratings")
    return splits.holdout_balance(read_usable_ratings(spark, data_dir), probes)
