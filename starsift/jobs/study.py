"""Resumable end-to-end study job, from a text archive to test and validation metrics."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from starsift.functions.metrics import rmse
from starsift.jobs.explore import explore_ratings
from starsift.jobs.ingest import ingest_archive
from starsift.jobs.model_studies import (
    DEFAULT_STUDY,
    Stages,
    StudySettings,
    rows_of_split,
    tune_and_validate_bias,
    tune_and_validate_factors,
)
from starsift.models import evaluation
from starsift.models.bias import fit_raw, fit_regularized
from starsift.models.bias_tuning import best_penalty
from starsift.models.rankings import top_movies
from starsift.operators.catalogue import with_movie_metadata, title_counts
from starsift.operators.clustering import dendrogram_order, heatmap_order, merge_tree
from starsift.operators.distances import distance_heatmap, top_ids, top_user_table
from starsift.operators.distributions import effect_histogram
from starsift.operators.smoothing import movie_trend_band
from starsift.operators.splits import nested_split
from starsift.plans.concurrency import run_concurrently
from starsift.sources.output import OutputFolder
from starsift.sources.tables import create_small_dataframe

# Locations of saved predictions: stage -> table -> method -> prediction column.
_PREDICTIONS = {
    "test": {
        "bias/test_predictions": {
            evaluation.BASELINE: "pred_mean",
            evaluation.MOVIE_BIAS: "pred_movie",
            evaluation.MOVIE_AND_USER_BIAS: "pred_movie_user",
            evaluation.REGULARIZED: "prediction",
        },
        "factors/test_predictions": {evaluation.FACTORIZATION: "prediction"},
    },
    "validation": {
        "bias/validation_predictions": {evaluation.REGULARIZED_FINAL: "prediction"},
        "factors/validation_predictions": {evaluation.FACTORIZATION: "prediction"},
    },
}


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest, split, profile, tune and validate; return one row per `stage` and `method`.

    Results are written to the subfolders `ingest`, `splits`, `profile`, `bias`, `factors` and
    `scoreboards`. Each step reads the saved output of earlier steps, so rerunning an interrupted
    job reuses the splits and computes only the missing results.
    """
    output = OutputFolder(spark, output_dir)
    output.claim("study", **asdict(settings))
    ratings = ingest_archive(input_dir, output / "ingest")
    catalogue = output.read("ingest/catalogue")

    def build_enriched_splits() -> DataFrame:
        seeds = (settings.validation_seed, settings.test_seed)
        split_df = nested_split(
            ratings, settings.validation_fraction, settings.test_fraction, seeds
        )
        return with_movie_metadata(split_df, catalogue)

    splits = output.table("splits", build_enriched_splits, partition_by=["split"])
    stages = Stages(*(rows_of_split(splits, name) for name in Stages._fields))

    def evaluate_models() -> DataFrame:
        comparison_df = compare_models(stages, output, settings)
        _write_effect_tables(stages.train, catalogue, output / "bias")
        return comparison_df

    metrics_df, *_ = run_concurrently(
        spark,
        evaluate_models,
        lambda: _write_profile(stages.development, catalogue, output / "profile"),
        lambda: _write_top_user_tables(stages.development, output / "profile"),
    )
    return metrics_df.selectExpr(
        "stage",
        "method",
        f"{ratings.count()}L AS n_accepted",
        "n_fit",
        "n_scored",
        "rmse",
        "goal",
    )


def compare_models(
    stages: Stages, output: OutputFolder, settings: StudySettings = DEFAULT_STUDY
) -> DataFrame:
    """Tune, test and validate all models, computing each stage's metrics from saved predictions."""

    def run_bias_models() -> None:
        sweep, _ = tune_and_validate_bias(stages, output / "bias", settings)
        (output / "bias").table(
            "test_predictions", lambda: _predict_bias_models(stages, sweep)
        )

    run_concurrently(
        output.spark,
        run_bias_models,
        lambda: tune_and_validate_factors(stages, output / "factors", settings),
    )
    test_metrics, validation_metrics = (output / "scoreboards").tables(
        test=lambda: _build_metrics_table(output, "test", stages.train, settings.goal),
        validation=lambda: _build_metrics_table(
            output, "validation", stages.development, settings.goal
        ),
    )
    return test_metrics.unionByName(validation_metrics).orderBy("stage", desc("rmse"))


def _write_profile(
    ratings: DataFrame, catalogue: DataFrame, output: OutputFolder
) -> None:
    explore_ratings(ratings, catalogue, output)
    output.table(
        "rating_trend_band", lambda: movie_trend_band(output.read("entity_stats"))
    )


def _write_top_user_tables(ratings: DataFrame, output: OutputFolder) -> None:
    distances = output.table(
        "user_distances", lambda: top_user_table(ratings, top_ids(ratings))
    )
    output.tables(
        user_clusters=lambda: merge_tree(distances, "n_users"),
        dendrogram_order=lambda: dendrogram_order(distances),
        distance_heatmap=lambda: distance_heatmap(distances),
        heatmap_order=lambda: heatmap_order(distances),
    )


def _write_effect_tables(
    train_df: DataFrame, catalogue: DataFrame, output: OutputFolder
) -> None:
    """Write the raw effect histogram, title counts, and top movies with and without shrinkage."""
    sweep = output.read("sweep")
    output.tables(
        effect_histogram=lambda: effect_histogram(fit_raw(train_df).effects()),
        title_counts=lambda: title_counts(train_df, catalogue),
        top_movies_raw=lambda: top_movies(train_df, catalogue, penalty=0.0),
        top_movies_tuned=lambda: top_movies(train_df, catalogue, best_penalty(sweep)),
    )


def _predict_bias_models(stages: Stages, sweep: DataFrame) -> DataFrame:
    baseline_predictions = evaluation.predict_baselines(
        fit_raw(stages.train), stages.test
    )
    return fit_regularized(stages.train, best_penalty(sweep)).predict(
        baseline_predictions
    )


def _build_metrics_table(
    output: OutputFolder, stage: str, train_df: DataFrame, target_rmse: float
) -> DataFrame:
    n_fit = train_df.count()
    rmse_by_method = {evaluation.GOAL: target_rmse} if stage == "test" else {}
    for table, columns in _PREDICTIONS[stage].items():
        aggregates = (rmse(column) for column in columns.values())
        n_scored, *rmse_values = output.read(table).agg(count("*"), *aggregates).first()
        rmse_by_method.update(zip(columns, rmse_values, strict=True))
    return create_small_dataframe(
        output.spark,
        [
            (stage, method, n_fit, n_scored, error, target_rmse)
            for method, error in rmse_by_method.items()
        ],
        "stage string, method string, n_fit bigint, n_scored bigint, rmse double, goal double",
    )
