"""Queries that fit, tune, apply and evaluate the bias models. Probes are scored, never fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.jobs.user_store import UserStore
from starsift.models import bias_tuning, evaluation, genre_taste, neighbours, rankings
from starsift.models.bias import fit_raw, fit_regularized
from starsift.models.joint_bias import fit_joint
from starsift.operators.distributions import effect_histogram
from starsift.operators.splits import N_FOLDS, assign_folds
from starsift.plans.scratch import materialize, release
from starsift.queries.folders import claim_output_folder
from starsift.sources.output import compute_fingerprint
from starsift.sources.tables import read_table, read_usable_ratings


def raw_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each movie's and each user's mean rating from the global mean."""
    return fit_raw(read_usable_ratings(spark, data_dir)).effects()


def bias_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the raw movie effects and the raw user effects."""
    return effect_histogram(raw_effects(spark, data_dir))


def regularized_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects that shrink towards zero when there are few ratings."""
    return fit_regularized(read_usable_ratings(spark, data_dir)).effects()


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized movie and user effects jointly, until convergence."""
    return fit_joint(read_usable_ratings(spark, data_dir)).effects()


def predict_raw_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every probe with the global mean, then with the raw movie and user effects added."""
    pairs = read_table(spark, data_dir, "probe_ratings").select(
        "probe_id", "user_id", "movie_id"
    )
    return evaluation.predict_baselines(
        fit_raw(read_usable_ratings(spark, data_dir)), pairs
    )


def predict_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every probe with the regularized model, returning both effects and the error."""
    model = fit_regularized(read_usable_ratings(spark, data_dir))
    predictions = evaluation.with_errors(
        model.predict(read_table(spark, data_dir, "probe_ratings"))
    )
    id_cols = ["probe_id", "user_id", "movie_id"]
    effect_cols = ["movie_effect", "user_effect"]
    return predictions.select(
        *id_cols, *effect_cols, "prediction", "residual", "squared_error"
    )


def predict_genre_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every probe with and without the user's preferences for the movie's genres."""
    ratings = read_usable_ratings(spark, data_dir)
    movies, probes = (
        read_table(spark, data_dir, name) for name in ("movies", "probe_ratings")
    )
    model = fit_regularized(ratings)
    genre_preferences = genre_taste.fit_genre_preferences(model, ratings, movies)
    return genre_taste.predict_with_genres(model, genre_preferences, movies, probes)


def neighbour_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each movie's nearest neighbours, and score every probe by the user's ratings of them."""
    ratings = read_usable_ratings(spark, data_dir)
    model = fit_regularized(ratings)
    residuals = neighbours.residual_cells(model, ratings)
    output = claim_output_folder(
        spark, "neighbour_predictions", data_dir, out_dir, "ratings"
    )
    movie_neighbours = output.table(
        "neighbours", lambda: neighbours.fit_neighbours(residuals)
    )
    pairs = read_table(spark, data_dir, "probe_ratings").select(
        "probe_id", "user_id", "movie_id"
    )
    predictions = neighbours.predict_with_neighbours(
        model, movie_neighbours, residuals, pairs
    )
    return predictions.drop("user_id", "movie_id")


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regularized model's RMSE by scope, accounting for cold-start rows."""
    ratings, probes = _read_ratings_and_probes(spark, data_dir)
    return evaluation.error_by_scope(fit_regularized(ratings), ratings, probes)


def bootstrap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling variability of the RMSE from 200 bootstrap resamples of the probes."""
    ratings, probes = _read_ratings_and_probes(spark, data_dir)
    return evaluation.bootstrap_rmse(fit_regularized(ratings), probes)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regularized model at 41 penalty values and flag the best."""
    return bias_tuning.sweep_penalty(*_read_ratings_and_probes(spark, data_dir))


def lambda_pair_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 121 combinations of movie penalty and user penalty and flag the best."""
    return bias_tuning.sweep_penalty_pairs(*_read_ratings_and_probes(spark, data_dir))


def cross_validate_lambda(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Choose the penalty by five-fold cross-validation on saved folds."""
    output = claim_output_folder(
        spark, "cross_validate_lambda", data_dir, out_dir, "ratings"
    )
    folds_df = output.table(
        "folds", lambda: assign_folds(read_usable_ratings(spark, data_dir))
    )
    return bias_tuning.cross_validate_penalty(folds_df, N_FOLDS)


def bias_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and the three bias models against the accuracy target."""
    return evaluation.bias_scoreboard(*_read_ratings_and_probes(spark, data_dir))


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how regularization affects the error at each user and movie activity level."""
    return evaluation.error_by_activity(*_read_ratings_and_probes(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each year's ratings from all earlier years."""
    return evaluation.yearly_backtest(read_usable_ratings(spark, data_dir))


def top_movies_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the highest raw effect, with their rating counts."""
    movies = read_table(spark, data_dir, "movies")
    return rankings.top_movies(
        read_usable_ratings(spark, data_dir), movies, penalty=0.0
    )


def top_movies_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by regularized effect, with their unregularized ranks."""
    movies = read_table(spark, data_dir, "movies")
    return rankings.top_movies_with_raw_rank(
        read_usable_ratings(spark, data_dir), movies
    )


def top_movies_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies at the penalty that minimizes the error on the probes."""
    ratings, probes = _read_ratings_and_probes(spark, data_dir)
    penalty = bias_tuning.best_penalty(bias_tuning.sweep_penalty(ratings, probes))
    top_movies = rankings.top_movies(
        ratings, read_table(spark, data_dir, "movies"), penalty
    )
    return top_movies.withColumn("penalty", lit(penalty))


def recommend_by_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the ten unrated movies with the highest regularized predictions."""
    ratings = read_usable_ratings(spark, data_dir)
    return rankings.recommend_by_bias(fit_regularized(ratings), ratings)


def _read_ratings_and_probes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_usable_ratings(spark, data_dir), read_usable_ratings(
        spark, data_dir, "probe_ratings"
    )


def stored_user_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store ratings, probes and the bias model by user, and report each user's errors."""
    ratings, probes = (
        read_usable_ratings(spark, data_dir, name)
        for name in ("ratings", "probe_ratings")
    )
    store = UserStore(
        claim_output_folder(spark, "stored_user_scorecards", data_dir, out_dir)
    )
    store.create(lambda: fit_regularized(ratings), ratings=ratings, probes=probes)
    return store.scorecards(train="ratings", held_out="probes")


def stored_feed_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the deduplicated feed to a store sized without it, and report each user's error on it."""
    ratings = read_usable_ratings(spark, data_dir)
    store = UserStore(
        claim_output_folder(spark, "stored_feed_scorecards", data_dir, out_dir)
    )
    store.create(lambda: fit_regularized(ratings), ratings=ratings)
    events = materialize(
        read_usable_ratings(spark, data_dir, "rating_feed").dropDuplicates(["event_id"])
    )
    feed_table_name = f"feed-{compute_fingerprint(events)}"
    store.add(feed_table_name, events)
    release(events)
    scorecards = store.scorecards(train="ratings", held_out=feed_table_name)
    return scorecards.withColumnsRenamed(
        {"n_probes": "n_events", "probe_rmse": "feed_rmse"}
    )


def stored_lambda_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store ratings and probes by user, sweep 41 penalties on the store, and save the best model."""
    ratings, probes = _read_ratings_and_probes(spark, data_dir)
    output = claim_output_folder(spark, "stored_lambda_sweep", data_dir, out_dir)
    store = UserStore(output).create_tables(ratings=ratings, probes=probes)
    sweep = output.table(
        "sweep", lambda: store.sweep_penalty(train="ratings", held_out="probes")
    )
    store.add_model(lambda: fit_regularized(ratings, bias_tuning.best_penalty(sweep)))
    return sweep
