"""Queries that train and apply matrix factorization models.

Queries that use the default model share it, so it is trained only once per `out_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import model_studies, top_lists, updates
from starsift.jobs.promotion import ModelRegistry
from starsift.jobs.training import GradientDescentRun
from starsift.models import als, axes, hierarchy, retrieval
from starsift.models.factors import FactorModel
from starsift.models.hybrid import HybridModel, fit_hybrid
from starsift.queries.folders import claim_output_folder
from starsift.sources.output import OutputFolder
from starsift.sources.tables import read_table, read_usable_ratings


def tune_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the regularization penalty with 5-fold cross-validation and save all predictions."""
    output = claim_output_folder(spark, "tune_factors", data_dir, out_dir)
    return model_studies.tune_factors(read_usable_ratings(spark, data_dir), output)


def search_factor_penalties(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate separate L1 and L2 penalties for users and movies, and save the best model."""
    output = claim_output_folder(spark, "search_factor_penalties", data_dir, out_dir)
    return model_studies.search_penalties(read_usable_ratings(spark, data_dir), output)


def race_descent_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search 32 gradient descent configurations with early pruning and save the best model."""
    output = claim_output_folder(spark, "race_descent_settings", data_dir, out_dir)
    return model_studies.race_descent_settings(
        read_usable_ratings(spark, data_dir), output
    )


def fit_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save 10 latent factors for each user and movie."""
    return _load_default_model(spark, data_dir, out_dir).factors()


def factor_training_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the training and probe error per ALS iteration and save the final model."""

    def train(path: str) -> None:
        probes = read_usable_ratings(spark, data_dir, "probe_ratings")
        model, curve = als.fit_with_curve(read_usable_ratings(spark, data_dir), probes)
        model.save(path)
        OutputFolder(spark, path).table("curve", curve)

    input_tables = ("ratings", "probe_ratings")
    output = claim_output_folder(
        spark, "factor_training_curve", data_dir, out_dir, *input_tables
    )
    output.publish("model", train)
    return output.read("model/curve")


def descent_training_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run gradient descent, checkpointing each epoch, and return loss and train/probe error."""
    ratings, probes = (
        read_usable_ratings(spark, data_dir, name)
        for name in ("ratings", "probe_ratings")
    )
    return _train_descent_model(spark, data_dir, out_dir).curve(ratings, probes)


def refresh_descent_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fine-tune the saved gradient descent model on the feed only; return each vector's change."""
    events = read_usable_ratings(spark, data_dir, "rating_feed")
    return _train_descent_model(spark, data_dir, out_dir).absorb_feed(events).changes()


def predict_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the probe set with the saved factor model."""
    probes = read_table(spark, data_dir, "probe_ratings").drop("rated_at")
    return _load_default_model(spark, data_dir, out_dir).predict(probes)


def recommend_by_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend the top 10 unrated movies for each user with the saved factor model."""
    model = _load_default_model(spark, data_dir, out_dir)
    return retrieval.recommend_by_factors(model, read_usable_ratings(spark, data_dir))


def similar_movies_by_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each movie's 10 nearest neighbours in factor space, even without shared raters."""
    return retrieval.similar_movies_by_factors(
        _load_default_model(spark, data_dir, out_dir)
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fold new users from the feed into the saved factor model without retraining it."""
    model_folder = OutputFolder(spark, _ensure_default_model(spark, data_dir, out_dir))
    folded_in = updates.FoldedInUsers(model_folder)
    folded_in.add(read_usable_ratings(spark, data_dir, "rating_feed"))
    return folded_in.users().withColumnRenamed("n_ratings", "n_events")


def promote_factor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain with the feed and promote the new model if it performs better on the latest week."""
    registry = ModelRegistry(
        claim_output_folder(spark, "promote_factor_model", data_dir, out_dir)
    )
    feed = read_usable_ratings(spark, data_dir, "rating_feed")
    return registry.challenge(read_usable_ratings(spark, data_dir), feed).drop(
        "version"
    )


def evaluate_top_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare both models' top-10 lists with a popularity baseline by hits on liked probes."""
    output = claim_output_folder(spark, "evaluate_top_lists", data_dir, out_dir)
    probes = read_usable_ratings(spark, data_dir, "probe_ratings")
    return top_lists.evaluate_top_k_recommendations(
        read_usable_ratings(spark, data_dir), probes, output
    )


def predict_bias_plus_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a bias-plus-factors model, then score all probes, including cold-start rows."""
    output = claim_output_folder(
        spark, "predict_bias_plus_factors", data_dir, out_dir, "ratings"
    )
    model = output.model(
        "model", HybridModel, lambda: fit_hybrid(read_usable_ratings(spark, data_dir))
    )
    predictions = model.predict(read_table(spark, data_dir, "probe_ratings"))
    return predictions.select("probe_id", "base_prediction", "prediction")


def cluster_all_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hierarchically cluster all users by preferences over all movies and write the merge tree."""

    def write_hierarchy(path: str) -> None:
        model = als.fit_factors(read_usable_ratings(spark, data_dir))
        assignments, merges = hierarchy.build_user_hierarchy(
            hierarchy.embed_users(model)
        )
        OutputFolder(spark, path).tables(users=assignments, merges=merges)

    output = claim_output_folder(
        spark, "cluster_all_users", data_dir, out_dir, "ratings"
    )
    output.publish("hierarchy", write_hierarchy)
    return output.read("hierarchy/users")


def taste_axes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save 10 principal axes of the bias model's residuals and return how much each explains."""
    output = claim_output_folder(spark, "taste_axes", data_dir, out_dir, "ratings")
    ratings = read_usable_ratings(spark, data_dir)
    return output.model(
        "axes", axes.PrincipalAxes, lambda: axes.fit_residual_axes(ratings)
    ).spectrum


def _train_descent_model(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> GradientDescentRun:
    run = GradientDescentRun(
        claim_output_folder(spark, "descent_run", data_dir, out_dir)
    )
    return run.train(read_usable_ratings(spark, data_dir))


def _ensure_default_model(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    output = claim_output_folder(spark, "factor_model", data_dir, out_dir, "ratings")
    ratings = read_usable_ratings(spark, data_dir)
    return output.publish("model", lambda path: als.fit_factors(ratings).save(path))


def _load_default_model(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> FactorModel:
    return FactorModel.load(spark, _ensure_default_model(spark, data_dir, out_dir))
