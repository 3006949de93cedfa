"""Promote a retrained factor model only if it outperforms the current one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.models.als import DEFAULT_SETTINGS, fit_many, union_as_parts
from starsift.models.factors import FactorModel, FactorModels, FactorSettings, FitSpec
from starsift.plans.scratch import materialize
from starsift.sources.output import OutputFolder, compute_fingerprint

HOLDOUT_DAYS = 7


@dataclass(frozen=True)
class ModelRegistry:
    """A folder of saved model `versions` and the promotion `decisions` that select the active one.

    Versions are named by a fingerprint of their inputs and settings, so none is trained twice. A
    decision is written only after both of its versions are saved, so an interrupted run never
    promotes a partially written model.
    """

    folder: OutputFolder

    def in_service(self) -> FactorModel:
        decisions = self.folder / "decisions"
        version = (
            decisions.read(decisions.newest()).filter("in_service").first().version
        )
        return FactorModel.load(
            self.folder.spark, f"{self.folder.path}/versions/{version}"
        )

    def challenge(
        self,
        ratings: DataFrame,
        feed: DataFrame,
        settings: FactorSettings = DEFAULT_SETTINGS,
        trial_days: int = HOLDOUT_DAYS,
    ) -> DataFrame:
        """Compare a model trained on valid `ratings` with one also trained on older `feed` events.

        Events from the last `trial_days` days are held out from training, and the models are
        evaluated on those that both can score. Returns the recorded decision: one row per `model`,
        with its `version`.
        """
        versions = {
            "current": f"current-{compute_fingerprint(ratings, settings)}",
            "retrained": f"retrained-{compute_fingerprint(ratings, feed, settings, trial_days)}",
        }

        def evaluate_candidates() -> DataFrame:
            train_events_df, holdout_df = _split_holdout(feed, trial_days)

            @cache
            def fit_models() -> FactorModels:
                fit_specs = [
                    FitSpec(settings.penalties, excluded_part)
                    for excluded_part in (1, -1)
                ]
                return fit_many(
                    union_as_parts(ratings, train_events_df), settings, fit_specs
                )

            versions_folder = self.folder / "versions"
            current = versions_folder.model(
                versions["current"], FactorModel, lambda: fit_models()[0]
            )
            retrained = versions_folder.model(
                versions["retrained"], FactorModel, lambda: fit_models()[1]
            )
            return _compare_model_versions(
                {"current": current, "retrained": retrained}, versions, holdout_df
            )

        decisions = self.folder / "decisions"
        return decisions.table(decisions.name_for(versions), evaluate_candidates)


def _split_holdout(feed: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    columns = (
        "event_id",
        "user_id",
        "movie_id",
        "rating",
        "unix_date(date(logged_at)) AS day",
    )
    events = materialize(feed.selectExpr(*columns).distinct())
    is_holdout = col("day") > (events.agg(F.max("day")).first()[0] or 0) - holdout_days
    return events.filter(~is_holdout), events.filter(is_holdout)


def _compare_model_versions(
    models: dict[str, FactorModel], versions: dict[str, str], holdout_df: DataFrame
) -> DataFrame:
    train_counts = {}
    for name, model in models.items():
        train_counts[name] = model.movies.agg(F.sum("n_ratings")).first()[0] or 0
        holdout_df = materialize(
            model.predict(holdout_df).withColumnRenamed("prediction", f"by_{name}")
        )
    both_scored = "by_current IS NOT NULL AND by_retrained IS NOT NULL"
    rmse_sql = {
        name: f"sqrt(avg(pow(rating - by_{name}, 2)) FILTER (WHERE {both_scored}))"
        for name in models
    }
    winner_sql = (
        f"if({rmse_sql['retrained']} < {rmse_sql['current']}, 'retrained', 'current')"
    )
    row_exprs = (
        f"struct('{name}' AS model, {train_counts[name]}L AS n_fit,"
        f" count(*) AS n_trial, count(by_{name}) AS n_covered, count_if({both_scored}) AS n_compared,"
        f" {rmse_sql[name]} AS rmse, {winner_sql} = '{name}' AS in_service, '{versions[name]}' AS version)"
        for name in models
    )
    return holdout_df.selectExpr(f"inline(array({', '.join(row_exprs)}))")
