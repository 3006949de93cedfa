"""Hybrid model: bias effects plus factors fitted to their residuals, able to score any pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.functions.literals import double
from starsift.models.als import fit_factors
from starsift.models.bias import PENALTY, BiasModel, fit_regularized
from starsift.models.factors import FactorModel, FactorSettings, Regularization
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize

# With the mean and the bias effects already removed, the factors converge in a few iterations.
RESIDUAL_SETTINGS = FactorSettings(iterations=6, penalties=Regularization.ridge(0.08))


@dataclass(frozen=True)
class HybridModel:
    bias: BiasModel
    factors: FactorModel

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `base_prediction` and `prediction`, treating missing terms for unseen ids as 0."""
        effects = "coalesce(movie_effect, 0D) + coalesce(user_effect, 0D)"
        base_predictions = self.bias.predict(pairs).selectExpr(
            *pairs.columns, f"{double(self.bias.mu)} + {effects} AS base_prediction"
        )
        prediction = expr("base_prediction + coalesce(prediction, 0D)")
        return self.factors.predict(base_predictions).withColumn(
            "prediction", prediction
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.bias.users.sparkSession,
            lambda: self.bias.save(f"{path}/bias"),
            lambda: self.factors.save(f"{path}/factors"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HybridModel:
        bias = BiasModel.load(spark, f"{path}/bias")
        return cls(bias, FactorModel.load(spark, f"{path}/factors"))


def fit_hybrid(
    ratings: DataFrame,
    penalty: float = PENALTY,
    settings: FactorSettings = RESIDUAL_SETTINGS,
) -> HybridModel:
    bias = fit_regularized(ratings, penalty)
    residuals = materialize(
        bias.residuals(ratings.select("user_id", "movie_id", "rating"))
    )
    return HybridModel(bias, fit_factors(residuals, settings))
