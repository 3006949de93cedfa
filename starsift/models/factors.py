"""Matrix factorization model: a rating is the dot product of a user vector and a movie vector."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.metrics import dot
from starsift.operators.entities import union_entities
from starsift.plans.joins import lookup_users_and_movies
from starsift.sources import files
from starsift.sources.output import OutputFolder


class Regularization(NamedTuple):
    """L1 and L2 penalties on the user and movie vectors, applied once per rating.

    For each vector, the loss adds the L1 penalty times the sum of absolute factors and the L2
    penalty times the sum of squared factors.
    """

    user_l1: float = 0.0
    user_l2: float = 0.1
    movie_l1: float = 0.0
    movie_l2: float = 0.1

    @classmethod
    def ridge(cls, l2_penalty: float) -> Regularization:
        return cls(user_l2=l2_penalty, movie_l2=l2_penalty)

    def of(self, side: str) -> tuple[float, float]:
        return {"user": self[:2], "movie": self[2:]}[side]


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters. `learning_rate` applies only to gradient descent."""

    rank: int = 10
    iterations: int = 20
    penalties: Regularization = Regularization()
    seed: int = 1987
    learning_rate: float | None = None

    def __post_init__(self) -> None:
        l2_penalties = (self.penalties.user_l2, self.penalties.movie_l2)
        if (
            min(self.rank, self.iterations, *l2_penalties) <= 0
            or min(self.penalties) < 0
        ):
            raise ValueError(
                f"rank, iterations and L2 must be positive, L1 not negative: {self}"
            )


class FitSpec(NamedTuple):
    """The hyperparameters and held-out `part` for one of several models trained together."""

    penalties: Regularization
    left_out: int = -1
    learning_rate: float | None = None

    @property
    def choices(self) -> dict[str, float]:
        """The tunable hyperparameters, keyed by name."""
        rate_param = (
            {} if self.learning_rate is None else {"learning_rate": self.learning_rate}
        )
        return self.penalties._asdict() | rate_param


@dataclass(frozen=True)
class FactorModel:
    """User and movie tables with `n_ratings` and `factors`, keyed by their original ids."""

    settings: FactorSettings
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped `prediction`, which is null for unseen ids."""
        users = self.users.selectExpr("user_id", "factors AS _user")
        joined = lookup_users_and_movies(
            pairs, users, self.movies.selectExpr("movie_id", "factors AS _movie")
        )
        predictions = joined.withColumn(
            "prediction", dot("_user", "_movie", self.settings.rank)
        )
        return predictions.drop("_user", "_movie")

    def factors(self) -> DataFrame:
        """Return the union of the user and movie factors, keyed by `entity` and `entity_id`."""
        return union_entities(self.users, self.movies, "n_ratings", "factors")

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        files.write_text(
            spark, f"{path}/settings.json", json.dumps(asdict(self.settings))
        )
        OutputFolder(spark, path).tables(users=self.users, movies=self.movies)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        folder = OutputFolder(spark, path)
        config = json.loads(files.read_text(spark, f"{path}/settings.json"))
        settings = FactorSettings(
            **config | {"penalties": Regularization(*config["penalties"])}
        )
        return cls(settings, folder.read("users"), folder.read("movies"))


@dataclass(frozen=True)
class FactorModels:
    """Models that were trained together, in tables whose `fit_no` is an index into `fits`.

    The tables also have each id's sum of squared training errors, `squares`.
    """

    settings: FactorSettings
    fits: Sequence[FitSpec]
    users: DataFrame
    movies: DataFrame

    def __getitem__(self, fit_no: int) -> FactorModel:
        penalties, _, learning_rate = self.fits[fit_no]
        settings = replace(
            self.settings, penalties=penalties, learning_rate=learning_rate
        )
        tables = (
            table.filter(f"fit_no = {fit_no}") for table in (self.users, self.movies)
        )
        return FactorModel(
            settings, *(table.drop("fit_no", "squares") for table in tables)
        )
