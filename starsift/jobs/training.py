"""Resumable gradient descent training that supports extra epochs and incremental updates.

An executor failure loses only its running tasks, but an application failure would lose every
epoch. Each epoch is therefore checkpointed as a complete model, including step sizes.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, sqrt

from starsift.functions.metrics import dot
from starsift.models import curves, descent
from starsift.models.als import union_as_parts
from starsift.models.descent import DESCENT_SETTINGS
from starsift.models.factors import FactorModel, FactorSettings
from starsift.plans.scratch import materialize, release
from starsift.sources.output import OutputFolder, compute_fingerprint

EPOCHS_PER_BATCH = 5

_TRIPLE_COLUMNS = ("user_id", "movie_id", "rating")


@dataclass(frozen=True)
class GradientDescentRun:
    """A folder of model checkpoints for training `epochs` and subsequent incremental `batches`."""

    folder: OutputFolder

    def train(
        self, ratings: DataFrame, settings: FactorSettings = DESCENT_SETTINGS
    ) -> GradientDescentRun:
        """Run the remaining epochs, producing the same result as an uninterrupted run.

        Only `iterations` may differ from earlier calls, and only until the first batch is applied.
        """
        self._claim(ratings, settings)
        completed_epochs = len(self._epochs.names())
        if completed_epochs >= settings.iterations:
            return self
        if self._batches.names():
            raise ValueError(
                f"the batches in '{self.folder.path}' rest on epoch {completed_epochs}"
            )

        def save_checkpoint(model: FactorModel) -> None:
            epoch_settings = replace(
                settings, iterations=completed_epochs + model.settings.iterations
            )
            self._epochs.publish(
                f"{epoch_settings.iterations:06d}",
                replace(model, settings=epoch_settings).save,
            )

        resume_settings = replace(
            settings, iterations=settings.iterations - completed_epochs
        )
        final_model = descent.descend_from(
            self.trained() if completed_epochs else None,
            ratings,
            resume_settings,
            save_checkpoint,
        )
        release(final_model.users, final_model.movies)
        return self

    def absorb(
        self, batch: DataFrame, epochs: int = EPOCHS_PER_BATCH
    ) -> GradientDescentRun:
        """Update the current model with new ratings. Reapplying an identical batch is a no-op."""
        fingerprint = compute_fingerprint(batch)
        if not any(name.endswith(fingerprint) for name in self._batches.names()):
            self._add_batch(fingerprint, batch, epochs)
        return self

    def absorb_feed(
        self, events: DataFrame, epochs: int = EPOCHS_PER_BATCH
    ) -> GradientDescentRun:
        """Train on events with an unprocessed `event_id`, so the feed can grow or be replayed."""
        new_events = events.select("event_id", *_TRIPLE_COLUMNS).dropDuplicates(
            ["event_id"]
        )
        event_tables = (f"{name}/events" for name in self._batches.names())
        if existing_tables := list(filter(self._batches.has, event_tables)):
            new_events = new_events.join(
                self._batches.read(*existing_tables), "event_id", "left_anti"
            )
        batch = materialize(new_events)
        if not batch.isEmpty():
            self._add_batch("feed", batch, epochs, event_ids=batch.select("event_id"))
        release(batch)
        return self

    def trained(self, epoch: int | None = None) -> FactorModel:
        """Load the checkpoint for `epoch` (1-based), defaulting to the latest epoch."""
        return _load_model_version(
            self._epochs, self._epochs.newest() if epoch is None else f"{epoch:06d}"
        )

    def current(self) -> FactorModel:
        """Load the latest model, after all epochs and incremental batches."""
        batch_names = self._batches.names()
        return (
            _load_model_version(self._batches, batch_names[-1])
            if batch_names
            else self.trained()
        )

    def curve(self, ratings: DataFrame, holdout_df: DataFrame) -> DataFrame:
        """Return each epoch's error and `loss` on the training `ratings`, and its holdout error.

        Cold-start holdout rows are excluded. All epochs are scored in a single pass over the data.
        """
        settings = self.trained().settings
        self._claim(ratings, settings)
        histories = self._history("users"), self._history("movies")
        errors = curves.training_curve(
            union_as_parts(ratings, holdout_df), *histories, settings
        )
        return curves.with_loss(errors, *histories, settings).orderBy("iteration")

    def changes(self) -> DataFrame:
        """Return each current factor vector and how the incremental batches changed it.

        `n_new` is the number of ratings added by batches. `moved` is the Euclidean distance from
        the last epoch's vector, and is null for IDs first seen in a batch.
        """
        join_keys = ["entity", "entity_id"]
        current_model = self.current()
        baseline_df = self.trained().factors().toDF(*join_keys, "n_before", "before")
        joined_df = current_model.factors().join(baseline_df, join_keys, "left")
        delta_df = joined_df.withColumn(
            "shift", expr("zip_with(factors, before, (a, b) -> a - b)")
        )
        distance = sqrt(dot("shift", "shift", current_model.settings.rank)).alias(
            "moved"
        )
        n_new = expr("n_ratings - ifnull(n_before, 0) AS n_new")
        return delta_df.select(*join_keys, "n_ratings", n_new, distance, "factors")

    @property
    def _epochs(self) -> OutputFolder:
        return self.folder / "epochs"

    @property
    def _batches(self) -> OutputFolder:
        return self.folder / "batches"

    def _add_batch(
        self,
        label: str,
        batch: DataFrame,
        epochs: int,
        event_ids: DataFrame | None = None,
    ) -> None:
        """Train on `batch`, then atomically publish the updated model with any `event_ids`."""

        def write(path: str) -> None:
            model = self.current()
            updated_model = descent.absorb(
                model, batch, replace(model.settings, iterations=epochs)
            )
            updated_model.save(path)
            release(updated_model.users, updated_model.movies)
            if event_ids is not None:
                OutputFolder(self.folder.spark, path).table("events", event_ids)

        self._batches.publish(f"{len(self._batches.names()):06d}-{label}", write)

    def _claim(self, ratings: DataFrame, settings: FactorSettings) -> None:
        fixed_settings = {
            name: value
            for name, value in asdict(settings).items()
            if name != "iterations"
        }
        self.folder.claim(
            "descent", ratings=ratings.select(*_TRIPLE_COLUMNS), **fixed_settings
        )

    def _history(self, table: str) -> DataFrame:
        epoch_dfs = (
            self._epochs.read(f"{name}/{table}").withColumn("iteration", lit(int(name)))
            for name in self._epochs.names()
        )
        return reduce(lambda acc, df: acc.union(df), epoch_dfs)


def _load_model_version(versions: OutputFolder, name: str) -> FactorModel:
    return descent.require_finite(
        FactorModel.load(versions.spark, (versions / name).path)
    )
