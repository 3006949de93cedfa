"""Incremental updates for stored tables and models. All updates are idempotent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from starsift.functions.ratings import RATING_COLUMNS
from starsift.models.bias import PENALTY, BiasModel, fit_from_cells, movie_totals
from starsift.models.factors import FactorModel
from starsift.models.fold_in import fold_in_users
from starsift.operators.entities import aggregate_rating_cells
from starsift.operators.splits import filter_cold_rows
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, release
from starsift.sources.merge_table import MergeTable
from starsift.sources.output import OutputFolder


def move_cold_start_rows_to_train(
    train: DataFrame, held_out: DataFrame, table: OutputFolder
) -> DataFrame:
    """Write `train`, append the cold-start rows from `held_out`, and return the combined table.

    The `origin` column records each row's source. Appended rows are no longer cold-start, so a
    rerun appends nothing.
    """
    if not table.names():
        table.append(train.selectExpr(*RATING_COLUMNS, "'train' AS origin"))
    cold_start_rows = filter_cold_rows(held_out, table.read_all())
    table.append(cold_start_rows.selectExpr(*RATING_COLUMNS, "'returned' AS origin"))
    return table.read_all()


class CurrentRatings:
    """A persisted table with the current rating for each (user, movie) pair.

    Conflicts are resolved by latest `rated_at` (null is oldest), then highest `event_id` (null for
    historical rows), then highest rating. This is a max aggregation, so upserts are idempotent.
    """

    def __init__(self, folder: OutputFolder) -> None:
        self._applied = folder / "_applied"
        self._table = MergeTable(
            folder,
            "user_id bigint, movie_id bigint, in_history boolean,"
            " version struct<rated_at timestamp_ntz, event_id bigint, rating double>",
            {"in_history": "max", "version": "max"},
        )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from historical ratings, unless it already exists."""
        self._apply(0, history.selectExpr("*", "bigint(NULL) AS event_id"))

    def merge(self, events: DataFrame) -> None:
        """Upsert valid events, writing only the (user, movie) pairs affected by new events."""
        new_events = materialize(_get_unapplied_events(self._applied, events))
        if not new_events.isEmpty():
            self._apply(max(1, self._table.batch_count()), new_events)
            self._applied.append(new_events.select("event_id"))
        release(new_events)

    def read(self) -> DataFrame:
        """Return each pair's current rating and merge `outcome`: kept, updated or inserted."""
        return self._table.read().selectExpr(
            "user_id",
            "movie_id",
            "version.rating AS rating",
            "version.rated_at AS rated_at",
            "CASE WHEN NOT in_history THEN 'inserted'"
            " WHEN version.event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome",
        )

    def _apply(self, batch_id: int, df: DataFrame) -> None:
        version = "struct(rated_at, event_id, rating) AS version"
        self._table.apply(
            df.selectExpr("*", "event_id IS NULL AS in_history", version), batch_id
        )


@dataclass(frozen=True)
class RefreshableBiasModel:
    """A saved bias model with one version per batch of new events.

    New ratings change the global mean and the movie effects, which in turn change every user
    effect. The folder therefore also stores the `history`, aggregated into (user, movie) cells,
    and the applied `events`. A refresh updates the saved movie totals incrementally and recomputes
    the user effects in one pass over the cells.
    """

    folder: OutputFolder

    def start_from(self, ratings: DataFrame, penalty: float = PENALTY) -> BiasModel:
        """Return the initial model version, fitting it if it doesn't exist yet."""
        self.folder.claim("bias", penalty=penalty)
        cells = self.folder.table("history", aggregate_rating_cells(ratings))
        return self._version(
            0, lambda: fit_from_cells(cells, movie_totals(cells), penalty)
        )

    def refresh(self, events: DataFrame) -> BiasModel:
        """Apply each new valid event as an additional rating and return the latest version."""
        event_log = self.folder / "events"
        _append_new_events(event_log, events)
        return self._version(len(event_log.names()), self._refit)

    def _refit(self) -> BiasModel:
        versions = self.folder / "versions"
        event_log = self.folder / "events"
        latest_version = versions.names()[-1]
        previous_model = BiasModel.load(
            self.folder.spark, f"{versions.path}/{latest_version}"
        )
        cell_exprs = ("user_id", "movie_id", "1L AS n_ratings", "rating")
        pending_cells = event_log.read(
            *event_log.names()[int(latest_version) :]
        ).selectExpr(*cell_exprs)
        movie_means = previous_model.movies.selectExpr(
            "movie_id", "n_ratings", "total / n_ratings AS rating"
        )
        totals = movie_totals(movie_means.unionByName(pending_cells.drop("user_id")))
        cells = self.folder.read("history").unionByName(
            event_log.read_all().selectExpr(*cell_exprs)
        )
        return fit_from_cells(cells, totals, previous_model.penalty)

    def _version(self, n_batches: int, fit: Callable[[], BiasModel]) -> BiasModel:
        return (self.folder / "versions").model(f"{n_batches:06d}", BiasModel, fit)


def compare_effects(before: BiasModel, after: BiasModel) -> DataFrame:
    """Return each user's and movie's rating count and effect before and after a refresh."""
    join_keys = ["entity", "entity_id"]
    before_df = before.effects().selectExpr(
        *join_keys, "n_ratings AS n_before", "effect AS effect_before"
    )
    after_df = after.effects().selectExpr(
        *join_keys, "n_ratings AS n_after", "effect AS effect_after"
    )
    return before_df.join(after_df, join_keys, "right").fillna({"n_before": 0})


@dataclass(frozen=True)
class FoldedInUsers:
    """Users folded into a saved factor model after training.

    Their factors and events are stored alongside the model, so loading the model still returns
    exactly what was trained. When a user rates again, their factors are recomputed from all of
    their events.
    """

    saved: OutputFolder

    def add(self, events: DataFrame) -> None:
        """Fold in unseen users from their valid events for known movies, applying each event once."""
        model = FactorModel.load(self.saved.spark, self.saved.path)
        event_log = self.saved / "added_events"
        added_users = self.saved / "added_users"
        unseen_user_events = lookup_join(
            events, model.users.select("user_id"), "user_id", how="left_anti"
        )
        movies = model.movies.select("movie_id")
        eligible_events = lookup_join(
            unseen_user_events, movies, "movie_id", how="left_semi", source=events
        )
        _append_new_events(event_log, eligible_events)
        for batch in sorted(set(event_log.names()) - set(added_users.names())):
            affected_users = materialize(
                event_log.read(batch).select("user_id").distinct()
            )
            user_events = lookup_join(
                self.events(), affected_users, "user_id", how="left_semi"
            )
            added_users.table(batch, fold_in_users(model, user_events))
            release(affected_users)

    def events(self) -> DataFrame:
        """Return the folded-in users' ratings, which must be excluded from their recommendations."""
        return (self.saved / "added_events").read_all()

    def users(self) -> DataFrame:
        """Return the latest `n_ratings` and `factors` for each folded-in user."""
        versions = (self.saved / "added_users").read_all()
        return versions.groupBy("user_id").agg(
            F.max("n_ratings").alias("n_ratings"),
            max_by("factors", "n_ratings").alias("factors"),
        )

    def extended_model(self) -> FactorModel:
        model = FactorModel.load(self.saved.spark, self.saved.path)
        return replace(model, users=model.users.unionByName(self.users()))


def _get_unapplied_events(event_log: OutputFolder, events: DataFrame) -> DataFrame:
    """Deduplicate `events` and drop those whose `event_id` is already in `event_log`."""
    deduped = events.distinct()
    return (
        deduped.join(event_log.read_all(), "event_id", "left_anti")
        if event_log.names()
        else deduped
    )


def _append_new_events(event_log: OutputFolder, events: DataFrame) -> None:
    columns = ("event_id", "user_id", "movie_id", "rating")
    new_events = materialize(_get_unapplied_events(event_log, events.select(*columns)))
    event_log.append(new_events)
    release(new_events)
