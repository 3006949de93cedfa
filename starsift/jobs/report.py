"""Publish the data for the report's charts and rankings as atomic, versioned snapshots."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsift.models.bias import fit_raw, movie_totals
from starsift.models.bias_tuning import PENALTY_GRID, fit_family, sweep_penalty
from starsift.models.evaluation import bias_scoreboard
from starsift.models.rankings import top_movies, top_movies_with_raw_rank
from starsift.operators import (
    catalogue,
    clustering,
    distances,
    distributions,
    profiles,
    smoothing,
)
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize
from starsift.sources.output import OutputFolder

# Maps each report table to the column whose absolute values sum to its manifest control total.
CONTROL_COLUMNS = {
    "rating_distribution": "n_ratings",
    "rating_profiles": "mean_rating",
    "activity_histogram": "n_ids",
    "spread_density": "density",
    "rating_trend_band": "weight_norm",
    "cluster_top_users": "height",
    "dendrogram_order": "join_height",
    "distance_heatmap": "z_score",
    "heatmap_order": "row_mean",
    "bias_histogram": "center",
    "title_counts": "n_movies",
    "top_movies_raw": "effect",
    "lambda_sweep": "rmse",
    "top_movies_regularized": "effect",
    "bias_scoreboard": "rmse",
}


@dataclass(frozen=True)
class Report:
    """A folder of numbered report versions, each published atomically with a single rename."""

    editions: OutputFolder

    def publish(
        self, ratings: DataFrame, holdout_df: DataFrame, movies: DataFrame
    ) -> OutputFolder:
        """Return the report version for these valid ratings, writing it unless already current."""

        def write(path: str) -> None:
            _write_report_version(
                OutputFolder(self.editions.spark, path), ratings, holdout_df, movies
            )

        self.editions.publish(
            self.editions.name_for(ratings, holdout_df, movies), write
        )
        return self.current()

    def current(self) -> OutputFolder:
        """Return the latest version. It is immutable; read all tables from it for consistency."""
        return self.editions / self.editions.newest()


def _write_report_version(
    output: OutputFolder, ratings: DataFrame, holdout_df: DataFrame, movies: DataFrame
) -> None:
    """Materialize four aggregates of the ratings and derive all report tables from them."""
    counts_query = ratings.groupBy("movie_id", "rating").agg(
        expr("count(*) AS n_ratings")
    )
    stats_with_totals, counts = run_concurrently(
        output.spark,
        lambda: materialize(
            profiles.entity_stats(ratings, expr("sum(rating) AS total"))
        ),
        lambda: materialize(counts_query),
    )
    stats = stats_with_totals.drop("total")
    totals = materialize(movie_totals(counts))
    top_ids = distances.top_ids(ratings, stats=stats)
    user_distances, bias_models = run_concurrently(
        output.spark,
        lambda: materialize(distances.top_user_table(ratings, top_ids)),
        lambda: fit_family(ratings, PENALTY_GRID, totals=totals),
    )
    output.tables(
        rating_distribution=lambda: profiles.rating_distribution(
            counts, "sum(n_ratings)"
        ),
        rating_profiles=lambda: profiles.rating_profiles(stats),
        activity_histogram=lambda: distributions.activity_histogram(stats),
        spread_density=lambda: distributions.rating_sd_density(stats),
        rating_trend_band=lambda: smoothing.movie_trend_band(stats),
        cluster_top_users=lambda: clustering.merge_tree(user_distances, "n_users"),
        dendrogram_order=lambda: clustering.dendrogram_order(user_distances),
        distance_heatmap=lambda: distances.distance_heatmap(user_distances),
        heatmap_order=lambda: clustering.heatmap_order(user_distances),
        bias_histogram=lambda: distributions.effect_histogram(
            fit_raw(ratings, stats_with_totals).effects()
        ),
        title_counts=lambda: catalogue.title_counts(totals, movies),
        top_movies_raw=lambda: top_movies(ratings, movies, penalty=0.0, totals=totals),
        lambda_sweep=lambda: sweep_penalty(bias_models, holdout_df),
        top_movies_regularized=lambda: top_movies_with_raw_rank(
            ratings, movies, totals=totals
        ),
        bias_scoreboard=lambda: bias_scoreboard(bias_models, holdout_df),
    )
    manifest_entries = (
        output.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"ifnull(sum(abs(double({column}))), 0D) AS control_total",
        )
        for name, column in CONTROL_COLUMNS.items()
    )
    output.table("manifest", reduce(DataFrame.union, manifest_entries).coalesce(1))
