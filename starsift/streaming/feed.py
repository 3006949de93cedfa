"""Tables maintained incrementally from the rating event stream.

Each job consumes `stream_events`, and its table can be read at any time, even by other applications.
Writes are keyed by batch ID, so a restart neither loses nor duplicates events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.literals import double
from starsift.functions.metrics import TARGET_RMSE
from starsift.models.bias import PENALTY, BiasModel
from starsift.operators.profiles import TOP_SIZE
from starsift.plans.ordering import top_k_per_group
from starsift.sources.merge_table import MergeTable
from starsift.sources.output import OutputFolder, VersionedTableWriter
from starsift.streaming.runner import start_foreach_batch


class LatestRatings:
    """The latest rating per user and movie by `rated_at`, with ties broken by highest `event_id`."""

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        self._table = MergeTable(
            output / "latest_ratings",
            "user_id bigint, movie_id bigint,"
            " version struct<rated_at timestamp_ntz, event_id bigint, rating double>,"
            " n_events bigint",
            {"version": "max", "n_events": "sum"},
        )

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        updates_df = events.selectExpr(
            "user_id",
            "movie_id",
            "struct(rated_at, event_id, rating) AS version",
            "1L AS n_events",
        )
        return start_foreach_batch(updates_df, self.output, self._table.apply, interval)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "user_id",
            "movie_id",
            "version.event_id",
            "version.rating",
            "version.rated_at",
            "n_events",
        )


class MovieEffects:
    """Rating count, mean and regularized effect per movie over historical and streamed ratings.

    Any event changes the global mean and therefore every effect. Each micro-batch writes a new
    version of the table (one row per movie), using only the previous version and its own events.
    A run retains its latest `keep` versions, so a reader must finish within `keep` - 1 batches.
    """

    def __init__(
        self, output: OutputFolder, penalty: float = PENALTY, keep: int = 10
    ) -> None:
        self.output = output
        self.penalty = penalty
        self._versions = output / "movie_effects"
        self._recent = VersionedTableWriter(self._versions, keep)

    def start(
        self, history: DataFrame, events: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        self.output.claim("movie-effects", penalty=self.penalty)
        base_exprs = ("movie_id", "1L AS n_ratings", "rating AS total")
        self._store(0, history.selectExpr(*base_exprs, "0L AS n_new"))

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_df = self._versions.read(_format_version_name(batch_id))
            self._store(
                batch_id + 1,
                previous_df.select(*batch_df.columns).unionByName(batch_df),
            )

        return start_foreach_batch(
            events.selectExpr(*base_exprs, "1L AS n_new"),
            self.output,
            merge_batch,
            interval,
        )

    def read(self) -> DataFrame:
        return self._versions.read(*self._versions.names()[-1:]).drop("total")

    def _store(self, version: int, df: DataFrame) -> None:
        totals_df = df.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in ("n_ratings", "n_new", "total"))
        )
        global_mean = df.selectExpr("sum(total) / sum(n_ratings)").scalar()
        effects_df = totals_df.withColumn("mu", global_mean).selectExpr(
            "* EXCEPT (mu)",
            "total / n_ratings AS mean_rating",
            f"(total - n_ratings * mu) / (n_ratings + {double(self.penalty)}) AS effect",
        )
        self._recent.add(_format_version_name(version), effects_df)


class DailyError:
    """Prediction coverage and RMSE of a fixed model, per log date."""

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        self._table = MergeTable(
            output / "daily_error",
            "log_date date, n_events bigint, n_scored bigint, squared_error double",
            {"n_events": "sum", "n_scored": "sum", "squared_error": "sum"},
        )

    def start(
        self, model: BiasModel, events: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = model.predict(batch_df).selectExpr(
                "date(logged_at) AS log_date",
                "1L AS n_events",
                "bigint(prediction IS NOT NULL) AS n_scored",
                "pow(rating - prediction, 2) AS squared_error",
            )
            self._table.apply(scored_df, batch_id)

        return start_foreach_batch(events, self.output, score_batch, interval)

    def read(self, target_rmse: float = TARGET_RMSE) -> DataFrame:
        rmse_expr = "sqrt(try_divide(squared_error, n_scored))"
        return self._table.read().selectExpr(
            "* EXCEPT (squared_error)",
            f"{rmse_expr} AS rmse",
            f"{rmse_expr} < {double(target_rmse)} AS meets_goal",
        )


class WeeklyMostRated:
    """The most rated movies per week. All counts are retained, so late events can update any week."""

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        self._table = MergeTable(
            output / "weekly_counts",
            "week_start date, movie_id bigint, n_ratings bigint, total double",
            {"n_ratings": "sum", "total": "sum"},
        )

    def start(self, events: DataFrame, interval: str | None = None) -> StreamingQuery:
        updates_df = events.filter("rated_at IS NOT NULL").selectExpr(
            "date_sub(date(rated_at), weekday(date(rated_at))) AS week_start",
            "movie_id",
            "1L AS n_ratings",
            "rating AS total",
        )
        return start_foreach_batch(updates_df, self.output, self._table.apply, interval)

    def read(self, k: int = TOP_SIZE) -> DataFrame:
        order_by = [desc("n_ratings"), "movie_id"]
        return top_k_per_group(
            self._table.read(), "week_start", order_by, k
        ).selectExpr(
            "week_start",
            "rank_no",
            "movie_id",
            "n_ratings",
            "total / n_ratings AS mean_rating",
        )


def _format_version_name(version: int) -> str:
    return f"version-{version:09d}"
