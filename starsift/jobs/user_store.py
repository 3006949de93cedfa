"""Ratings and models bucketed by user, for repeated scoring without a shuffle.

User effects and factors grow with the user base and soon become too large to broadcast, after which
every lookup shuffles the ratings. This store shuffles once, on write. All tables are bucketed and
sorted by `user_id` and `slice`, so a lookup is a sort-merge join of one ratings file with one users
file.

`slice` is a salt, and is 0 for non-skewed users. A skewed user, such as a shared account, is salted
across slices from 1 upwards, with the effect or factors replicated to each. A late-skewed user
(listed under `latecomers`) is skewed only in a table that the store wasn't sized for, and is salted
across slices from -1 downwards in that table. The models aren't replicated to negative slices, so
only those rows fall back to a regular lookup join, and no existing data is rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starsift.functions.literals import double
from starsift.functions.metrics import dot
from starsift.models.bias import BiasModel
from starsift.models.bias_tuning import (
    PENALTY_GRID,
    BiasFamily,
    fit_movies,
    user_aggregates,
)
from starsift.models.factors import FactorModel
from starsift.plans.concurrency import run_concurrently
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, release
from starsift.plans.sizing import core_count
from starsift.plans.skew import with_salt
from starsift.sources.buckets import read_bucketed_table, write_bucketed_table
from starsift.sources.output import OutputFolder
from starsift.sources.tables import create_small_dataframe

ROWS_PER_BUCKET = 20_000_000
# Each user is salted across enough slices that none exceeds this fraction of a bucket.
SALT_BUCKET_FRACTION = 1 / 16

_MAX_BUCKETS = 100_000
_BUCKET_KEYS = ["user_id", "slice"]


@dataclass(frozen=True)
class UserStore:
    """A folder holding a bias model, a factor model and named tables of valid ratings."""

    folder: OutputFolder

    def create(self, fit: Callable[[], BiasModel], **tables: DataFrame) -> UserStore:
        """Size the store for `tables`, then write the tables and bias model if they are missing."""
        self._fill(tables, partial(self.add_model, fit))
        return self

    def create_tables(self, **tables: DataFrame) -> UserStore:
        """Like `create`, but skip the model so that it can be tuned on the stored tables first."""
        self._fill(tables)
        return self

    def add_model(self, fit: Callable[[], BiasModel]) -> None:
        """Save the bias model returned by `fit`, unless one already exists."""
        self.folder.publish("model", lambda path: self._save_effects(fit(), path))

    def add_factors(self, fit: Callable[[], FactorModel]) -> None:
        """Save the factor model returned by `fit`, unless one already exists."""
        self.folder.publish("factors", lambda path: self._save_factors(fit(), path))

    def add(self, name: str, df: DataFrame) -> None:
        """Add a table unless it already exists. Users skewed only in this table are also salted."""
        (self.folder / "tables").claim(name, rows=df)
        self._store(name, df)

    def table(self, name: str) -> DataFrame:
        """Read a stored table. Joining or grouping it by `user_id` and `slice` needs no shuffle."""
        return read_bucketed_table(
            self.folder.spark, f"{self.folder.path}/tables/{name}"
        )

    def with_user_effects(self, name: str) -> DataFrame:
        """Return a stored table with a `user_effect` column, null for unseen users."""
        return self._attach(name, "model", "effect AS user_effect")

    def with_user_factors(self, name: str) -> DataFrame:
        """Return a stored table with a `user_factors` column, null for unseen users."""
        return self._attach(name, "factors", "factors AS user_factors")

    def predict(self, name: str) -> DataFrame:
        """Like `BiasModel.predict`, but avoids a shuffle if the movies are small enough to broadcast."""
        mu = self.folder.read("model/overall").first().mu
        movies = self.folder.read("model/movies").selectExpr(
            "movie_id", "effect AS movie_effect"
        )
        joined = lookup_join(
            self.with_user_effects(name), movies, "movie_id", source=self.table(name)
        )
        return joined.selectExpr(
            "*", f"{double(mu)} + movie_effect + user_effect AS prediction"
        )

    def predict_by_factors(self, name: str) -> DataFrame:
        """Like `FactorModel.predict`, but avoids a shuffle under the same condition as `predict`."""
        rank = self.folder.read("factors/overall").first().rank
        movies = self.folder.read("factors/movies").selectExpr(
            "movie_id", "factors AS _movie"
        )
        joined = lookup_join(
            self.with_user_factors(name), movies, "movie_id", source=self.table(name)
        )
        predictions = joined.withColumn(
            "prediction", dot("user_factors", "_movie", rank)
        )
        return predictions.drop("user_factors", "_movie")

    def scoreboard(self, *names: str) -> DataFrame:
        """Return `n_ratings`, `n_scored` and the `rmse` of scored rows per `split` and `model`.

        Only one row of partial aggregates is shuffled per bucket.
        """
        predictors = {"bias": self.predict, "factors": self.predict_by_factors}
        metrics = (
            predict(name).agg(
                lit(name).alias("split"),
                lit(model_name).alias("model"),
                expr("count(*) AS n_ratings"),
                expr("count(prediction) AS n_scored"),
                expr("sqrt(avg(pow(rating - prediction, 2))) AS rmse"),
            )
            for name in names
            for model_name, predict in predictors.items()
        )
        return reduce(lambda a, b: a.union(b), metrics)

    def scorecards(self, train: str, held_out: str) -> DataFrame:
        """Return rating counts, user effect, and train and held-out RMSE for users in either table.

        Errors are aggregated within buckets, so only salted users' partial sums are shuffled.
        """
        error = "(rating - prediction)"
        partial_aggs = [
            self.predict(name)
            .groupBy(*_BUCKET_KEYS)
            .agg(
                expr(f"count(*) AS n_{suffix}"),
                expr(f"count(prediction) AS scored_{suffix}"),
                expr(f"sum({error} * {error}) AS squares_{suffix}"),
                expr(f"max(user_effect) AS effect_{suffix}"),
            )
            for name, suffix in ((train, "ratings"), (held_out, "probes"))
        ]
        slice_stats = partial_aggs[0].join(
            partial_aggs[1].hint("merge"), _BUCKET_KEYS, "full"
        )
        agg_exprs = (
            (F.max if name.startswith("effect") else F.sum)(name).alias(name)
            for name in slice_stats.drop(*_BUCKET_KEYS).columns
        )
        unsalted, salted = self._whole_and_split(slice_stats, train, held_out)
        user_stats = (
            salted.groupBy("user_id")
            .agg(*agg_exprs)
            .unionByName(unsalted.drop("slice"))
        )
        return user_stats.selectExpr(
            "user_id",
            "ifnull(n_ratings, 0) AS n_ratings",
            "ifnull(n_probes, 0) AS n_probes",
            "ifnull(scored_probes, 0) AS n_scored",
            "ifnull(effect_ratings, effect_probes) AS user_effect",
            "sqrt(try_divide(squares_ratings, scored_ratings)) AS train_rmse",
            "sqrt(try_divide(squares_probes, scored_probes)) AS probe_rmse",
        )

    def sweep_penalty(
        self, train: str, held_out: str, penalties: Sequence[float] = PENALTY_GRID
    ) -> DataFrame:
        """Like `bias_tuning.sweep_penalty`, but users are fitted and scored within their buckets.

        An unsalted user's per-penalty aggregates are never materialized or shuffled: the task that
        computes them also joins them to that user's held-out rows.
        """
        grid = sorted(set(penalties))
        train_df = self.table(train)
        held_out_df = self.table(held_out)
        movies = fit_movies(train_df)
        agg_exprs = user_aggregates(grid)
        train_with_movies = lookup_join(train_df, movies, "movie_id", how="inner")
        unsalted, salted = self._whole_and_split(train_with_movies, train, held_out)
        _, salted_held_out = self._whole_and_split(held_out_df, train, held_out)
        family = BiasFamily(
            grid, (), materialize(salted.groupBy("user_id").agg(*agg_exprs)), movies
        )
        joined = held_out_df.join(
            unsalted.groupBy(*_BUCKET_KEYS).agg(*agg_exprs).hint("merge"), _BUCKET_KEYS
        )
        unsalted_held_out = lookup_join(
            joined, movies, "movie_id", how="inner", source=held_out_df
        )
        return family.sweep(
            unsalted_held_out.unionByName(family.attach(salted_held_out))
        )

    def _attach(self, name: str, model_dir: str, column_expr: str) -> DataFrame:
        """Join a model's user column onto a table. Only late-skewed users' rows may be shuffled."""
        model_users = read_bucketed_table(
            self.folder.spark, f"{self.folder.path}/{model_dir}/users"
        )
        ratings = self.table(name)
        users = model_users.selectExpr(*_BUCKET_KEYS, column_expr)
        joined = ratings.filter("slice >= 0").join(
            users.hint("merge"), _BUCKET_KEYS, "left"
        )
        if (late_skewed := self._latecomers(name)) is None:
            return joined
        deduped_users = users.filter("slice <= 1").drop("slice")
        late_skewed_lookup = materialize(
            lookup_join(deduped_users, late_skewed, "user_id", how="inner")
        )
        return joined.unionByName(
            lookup_join(ratings.filter("slice < 0"), late_skewed_lookup, "user_id")
        )

    def _whole_and_split(
        self, df: DataFrame, *names: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows of users who are unsalted in all the named tables, and the rest."""
        if (late_skewed := self._latecomers(*names)) is None:
            return df.filter("slice = 0"), df.filter("slice <> 0")
        flags = late_skewed.withColumn("_is_late", lit(True))
        flagged = lookup_join(df, flags, "user_id", source=self.table(names[0]))
        is_unsalted = expr("slice = 0 AND _is_late IS NULL")
        return flagged.filter(is_unsalted).drop("_is_late"), flagged.filter(
            ~is_unsalted
        ).drop("_is_late")

    def _latecomers(self, *names: str) -> DataFrame | None:
        folder = self.folder / "latecomers"
        non_empty = [
            name
            for name in names
            if folder.has(name) and not folder.read(name).isEmpty()
        ]
        return (
            folder.read(*non_empty).select("user_id").distinct() if non_empty else None
        )

    def _fill(
        self, tables: dict[str, DataFrame], *concurrent_tasks: Callable[[], None]
    ) -> None:
        for name, df in tables.items():
            (self.folder / "tables").claim(name, rows=df)
        self.folder.publish("layout", partial(self._plan, tables))
        write_tasks = (partial(self._store, name, df) for name, df in tables.items())
        run_concurrently(self.folder.spark, *concurrent_tasks, *write_tasks)

    def _plan(self, tables: dict[str, DataFrame], path: str) -> None:
        spark = self.folder.spark
        user_ids = reduce(
            lambda a, b: a.union(b), (df.select("user_id") for df in tables.values())
        )
        n_rows = user_ids.count()
        n_buckets = min(
            _MAX_BUCKETS, max(core_count(spark), math.ceil(n_rows / ROWS_PER_BUCKET))
        )
        rows_per_salt = _rows_per_salt(n_rows, n_buckets)
        schema = "n_buckets int, rows_per_slice bigint, sized_for array<string>"
        OutputFolder(spark, path).tables(
            buckets=create_small_dataframe(
                spark, [(n_buckets, rows_per_salt, list(tables))], schema
            ),
            split_users=_find_skewed_users(user_ids, rows_per_salt),
        )

    def _store(self, name: str, df: DataFrame) -> None:
        def write(path: str) -> None:
            skewed_users = self._split_users(name, df)
            salted = with_salt(
                lookup_join(df, skewed_users, "user_id"), "abs(n_slices)"
            )
            slice_col = expr("ifnull(int(sign(n_slices)) * (1 + _salt), 0) AS slice")
            self._write(salted.select(*df.columns, slice_col), path)
            release(skewed_users)

        (self.folder / "tables").publish(name, write)

    def _split_users(self, name: str, df: DataFrame) -> DataFrame:
        """Return the users to salt. Late-skewed users are recorded and get a negative `n_slices`."""
        layout = self.folder.read("layout/buckets").first()
        planned = self.folder.read("layout/split_users")
        if name in layout.sized_for:
            return planned

        def find_late_skewed_users() -> DataFrame:
            rows_per_salt = max(
                layout.rows_per_slice, _rows_per_salt(df.count(), layout.n_buckets)
            )
            allocated = planned.withColumnRenamed("n_slices", "n_given")
            required = _find_skewed_users(df, rows_per_salt).join(
                allocated, "user_id", "left"
            )
            return required.filter("n_slices > ifnull(n_given, 1)").drop("n_given")

        late_skewed = (self.folder / "latecomers").table(name, find_late_skewed_users)
        unchanged = planned.join(late_skewed, "user_id", "left_anti")
        return materialize(
            unchanged.union(late_skewed.selectExpr("user_id", "-n_slices"))
        )

    def _save_effects(self, model: BiasModel, path: str) -> None:
        spark = self.folder.spark
        params = create_small_dataframe(
            spark, [(model.mu, model.penalty)], "mu double, penalty double"
        )
        OutputFolder(spark, path).tables(overall=params, movies=model.movies)
        self._write_users(model.users, "effect", path)

    def _save_factors(self, model: FactorModel, path: str) -> None:
        spark = self.folder.spark
        params = create_small_dataframe(spark, [(model.settings.rank,)], "rank int")
        OutputFolder(spark, path).tables(overall=params, movies=model.movies)
        self._write_users(model.users, "factors", path)

    def _write_users(self, users: DataFrame, column: str, path: str) -> None:
        """Write a model's users, replicating skewed users to each slice in the planned layout."""
        joined = lookup_join(users, self.folder.read("layout/split_users"), "user_id")
        slice_expr = "explode(if(n_slices IS NULL, array(0), sequence(1, int(n_slices)))) AS slice"
        self._write(
            joined.selectExpr("user_id", slice_expr, "n_ratings", column),
            f"{path}/users",
        )

    def _write(self, df: DataFrame, path: str) -> None:
        write_bucketed_table(
            df, path, _BUCKET_KEYS, self.folder.read("layout/buckets").first().n_buckets
        )


def _rows_per_salt(n_rows: int, n_buckets: int) -> int:
    return max(1, math.ceil(n_rows / n_buckets * SALT_BUCKET_FRACTION))


def _find_skewed_users(df: DataFrame, rows_per_salt: int) -> DataFrame:
    skewed_users = df.groupBy("user_id").count().filter(f"count > {rows_per_salt}")
    return skewed_users.selectExpr(
        "user_id", f"ceil(count / {rows_per_salt}) AS n_slices"
    )
