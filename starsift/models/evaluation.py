"""Model evaluation: error metrics, scoreboards, breakdowns, backtests and bootstrap resampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, when

from starsift.functions.literals import double
from starsift.functions.metrics import TARGET_RMSE, rmse
from starsift.functions.ratings import has_finite_rating
from starsift.models.bias import PENALTY, BiasModel
from starsift.models.bias_tuning import (
    PENALTY_GRID,
    BiasFamily,
    SplitScheme,
    ensure_family,
    best_penalty_index,
    fit_family,
    value_at,
)
from starsift.plans.sizing import repartition_across_cores
from starsift.sources.tables import create_small_dataframe

# Row labels for the scoreboards.
GOAL = "Project Goal"
BASELINE = "Baseline"
MOVIE_BIAS = "With Movie Bias"
MOVIE_AND_USER_BIAS = "With Movie and User bias"
REGULARIZED = "Regularization + Movie + User bias"
FACTORIZATION = "Matrix Factorization"
REGULARIZED_FINAL = "Regularized bias"

# A Poisson count with mean 1 exceeds this with probability below 1e-17.
_MAX_DRAWS = 18


def predict_baselines(raw_model: BiasModel, pairs: DataFrame) -> DataFrame:
    """Add baseline predictions: the mean, mean plus movie effect, and mean plus both effects."""
    return raw_model.predict(pairs).selectExpr(
        *pairs.columns,
        f"{double(raw_model.mu)} AS pred_mean",
        f"{double(raw_model.mu)} + movie_effect AS pred_movie",
        "prediction AS pred_movie_user",
    )


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add `residual` and `squared_error`, null without a prediction or a finite rating."""
    residual = when(has_finite_rating(), expr("rating - prediction"))
    with_residual = predictions.withColumn("residual", residual)
    return with_residual.selectExpr("*", "residual * residual AS squared_error")


def error_by_scope(model: BiasModel, train: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the `rmse` and `n_missing` predictions for `train`, all probes and warm probes."""
    ratings = train.selectExpr(
        "user_id", "movie_id", "rating", "false AS is_probe"
    ).unionByName(
        probes.selectExpr("user_id", "movie_id", "rating", "true AS is_probe")
    )
    scopes = {
        "train": "NOT is_probe",
        "all_probes": "is_probe",
        "warm_probes": "is_probe AND prediction IS NOT NULL",
    }
    summaries = (
        f"struct('{scope}' AS scope, count_if({predicate}) AS n_rows,"
        f" count_if({predicate} AND prediction IS NULL) AS n_missing,"
        f" sqrt(avg(pow(rating - prediction, 2)) FILTER (WHERE {predicate})) AS rmse)"
        for scope, predicate in scopes.items()
    )
    return (
        model.predict(ratings)
        .selectExpr(f"inline(array({', '.join(summaries)}))")
        .withColumn("rmse", expr("if(n_missing = 0, rmse, NULL)"))
    )


def bias_scoreboard(
    train: DataFrame | BiasFamily,
    held_out: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    target_rmse: float = TARGET_RMSE,
) -> DataFrame:
    """Return the `rmse` per `method` for the target, the baseline and three bias models.

    All rows come from one fit and one scoring pass. A family that is already fitted is scored at
    its own penalties.
    """
    family = ensure_family(train, penalties)
    movie_prediction = "mu + movie_offset / n_movie"
    scores = family.attach(held_out).agg(
        expr("count(*) AS n_scored"),
        rmse("mu").alias("baseline"),
        rmse(movie_prediction).alias("with_movie"),
        rmse(f"{movie_prediction} + user_offset / n_user").alias("with_both"),
        family.errors(),
    )
    rows = [
        f"'{GOAL}', NULL, n_scored, {double(target_rmse)}",
        f"'{BASELINE}', NULL, n_scored, baseline",
        f"'{MOVIE_BIAS}', NULL, n_scored, with_movie",
        f"'{MOVIE_AND_USER_BIAS}', NULL, n_scored, with_both",
        f"'{REGULARIZED}', {value_at(family.penalties, 'best')}, n_scored, errors[best]",
    ]
    return scores.withColumn("best", best_penalty_index()).selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (method, penalty, n_scored, rmse)"
    )


def error_by_activity(
    train: DataFrame, held_out: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return the held-out RMSE with and without regularization, by user and movie activity.

    Activity is the number of training ratings, bucketed by power of ten.
    """
    family = fit_family(train, sorted({0.0, penalty}))
    bands = (
        expr(f"bigint(pow(10, floor(log10(n_{entity})))) AS {entity}_band")
        for entity in ("user", "movie")
    )
    return (
        family.attach(held_out)
        .groupBy(*bands)
        .agg(
            expr("count(*) AS n_scored"),
            rmse(family.prediction(0.0)).alias("rmse_unshrunk"),
            rmse(family.prediction(penalty)).alias("rmse_shrunk"),
        )
    )


def yearly_backtest(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Score each `rating_year` with a bias model of all earlier years, fitting all together."""
    dated_ratings = ratings.filter("rated_at IS NOT NULL").selectExpr(
        "user_id", "movie_id", "rating", "year(rated_at) AS rating_year"
    )
    year_counts = dict(sorted(dated_ratings.groupBy("rating_year").count().collect()))
    years = create_small_dataframe(
        ratings.sparkSession,
        zip(
            year_counts,
            accumulate(year_counts.values(), initial=0),
            year_counts.values(),
        ),
        "rating_year int, n_fit bigint, n_ratings bigint",
    )
    all_years = f"CAST(array({', '.join(map(str, year_counts))}) AS array<int>)"
    later_years = f"slice({all_years}, int(array_position({all_years}, rating_year)) + 1, {len(year_counts)})"
    family = fit_family(
        dated_ratings, [penalty], SplitScheme("rating_year", later_years)
    )
    yearly_scores = (
        family.attach(dated_ratings)
        .groupBy("rating_year")
        .agg(
            expr("count(*) AS n_scored"),
            rmse(family.prediction(penalty)).alias("rmse"),
            rmse("mu").alias("baseline_rmse"),
        )
    )
    return years.join(broadcast(yearly_scores), "rating_year", "left").fillna(
        {"n_scored": 0}
    )


def bootstrap_rmse(
    model: BiasModel, probes: DataFrame, n_replicates: int = 200, seed: int = 1987
) -> DataFrame:
    """Return the `rmse` of each bootstrap `replicate` of the probes, along with the `full_rmse`.

    Uses a Poisson bootstrap: each probe's draw count comes from a hash of its `probe_id`. Rows are
    therefore sampled independently, and only one sum per replicate and task is shuffled.
    """
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(n) for n in range(_MAX_DRAWS)
    )
    draw_cases = " ".join(
        f"WHEN chance < {double(p)} THEN {n}" for n, p in enumerate(poisson_cdf)
    )
    uniform_hash = (
        f"xxhash64({int(seed)}L, probe_id, replicate) / {double(2**64)} + 0.5D"
    )
    return (
        with_errors(model.predict(repartition_across_cores(probes)))
        .filter("squared_error IS NOT NULL")
        .selectExpr(
            "probe_id",
            "squared_error",
            f"explode(sequence(1, {n_replicates})) AS replicate",
        )
        .selectExpr("*", f"{uniform_hash} AS chance")
        .selectExpr("*", f"CASE {draw_cases} ELSE {_MAX_DRAWS} END AS draws")
        .groupBy("replicate")
        .agg(
            expr("sum(draws) AS n_drawn"),
            expr("sqrt(try_divide(sum(draws * squared_error), sum(draws))) AS rmse"),
            expr("sqrt(avg(squared_error)) AS full_rmse"),
        )
    )
