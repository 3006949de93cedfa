"""Low-cost approximate statistics, computed from small sketches that Spark merges across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.literals import double
from starsift.kernels.frequent import summarize
from starsift.operators.entities import ENTITY_KEYS
from starsift.plans.scratch import materialize

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def approx_distinct_counts(ratings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct users, movies and pairs per `period`: each year, 'unknown' and 'all'.

    Overall counts merge the yearly HyperLogLog sketches. The default standard error is under 1%.
    """
    key_exprs = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": "xxhash64(user_id, movie_id)",
    }
    yearly_sketches = ratings.groupBy(F.expr("year(rated_at) AS year")).agg(
        F.expr("count(*) AS n_ratings"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {log2_registers}) AS {name}")
            for name, expr in key_exprs.items()
        ),
    )
    return (
        yearly_sketches.selectExpr(
            "*", "explode(array(coalesce(string(year), 'unknown'), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.expr("sum(n_ratings) AS n_ratings"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in key_exprs
            ),
        )
    )


def approx_profile_quantiles(
    stats: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of rating count and mean per entity type, within N / `accuracy` ranks."""
    probabilities = f"array({', '.join(double(p / 100) for p in percentiles)})"
    metrics = ["n_ratings", "mean_rating"]
    estimates = (
        F.expr(
            f"percentile_approx(double({metric}), {probabilities}, {accuracy}) AS {metric}"
        )
        for metric in metrics
    )
    percentile_expr = f"array({', '.join(map(str, percentiles))})[place] AS percent_no"
    return (
        stats.groupBy("entity")
        .agg(F.expr("count(*) AS n_ids"), *estimates)
        .unpivot(["entity", "n_ids"], metrics, "metric", "estimates")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr("entity", "metric", percentile_expr, "n_ids", "estimate")
    )


def approx_heavy_hitters(ratings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all users and movies that account for at least a `min_support` fraction of ratings.

    Ids below 3/4 of that threshold are never returned. Each task emits a fixed-size sketch, and
    `n_estimate` undercounts by at most a quarter of the threshold, regardless of row order.
    """
    sketches = ratings.select(*ENTITY_KEYS.values()).mapInArrow(
        partial(summarize, ENTITY_KEYS, math.ceil(4 / min_support)),
        "entity string, entity_id bigint, count bigint",
    )
    merged = materialize(
        sketches.groupBy("entity", "entity_id").agg(F.expr("sum(count) AS n_estimate"))
    )
    n_total = merged.filter("entity IS NULL").selectExpr("sum(n_estimate)").scalar()
    return merged.withColumn("n_total", n_total).filter(
        f"entity IS NOT NULL AND n_estimate >= {double(0.75 * min_support)} * n_total"
    )
