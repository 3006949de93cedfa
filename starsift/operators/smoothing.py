"""Local quadratic regression (LOESS) of mean rating on the square root of the rating count.

Follows Cleveland and Devlin (1988), with tricube weights. Ids with the same count have the same x,
so fits run on activity levels, of which there are fewer than sqrt(2N) for N ratings. Each
evaluation point is a separate window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, size

from starsift.functions.literals import double
from starsift.functions.student import t_critical_value
from starsift.kernels.products import squared_products
from starsift.operators.profiles import activity_levels
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import materialize, release
from starsift.plans.sizing import core_count
from starsift.plans.tiles import group_by_block_pairs
from starsift.sources.tables import create_small_dataframe

# Defaults: the fraction of ids used in each local fit, and the number of evaluation points.
SPAN = 0.75
N_POINTS = 80

_NORMAL_QUANTILE_95 = 1.96
_LEVELS_PER_TASK = 2_000_000
_MIN_BLOCKS = 2
# A trace below this is floating-point noise: the curve interpolates every observation.
_MIN_DEGREES_OF_FREEDOM = 1e-9

_POINT_WINDOW = "OVER (PARTITION BY entity, point_no)"


def rating_trend(
    stats: DataFrame, span: float = SPAN, n_points: int = N_POINTS
) -> DataFrame:
    """Return each entity type's smoothed mean rating (`fit`) at `n_points` evenly spaced `x0`.

    `radius` is the local bandwidth at each point. `fit` is null where fewer than three distinct x
    values have nonzero weight.
    """
    return _fit_loess_curve(_levels(stats), span, n_points).drop("weight_norm")


def rating_trend_band(
    stats: DataFrame, span: float = SPAN, n_points: int = N_POINTS
) -> DataFrame:
    """Return `rating_trend` with the `half_width` of a pointwise 95% confidence band.

    Each fitted value is a weighted sum of the per-id means, so its standard error is the norm of
    the weights (`weight_norm`) times the residual standard deviation (`residual_sd`).
    """
    levels = materialize(_levels(stats))
    residual_sd_by_entity = _residual_sd(levels, span)
    return (
        _fit_loess_curve(levels, span, n_points)
        .join(broadcast(residual_sd_by_entity), "entity", "left")
        .selectExpr(
            "*",
            f"{double(_NORMAL_QUANTILE_95)} * residual_sd * weight_norm AS half_width",
        )
    )


def movie_trend_band(stats: DataFrame) -> DataFrame:
    """Return `rating_trend_band` for movies only."""
    return rating_trend_band(stats.filter("entity = 'movie'")).drop("entity", "radius")


def rating_trend_t_band(
    stats: DataFrame,
    span: float = SPAN,
    n_points: int = N_POINTS,
    confidence: float = 0.95,
) -> DataFrame:
    """Return `rating_trend_band`, corrected for the degrees of freedom used by the fit.

    Let L be the smoother matrix mapping per-id means to fitted values, and R = (I - L)(I - L)'. The
    variance is the residual sum of squares divided by tr(R). The band uses Student's t with
    tr(R)^2 / tr(R^2) `degrees_of_freedom`. Both traces are exact. Ids without a fitted value are
    excluded, and the band is null when no residual degrees of freedom remain.
    """
    levels = materialize(_levels(stats))
    residual_rows = materialize(_residual_rows(levels, span))
    totals = residual_rows.groupBy("entity").agg(
        F.sum("squares"),
        expr("sum(n_ids - 1)"),
        F.sum("row_squares"),
        F.sum(size("vectors")),
    )
    band_params = []
    for entity, rss, within_dof, row_squares, n_entries in totals.collect():
        if (trace := within_dof + row_squares) > _MIN_DEGREES_OF_FREEDOM:
            entity_rows = residual_rows.filter(col("entity") == entity).select(
                "point_no", "vectors"
            )
            tiles = group_by_block_pairs(
                entity_rows, "point_no", _MIN_BLOCKS + n_entries // _LEVELS_PER_TASK
            )
            partial_sums = tiles.applyInArrow(squared_products, "total double")
            dof = max(
                1.0,
                trace**2 / (within_dof + partial_sums.agg(F.sum("total")).first()[0]),
            )
            residual_sd = math.sqrt(rss / trace)
            band_params.append(
                (entity, residual_sd, dof, t_critical_value(confidence, dof))
            )
    release(residual_rows)
    schema = "entity string, residual_sd double, degrees_of_freedom double, t double"
    return (
        _fit_loess_curve(levels, span, n_points)
        .join(
            broadcast(create_small_dataframe(stats.sparkSession, band_params, schema)),
            "entity",
            "left",
        )
        .selectExpr(
            "* EXCEPT (radius, t)", "t * residual_sd * weight_norm AS half_width"
        )
    )


def _levels(stats: DataFrame) -> DataFrame:
    return activity_levels(stats).selectExpr(
        "entity",
        "n_ratings",
        "n_ids",
        "variance",
        "sqrt(n_ratings) AS x",
        "mean_rating AS y",
    )


def _fit_loess_curve(levels: DataFrame, span: float, n_points: int) -> DataFrame:
    grid = (
        levels.selectExpr(
            "*",
            "min(x) OVER (PARTITION BY entity) AS lowest",
            "max(x) OVER (PARTITION BY entity) AS highest",
        )
        .selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .selectExpr(
            "*", f"lowest + (highest - lowest) * point_no / {n_points - 1} AS x0"
        )
        .repartition(core_count(levels.sparkSession), "entity", "point_no")
    )
    return (
        _with_influence(_with_local_bases(grid, span))
        .groupBy("entity", "point_no")
        .agg(
            expr("max(x0) AS x0"),
            expr("max(radius) AS radius"),
            expr("max(mean_y) + sum(influence * (y - mean_y)) AS fit"),
            expr("sqrt(sum(influence * influence / n_ids)) AS weight_norm"),
        )
    )


def _with_influence(bases: DataFrame) -> DataFrame:
    """Add `influence`, the total weight of each level in the fit at the evaluation point."""
    linear, quadratic = _basis_at("x0")
    influence = f"w * (1 / sum_w + p1 * {linear} / norm1 + p2 * {quadratic} / norm2)"
    return bases.selectExpr("*", f"if(solvable, {influence}, NULL) AS influence")


def _bases_at_levels(levels: DataFrame, span: float) -> DataFrame:
    """Apply `_with_local_bases` with each level as an evaluation point; `own_ids` is its id count."""
    n_partitions = levels.count() ** 2 // _LEVELS_PER_TASK + core_count(
        levels.sparkSession
    )
    points = levels.selectExpr(
        "entity", "n_ratings AS point_no", "x AS x0", "n_ids AS own_ids"
    )
    pairs = lookup_join(
        points.repartition(n_partitions, "entity", "point_no"), levels, "entity"
    )
    return _with_local_bases(pairs, span)


def _residual_rows(levels: DataFrame, span: float) -> DataFrame:
    """Return each fitted level's residual sum of squares (`squares`) and row of I - L (`vectors`).

    Within-level contrasts are unchanged by I - L, and each adds 1 to both traces. The reduced
    matrix has one row and one column per level, scaled by the square root of the level's id count.
    """
    is_diagonal = "n_ratings = point_no"
    weight = f"int({is_diagonal}) - influence"
    return (
        _with_influence(_bases_at_levels(levels, span))
        .filter("solvable")
        .selectExpr("*", f"({weight}) * sqrt(own_ids / n_ids) AS entry")
        .groupBy("entity", "point_no", col("own_ids").alias("n_ids"))
        .agg(
            expr(f"sum(({weight}) * (y - mean_y)) AS residual"),
            expr(f"max(if({is_diagonal}, variance, NULL)) AS variance"),
            expr("sum(entry * entry) AS row_squares"),
            expr("sort_array(collect_list(struct(n_ratings, entry))).entry AS vectors"),
        )
        .withColumn("squares", expr("n_ids * (variance + residual * residual)"))
    )


def _residual_sd(levels: DataFrame, span: float) -> DataFrame:
    """Compute the RMS residual between each id's mean rating and the local fit at its x."""
    return (
        _bases_at_levels(levels, span)
        .selectExpr(
            "*",
            f"sum(w * p1 * (y - mean_y)) {_POINT_WINDOW} AS along1",
            f"sum(w * p2 * (y - mean_y)) {_POINT_WINDOW} AS along2",
        )
        .filter("solvable AND n_ratings = point_no")
        .selectExpr(
            "*", "y - mean_y - p1 * along1 / norm1 - p2 * along2 / norm2 AS residual"
        )
        .groupBy("entity")
        .agg(
            expr(
                "sqrt(sum(n_ids * (variance + residual * residual)) / sum(n_ids)) AS residual_sd"
            )
        )
    )


def _with_local_bases(df: DataFrame, span: float) -> DataFrame:
    """Add each level's local tricube weight `w` and the basis polynomials `p1` and `p2` at its x.

    1, `p1` and `p2` are orthogonal under the weights, so a fit reduces to three projections. The
    normal equations would be ill-conditioned at points far from the data, which a single very
    active account is enough to cause.
    """
    distance_window = "OVER (PARTITION BY entity, point_no ORDER BY gap)"
    linear, quadratic = _basis_at("x")
    steps = [
        ["abs(x - x0) AS gap"],
        [
            f"sum(n_ids) {distance_window} AS ids_within",
            f"greatest(1, floor({double(span)} * sum(n_ids) {_POINT_WINDOW})) AS ids_wanted",
        ],
        [f"min(if(ids_within >= ids_wanted, gap, NULL)) {_POINT_WINDOW} AS radius"],
        ["if(gap < radius, n_ids * pow(1 - pow(gap / radius, 3), 3), 0D) AS w"],
        [
            f"count_if(w > 0) {_POINT_WINDOW} AS n_weighted",
            f"sum(w) {_POINT_WINDOW} AS sum_w",
            f"try_divide(sum(w * x) {_POINT_WINDOW}, sum(w) {_POINT_WINDOW}) AS mean_x",
            f"try_divide(sum(w * y) {_POINT_WINDOW}, sum(w) {_POINT_WINDOW}) AS mean_y",
        ],
        [f"{linear} AS p1"],
        [
            f"sum(w * p1 * p1) {_POINT_WINDOW} AS norm1",
            f"sum(w * p1 * p1 * p1) {_POINT_WINDOW} AS skew",
        ],
        [f"{quadratic} AS p2"],
        [f"sum(w * p2 * p2) {_POINT_WINDOW} AS norm2"],
        ["n_weighted >= 3 AND norm2 > 0 AS solvable"],
    ]
    for exprs in steps:
        df = df.selectExpr("*", *exprs)
    return df


def _basis_at(x: str) -> tuple[str, str]:
    linear = f"({x} - mean_x)"
    return (
        linear,
        f"({linear} * ({linear} - try_divide(skew, norm1)) - try_divide(norm1, sum_w))",
    )
