"""Histograms and kernel density estimates of per-user and per-movie values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from starsift.functions.literals import double
from starsift.operators.profiles import rating_spread
from starsift.operators.quantiles import exact_quantiles
from starsift.plans.concurrency import run_concurrently
from starsift.plans.scratch import materialize
from starsift.plans.sizing import repartition_across_cores
from starsift.sources.tables import create_small_dataframe

# Densities and spreads below this are floating-point noise and are treated as zero.
_EPSILON = 1e-12
# Beyond this many bandwidths a Gaussian kernel is below 1e-31 of its peak and is safe to truncate.
_KERNEL_RADIUS = 12
BINS_PER_BANDWIDTH = 16


def histogram(
    values: DataFrame, user_bins: int = 30, movie_bins: int = 30
) -> DataFrame:
    """Count each `entity`'s values `x` in right-closed bins centred on multiples of their width.

    Empty bins between non-empty ones are included. Constant values get a single bin of width 0.
    """
    bin_params = values.groupBy("entity").agg(
        expr("min(x) AS lowest"),
        expr(
            f"if(max(x) - min(x) < {_EPSILON}, 0D, max(x) - min(x))"
            f" / (if(entity = 'user', {user_bins}, {movie_bins}) - 1) AS width"
        ),
    )
    bin_counts = (
        values.join(broadcast(bin_params), "entity")
        .selectExpr("*", "if(width = 0, 0L, ceil(x / width - 0.5D)) AS bin_no")
        .groupBy("entity", "lowest", "width", "bin_no")
        .count()
    )
    return (
        bin_counts.groupBy("entity", "lowest", "width")
        .agg(
            expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"),
            expr("sequence(min(bin_no), max(bin_no)) AS bins"),
        )
        .selectExpr("*", "explode(bins) AS bin_no")
        .selectExpr(
            "entity",
            "bin_no",
            "if(width = 0, lowest, bin_no * width) AS center",
            "width",
            "coalesce(counts[bin_no], 0) AS n_ids",
        )
    )


def activity_histogram(
    stats: DataFrame, user_bins: int = 30, movie_bins: int = 15
) -> DataFrame:
    """Bin users and movies by the base-10 logarithm of their rating count."""
    return histogram(
        stats.selectExpr("entity", "log10(n_ratings) AS x"), user_bins, movie_bins
    )


def effect_histogram(effects: DataFrame, bins: int = 30) -> DataFrame:
    """Bin users and movies by their `effect` in a bias model, with bin 0 centred on zero."""
    binned = histogram(effects.selectExpr("entity", "effect AS x"), bins, bins)
    return binned.withColumn("center", expr("bin_no * width"))


def rating_sd_density(
    stats: DataFrame, n_points: int = 512, binned: bool = False
) -> DataFrame:
    """Compute a Gaussian KDE of the rating standard deviation, per entity and activity group.

    An entity's groups share one grid of `n_points`. Each value contributes only to the grid points
    within the kernel radius, and the sums are partially aggregated before the shuffle.

    If `binned`, linear binning splits each value between its two nearest bins, and the bins are
    convolved with the kernel (Wand, 1994). The bin width is a fixed fraction of the bandwidth, so
    at any data size the error is at most 1 / (8 * `BINS_PER_BANDWIDTH` ** 2) of the kernel's peak.
    """
    group_cols = ["entity", "activity_group"]
    values = materialize(rating_spread(stats).select(*group_cols, "sd_rating").dropna())
    kde_params = broadcast(_density_curves(values, group_cols, n_points))

    def grid_bound_sql(round_fn: str, sign: str, default: int) -> str:
        offset = f"sd_rating {sign} {_KERNEL_RADIUS} * bandwidth - lowest"
        index = f"coalesce({round_fn}(try_divide({offset}, step)), {default})"
        return f"int(least(greatest({index}, 0), {n_points - 1}))"

    grid_bounds = f"{grid_bound_sql('floor', '-', 0)}, {grid_bound_sql('ceil', '+', n_points - 1)}"
    weighted = repartition_across_cores(values).withColumn("weight", lit(1))
    kernel_sums = (
        (
            _linear_bins(values.join(kde_params, group_cols), group_cols)
            if binned
            else weighted
        )
        .join(kde_params, group_cols)
        .selectExpr("*", f"explode(sequence({grid_bounds})) AS point_no")
        .selectExpr("*", "(lowest + point_no * step - sd_rating) / bandwidth AS z")
        .groupBy(*group_cols, "point_no")
        .agg(expr("sum(weight * exp(-z * z / 2)) AS kernel_sum"))
    )
    normalizer = f"n_values * bandwidth * {double(math.sqrt(2 * math.pi))}"
    return (
        kde_params.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no")
        .join(broadcast(kernel_sums), [*group_cols, "point_no"], "left")
        .selectExpr("*", f"kernel_sum / ({normalizer}) AS density")
        .selectExpr(
            *group_cols,
            "point_no",
            "lowest + point_no * step AS x",
            "bandwidth",
            f"if(density >= {_EPSILON}, density, 0D) AS density",
        )
    )


def _linear_bins(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Split each value linearly between its two nearest bins and sum the `weight` per bin."""
    bin_weights = (
        "stack(2, floor(at), 1 - at % 1, floor(at) + 1, at % 1) AS (bin_no, share)"
    )
    return (
        values.selectExpr("*", f"bandwidth / {BINS_PER_BANDWIDTH} AS width")
        .selectExpr("*", "(sd_rating - lowest) / width AS at")
        .selectExpr(*group_cols, "lowest", "width", bin_weights)
        .groupBy(*group_cols, expr("lowest + bin_no * width AS sd_rating"))
        .agg(expr("sum(share) AS weight"))
    )


def _density_curves(
    values: DataFrame, group_cols: list[str], n_points: int
) -> DataFrame:
    """Return the grid and bandwidth (Silverman's rule) for each group with at least two values."""
    summary = values.groupBy(*group_cols).agg(
        expr("count(*) AS n"),
        expr("min(sd_rating) AS lowest"),
        expr("max(sd_rating) AS highest"),
        expr("stddev_samp(sd_rating) AS sd"),
    )
    group_stats, quartiles = run_concurrently(
        values.sparkSession,
        summary.filter("n >= 2").collect,
        lambda: exact_quantiles(values, "sd_rating", (0.25, 0.75), group_cols),
    )
    kde_params = []
    for row in group_stats:
        grid_min = min(
            other.lowest for other in group_stats if other.entity == row.entity
        )
        grid_max = max(
            other.highest for other in group_stats if other.entity == row.entity
        )
        q1, q3 = quartiles[row.entity, row.activity_group]
        scale_candidates = (min(row.sd, (q3 - q1) / 1.34), row.sd, row.lowest, 1.0)
        bandwidth = (
            0.9
            * next(scale for scale in scale_candidates if scale > _EPSILON)
            * row.n**-0.2
        )
        step = (grid_max - grid_min) / (n_points - 1)
        kde_params.append(
            (row.entity, row.activity_group, row.n, grid_min, step, bandwidth)
        )
    return create_small_dataframe(
        values.sparkSession,
        kde_params,
        "entity string, activity_group string, n_values bigint,"
        " lowest double, step double, bandwidth double",
    )
