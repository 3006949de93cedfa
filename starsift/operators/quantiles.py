"""Exact quantiles for datasets of any size.

Spark's `percentile` collects each group's distinct values in one task, so it only suits small data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile

from starsift.functions.literals import double
from starsift.plans.ordering import with_running_total
from starsift.plans.scratch import materialize
from starsift.plans.sizing import is_small


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> dict[tuple, list[float]]:
    """Return the linearly interpolated quantiles of `column` per group. Assumes few groups."""
    values = df.select(*by, column).dropna()
    if not is_small(values):
        return _quantiles_by_distributed_sort(values, column, probabilities, by)
    result = values.groupBy(*by).agg(
        percentile(column, list(probabilities)).alias("quantiles")
    )
    return {row[:-1]: row.quantiles for row in result.dropna().collect()}


def _quantiles_by_distributed_sort(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str]
) -> dict[tuple, list[float]]:
    """Compute quantiles from a running count over distinct values, sorted by group and value.

    Each quantile is interpolated between the values at two known positions in the global order.
    """
    counts = materialize(df.groupBy(*by, column).count())
    group_sizes = sorted(
        counts.groupBy(*by).agg(expr("sum(count) AS size")).dropna().collect()
    )
    if not group_sizes:
        return {}
    quantile_exprs, offset = [], 0
    for group in group_sizes:
        positions = (divmod(p * (group.size - 1), 1) for p in probabilities)
        exprs = (
            _interpolate(column, offset + int(index), frac) for index, frac in positions
        )
        quantile_exprs.append(f"array({', '.join(exprs)})")
        offset += group.size
    cum_counts = with_running_total(counts, [*by, column], col("count"), "upto")
    result = cum_counts.selectExpr(*quantile_exprs).first()
    return {
        group[:-1]: values for group, values in zip(group_sizes, result, strict=True)
    }


def _interpolate(column: str, position: int, fraction: float) -> str:
    lower, upper = (
        f"max(if(upto - count <= {index} AND {index} < upto, {column}, NULL))"
        for index in (position, position + 1)
    )
    return f"{lower} + ({upper} - {lower}) * {double(fraction)}" if fraction else lower
