"""Row numbers, running totals and top-k queries that never move a whole table to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, row_number, spark_partition_id

from starsift.functions.literals import format_in_list
from starsift.plans.scratch import materialize
from starsift.plans.sizing import get_shuffle_partitions

_RUN_LENGTH = 1024


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], weight: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer `weight`. `order_by` must be a total order.

    Rows are range-partitioned into partitions of about equal size. Each partition is summed
    independently and offset by the total of the preceding ones, so only one number per partition
    is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = expr(f"array({format_in_list(offsets)})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(weight).over(window)
    ).drop("_range")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must be a total order."""
    return with_running_total(df, order_by, lit(1), output_col)


def top_k_rows(
    df: DataFrame, order_by: Sequence[str | Column], k: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the first `k` rows by `order_by`, with their 1-based rank as the first column."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return each group's first `k` rows by `order_by`, with their rank as `rank_no`.

    Spark applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {k}")


def explode_range(df: DataFrame, count_sql: str, output_col: str) -> DataFrame:
    """Repeat each row with `output_col` running from 1 to `count_sql`, which must be positive.

    The count may be very large, so the range is split into chunks that are distributed across all
    tasks before they are exploded.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    stride = n_tasks * _RUN_LENGTH
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(1L, least({count_sql}, {stride}), {_RUN_LENGTH})) AS _lane",
        )
        .repartition(n_tasks)
        .selectExpr(
            *df.columns, f"explode(sequence(_lane, {count_sql}, {stride})) AS _run"
        )
        .selectExpr(
            *df.columns,
            f"explode(sequence(_run, least({count_sql}, _run + {_RUN_LENGTH - 1}))) AS {output_col}",
        )
    )
