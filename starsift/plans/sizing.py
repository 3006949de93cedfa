"""Table size estimates and heuristics for choosing task and partition counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

_STORED_BYTES_PER_PARTITION = 32 * 2**20


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return Spark's size for `table`: its file size if materialized, else a high estimate."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(table: DataFrame) -> bool:
    """Tell whether `table` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_in_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    n_rows: int, n_cores: int, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    """Return a task count for `n_rows`: one per core, subject to the limits on rows per task."""
    return max(
        1,
        min(n_cores, n_rows // min_rows_per_task),
        math.ceil(n_rows / max_rows_per_task),
    )


def choose_partition_count(table: DataFrame, growth_factor: float = 1) -> int:
    """Return a partition count for `growth_factor` times the size of a materialized `table`.

    The count is capped at the number of shuffle partitions, but is never below the core count.
    """
    n_partitions = math.ceil(
        estimate_size_in_bytes(table) * growth_factor / _STORED_BYTES_PER_PARTITION
    )
    return max(
        core_count(table.sparkSession),
        min(n_partitions, get_shuffle_partitions(table.sparkSession)),
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, before a step that is expensive per row."""
    return df.repartition(core_count(df.sparkSession)) if is_small(df) else df
