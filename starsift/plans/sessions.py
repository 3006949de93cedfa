"""Spark configuration overrides for part of a job, without modifying the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

# For loops over fixed blocks, where AQE has no benefit and replanning outlasts a short iteration.
AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}
# Remove a query's shuffle files when it ends, instead of waiting for garbage collection.
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Avoid a shuffle when both tables are co-partitioned on a subset of the join keys.
COPARTITIONED_JOINS = {
    **AQE_DISABLED,
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}
# Let a task write to a few table partitions concurrently, instead of sorting all its rows first.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# The same for text files, with a higher limit because their writers use very little memory.
UNSORTED_TEXT_WRITES = dict.fromkeys(UNSORTED_WRITES, "64")
# Skip the Arrow batch size check after every row. For narrow rows and groups of bounded size.
UNLIMITED_ARROW_BATCH_BYTES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
# For training loops. Their rows hold whole arrays, so default-sized batches would be too large.
TRAINING_LOOP = {
    **AQE_DISABLED,
    **SHUFFLE_CLEANUP,
    **UNSORTED_WRITES,
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a session with the current configuration of `spark` and `overrides` applied."""
    current_conf = spark._jsparkSession.conf().getAll().toString()
    return _get_cached_session(spark, current_conf, frozenset(overrides.items()))


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return the same query as `df`, bound to another `session` of the same application."""
    view_name = f"starsift_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Rebind `df` so that queries derived from it remove their shuffle files after each action."""
    return rebind_to_session(clone_session(df.sparkSession, SHUFFLE_CLEANUP), df)


@lru_cache(maxsize=8)
def _get_cached_session(
    spark: SparkSession, _current: str, overrides: frozenset
) -> SparkSession:
    """Return a cloned session, reused while the configuration of `spark` is unchanged.

    `_current` is the serialized configuration and serves only as part of the cache key.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(overrides)
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
