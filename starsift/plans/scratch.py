"""Materialization and caching of intermediate results that are read more than once."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files

_SCOPE_KEY = "starsift.scratch.scope"

_fallback_folders: WeakKeyDictionary[SparkContext, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a stand-in that lasts as long as the
    application, and its own settings stay as they are.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if context not in _fallback_folders:
        _fallback_folders[context] = files.TemporaryFolder(spark, tempfile.gettempdir())
    return _fallback_folders[context].path


def _scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return files.TemporaryFolder(
        spark, scope_dir or f"{get_checkpoint_dir(spark)}/starsift-scratch"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables materialized in the context, including by its concurrent jobs."""
    context = spark.sparkContext
    folder = _scratch_folder(spark)
    outer_scope = context.getLocalProperty(_SCOPE_KEY)
    context.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_KEY, outer_scope)
        folder.remove()


def scratch_path(spark: SparkSession) -> str:
    """Return an unused shared path, in a new directory that lasts as long as the application."""
    return f"{_scratch_folder(spark).path}/data"


def materialize(
    rows: DataFrame, compression: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read it back, in session `reader` if given.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result
    has size statistics for choosing a join strategy and supports column pruning.
    """
    folder = _scratch_folder(rows.sparkSession)
    rows.write.parquet(f"{folder.path}/data", compression=compression)
    materialized_df = (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(f"{folder.path}/data")
    )
    _folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        if folder := _folders.pop(table, None):
            folder.remove()


def supersede(old: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` and release `old`, so a loop stores at most two versions of its state."""
    materialized_df = materialize(rows)
    release(old)
    return materialized_df


def materialize_parts(
    rows: DataFrame, partition_col: str, values: Iterable
) -> list[DataFrame]:
    """Write `rows` once, partitioned by `partition_col`, and return one table per value.

    Each table has its own size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_col)
    empty_df = rows.drop(partition_col).limit(0)
    return [
        (
            spark.read.schema(empty_df.schema).parquet(partition_path)
            if files.exists(spark, partition_path)
            else empty_df
        )
        for partition_path in (f"{path}/{partition_col}={value}" for value in values)
    ]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cached_by_block(
    rows: DataFrame, block_col: str, n_blocks: int, *sort_cols: str
) -> AbstractContextManager[DataFrame]:
    """Like `cached`, with one partition per id in `block_col`, so grouping by it avoids a shuffle."""
    return cached(
        rows.repartitionById(n_blocks, block_col).sortWithinPartitions(
            block_col, *sort_cols
        )
    )
