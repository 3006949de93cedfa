"""Bucketed, sorted Parquet tables that support joins and aggregations without a shuffle.

Spark normally stores the bucket spec in its catalog. This module stores it in the table's folder
and registers the table only while writing or opening it, so no metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files

_LAYOUT_FILE = "_buckets.json"


def write_bucketed_table(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write `df` to the new folder `path`, with one file per bucket, sorted by `keys`."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "keys": keys,
        "n_buckets": n_buckets,
    }
    files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))


def read_bucketed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_bucketed_table` output in any session, exposing its bucket spec to the planner."""
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    keys = ", ".join(f"`{key}`" for key in layout["keys"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet CLUSTERED BY ({keys})"
            f" SORTED BY ({keys}) INTO {int(layout['n_buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit.

    Dropping an external table leaves its files and existing DataFrames intact.
    """
    table_name = f"spark_catalog.default.starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
