"""Input table readers with explicit schemas, and a builder for small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starsift.functions.ratings import is_valid_rating

RATING_FIELDS = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"

SCHEMAS = {
    "ratings": RATING_FIELDS,
    "movies": "movie_id bigint, title string, genres string",
    "probe_ratings": f"probe_id bigint, {RATING_FIELDS}",
    "rating_feed": f"event_id bigint, {RATING_FIELDS}, logged_at timestamp_ntz",
    "rating_lines": "line_id bigint, file_name string, line string",
    "movie_lines": "line_id bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_usable_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping rows with non-null user and movie IDs and a finite rating."""
    return read_table(spark, data_dir, name).where(is_valid_rating())


def create_file_stream_reader(
    spark: SparkSession, schema: str, max_batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader, raising `maxFileAge` so files over a week old aren't skipped."""
    options = {"maxBytesPerTrigger": max_batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows via Arrow, which needs no Spark job or Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
