"""Test helpers for building, collecting and comparing DataFrames."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from starsift.queries.shared_sql import USABLE_PREDICATE
from starsift.sources.tables import SCHEMAS, create_small_dataframe

RATING_TRIPLE_SCHEMA = "user_id bigint, movie_id bigint, rating double"

# Ten training ratings with mean 3.5 and four test ratings, small enough to verify by hand.
EXAMPLE_TRAIN_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 4.0),
    (1, 30, 3.0),
    (2, 10, 4.0),
    (2, 20, 3.0),
    (3, 10, 4.5),
    (3, 30, 1.5),
    (4, 20, 2.0),
    (4, 30, 3.0),
    (4, 40, 5.0),
]
EXAMPLE_TEST_RATINGS = [(1, 40, 5.0), (2, 30, 2.0), (3, 20, 3.0), (4, 10, 4.0)]


def parametrize_data_dirs(*dir_names: str):
    """Parametrize a test over the named data directories through the `data_dir` fixture."""
    return pytest.mark.parametrize("data_dir", dir_names, indirect=True)


def make_ratings_df(spark, triples) -> DataFrame:
    df = create_small_dataframe(spark, triples, RATING_TRIPLE_SCHEMA)
    return df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS rated_at")


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def read_usable_as_pandas(data_dir: str, table_name: str = "ratings") -> pd.DataFrame:
    return run_sql(data_dir, f"FROM {table_name} WHERE {USABLE_PREDICATE}").to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect `df` to pandas, sorted by `sort_cols`.

    Integer columns that contain nulls use the nullable Int64 dtype to avoid losing precision.
    """
    table = df.toArrow()
    pdf = table.to_pandas()
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_integer(column.type) and column.null_count:
            pdf[name] = pd.array(column.to_pylist(), "Int64")
    return pdf.sort_values(list(sort_cols), ignore_index=True)


def to_multiset(df: DataFrame | pd.DataFrame) -> Counter:
    """Return the rows as a multiset of tuples."""
    pdf = to_sorted_pandas(df) if isinstance(df, DataFrame) else df
    return Counter(pdf.astype(object).where(pdf.notna(), None).itertuples(False, None))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    collected = actual.toArrow()
    assert [(f.name, f.type) for f in collected.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(collected) == len(expected)
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    collected, expected = collected.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert collected[name].equals(expected[name]), name
    for name in float_cols:
        assert collected[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            collected[name], expected[name], 1e-9, 1e-11, err_msg=name
        )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors, float)))))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@contextmanager
def written_plans():
    """Capture the physical plan of each DataFrame written inside the `with` block."""
    plans, original_write = [], ClassicDataFrame.write

    def record_write(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_write.fget(df)

    with mock.patch.object(ClassicDataFrame, "write", property(record_write)):
        yield plans


def get_shuffle_schemas(plans) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the given physical plans."""
    stack, schemas = list(plans), []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            schemas.append(
                {f.name(): f.dataType().simpleString() for f in node.schema().fields()}
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return schemas


def count_table_scans(plans) -> Counter:
    """Count the Parquet scans in the given physical plans, keyed by the table path's basename."""
    stack, scan_counts = list(plans), Counter()
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName().startswith("Scan parquet"):
            scan_counts[node.relation().location().rootPaths().head().getName()] += 1
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return scan_counts


def list_shuffle_files(spark) -> set[str]:
    """Return the names of the shuffle files on disk for a local-mode application."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_intermediate_tables(spark) -> set[Path]:
    """Return the `_SUCCESS` paths of the intermediate tables in the checkpoint directory."""
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "starsift-scratch/**/_SUCCESS"
        )
    )
