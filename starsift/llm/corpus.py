"""Shared utilities for text operators: table schemas, word patterns and materialization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starsift.plans.scratch import materialize
from starsift.plans.sessions import SHUFFLE_CLEANUP, rebind_to_session, clone_session
from starsift.plans.sizing import core_count, is_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# Words are separated by ASCII whitespace: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid column name collisions.

    Null texts become empty strings, and rows with a null id are dropped. Small tables are
    repartitioned across all cores.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )
    return (
        texts.repartition(core_count(docs.sparkSession), "doc_id")
        if is_small(docs)
        else texts
    )


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` and have Spark remove the upstream shuffle files right after the write.

    Text shuffles are as large as the corpus, and would otherwise remain until garbage collection.
    """
    spark = rows.sparkSession
    return materialize(
        rebind_to_session(clone_session(spark, SHUFFLE_CLEANUP), rows),
        compression,
        spark,
    )
