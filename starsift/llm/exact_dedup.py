"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition becomes a run: its distinct digests in sorted order, each with its best row
and a count. In every round, runs whose numbers differ only in the last digit (in base `fan_in`)
are shuffled and merged, as in a binomial tree, until one run is left. A merged run is itself
partitioned by digest across all tasks, so no level of the tree bottlenecks on one executor, and
even a text with a billion duplicates merges at most `fan_in` entries at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    unhex,
    xxhash64,
)

from starsift.llm.corpus import WHITESPACE_PATTERN, store, select_texts
from starsift.llm.selection import filter_by_ids
from starsift.plans.joins import lookup_join

# Deduplication key: the digest, the byte length and an independent second hash must all match.
_IDENTITY = ("digest", "n_bytes", "witness")


def without_spaces(text: Column) -> Column:
    # The literal replace is much cheaper, and leaves few matches for the regex.
    return regexp_replace(replace(text, lit(" ")), WHITESPACE_PATTERN, "")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_spaces,
    digest: Callable[[Column], Column] = sha256,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Group documents by normalized text and select one canonical document per group.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and the normalized text's `digest` per row.
    The longest original text is kept, with ties broken by smallest id. With `compare_texts`, the
    texts in each group are also compared byte for byte, so a hash collision fails the job instead
    of dropping a document. That is the only step that may shuffle text.

    Null text is treated as empty, so it matches whitespace-only text. Texts are hashed without
    truncation. Duplicate rows are each counted and get the same result. Rows with a null id and
    extra columns are ignored. Empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def add_dedup_keys(texts: DataFrame) -> DataFrame:
        return texts.withColumn("normalized", normalize(col("text"))).select(
            "*",
            digest(col("normalized")).alias("digest"),
            octet_length("normalized").alias("n_bytes"),
            xxhash64("normalized").alias("witness"),
        )

    columns = (
        "doc_id",
        "length(text) AS n_chars",
        *_IDENTITY,
        "spark_partition_id() AS run",
    )
    entries = store(add_dedup_keys(select_texts(docs)).selectExpr(*columns))
    duplicate_groups = store(
        _merge_runs(entries, fan_in)
        .filter("group_size > 1")
        .selectExpr(*_IDENTITY, "best.doc_id AS keep_id", "group_size")
    )
    result = lookup_join(entries, duplicate_groups, *_IDENTITY).selectExpr(
        "doc_id",
        "ifnull(keep_id, doc_id) AS keep_id",
        "ifnull(group_size, 1) AS group_size",
        "ifnull(keep_id, doc_id) = doc_id AS kept",
        "digest",
    )
    if compare_texts:
        result = store(result)
        _require_equal_texts(
            add_dedup_keys(
                filter_by_ids(select_texts(docs), result.filter("group_size > 1"))
            )
        )
    return result


def _merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    last_run = entries.agg(F.max("run")).first()[0] or 0
    runs = entries.selectExpr(
        "run",
        *_IDENTITY,
        "struct(-n_chars AS shortness, doc_id) AS best",
        "1L AS group_size",
    )
    while True:
        # Spark plans this as a streaming merge of sorted rows on both sides of the exchange.
        runs = (
            runs.withColumn("run", expr(f"run div {fan_in}"))
            .sortWithinPartitions("run", *_IDENTITY)
            .groupBy("run", *_IDENTITY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
        last_run //= fan_in
        if last_run == 0:
            return runs


def _require_equal_texts(duplicates: DataFrame) -> None:
    """Raise if different normalized texts share a deduplication key.

    Grouping by text performs the byte comparison. Each task shuffles only one row per hot key.
    """
    distinct_texts = duplicates.select("normalized", *_IDENTITY).distinct()
    if not store(
        distinct_texts.groupBy(*_IDENTITY).count().filter("count > 1")
    ).isEmpty():
        raise RuntimeError("different texts share all hashes; use a stronger digest")
