"""Skew-tolerant many-to-one joins for looking up titles, effects and factor vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from starsift.plans.sizing import (
    is_small,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)
from starsift.plans.skew import salt_count, with_salt

_MAX_HASHED_BYTES_PER_TASK = 16 * 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` that has one or a few rows per join key.

    A table within the broadcast threshold is broadcast. Otherwise both sides are shuffled, and the
    hot keys of `rows` are salted across all tasks. Pass `source` to sample hot keys from it instead
    when `rows` is expensive to compute. The columns of `rows` come first, in their original order.
    """
    if is_small(table):
        joined_df = rows.join(broadcast(table), list(keys), how)
    else:
        salt_count_sql = salt_count(rows if source is None else source, keys)
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"
        )
        joined_df = with_salt(rows, salt_count_sql).join(
            hint_shuffle_hash_if_fits(replicated_df), [*keys, "_salt"], how
        )
    lookup_cols = [
        name for name in joined_df.columns if name not in (*rows.columns, "_salt")
    ]
    return joined_df.selectExpr(*(f"`{name}`" for name in rows.columns + lookup_cols))


def lookup_users_and_movies(
    rows: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    *extra_keys: str,
    how: str = "left",
) -> DataFrame:
    """Apply `lookup_join` on `user_id` and then on `movie_id`.

    Hot movie keys are sampled from `rows`, so planning the second join does not execute the first.
    """
    with_users = lookup_join(rows, users, *extra_keys, "user_id", how=how)
    return lookup_join(
        with_users, movies, *extra_keys, "movie_id", how=how, source=rows
    )


def hint_shuffle_hash_if_fits(
    table: DataFrame, bytes_per_task: int | None = None
) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if each task's share of `table` fits in memory."""
    if bytes_per_task is None:
        bytes_per_task = estimate_size_in_bytes(table) // get_shuffle_partitions(
            table.sparkSession
        )
    return (
        table.hint("shuffle_hash")
        if bytes_per_task <= _MAX_HASHED_BYTES_PER_TASK
        else table
    )
