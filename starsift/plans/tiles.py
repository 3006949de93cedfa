"""Block tiling for all-pairs comparison of a table's rows, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from starsift.functions.hashing import hash_bucket_sql


def group_by_block_pairs(df: DataFrame, key: str, n_blocks: int) -> GroupedData:
    """Hash rows to a `block` by `key`, and group them into one `tile` per unordered pair of blocks.

    Each block is also paired with itself, so every row is replicated `n_blocks` times.
    """
    max_block = "greatest(block, partner)"
    min_block = "least(block, partner)"
    return (
        df.withColumn("block", expr(hash_bucket_sql(key, n_blocks)))
        .withColumn("partner", expr(f"explode(sequence(0L, {n_blocks - 1}))"))
        .selectExpr(
            "* EXCEPT (partner)",
            f"int({max_block} * ({max_block} + 1) div 2 + {min_block}) AS tile",
        )
        .repartitionById(n_blocks * (n_blocks + 1) // 2, "tile")
        .groupBy("tile")
    )
