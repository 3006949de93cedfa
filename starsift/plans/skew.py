"""Hot key detection and salting, to spread skewed keys across all tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starsift.functions.literals import format_in_list
from starsift.plans.sizing import get_shuffle_partitions, estimate_size_in_bytes

# At most 1 / HOT_KEY_MIN_SHARE keys can be hot, which bounds the list collected to the driver.
HOT_KEY_MIN_SHARE = 0.002
# Smaller inputs have too few partitions for partial aggregates to be larger than the input rows.
MIN_GATHER_BYTES = 2**30

_HOT_KEY_SAMPLE_FRACTION = 0.02
_MIN_SAMPLED_ROWS_PER_KEY = 3
# Salts are hash-partitioned, so balancing a small number of tasks takes many more salts than tasks.
_MIN_SALT_BUCKETS = 256


def salt_count(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a key's number of salt buckets: many for the hot keys of `rows`, else one.

    Hot keys, including null, are detected from a sample. Missing one affects load balance but never
    correctness.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = rows.selectExpr(f"{key_hash} AS value").sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts = sample.rollup("value").count().orderBy(desc("count"))
    top_counts = dict(counts.take(int(1 / HOT_KEY_MIN_SHARE) + 1))
    threshold = max(
        _MIN_SAMPLED_ROWS_PER_KEY, HOT_KEY_MIN_SHARE * top_counts.pop(None, 0)
    )
    hot_hashes_sql = format_in_list(
        value for value, count in top_counts.items() if count >= threshold
    )
    n_salts = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
    return f"if({key_hash} IN ({hot_hashes_sql}), {n_salts}, 1)"


def with_salt(rows: DataFrame, count: str) -> DataFrame:
    """Add a `_salt` column with values from 0 to `count` - 1.

    The salt is a hash of the row's id columns plus its source partition id, which separates even
    duplicate rows in different partitions. Unlike a random salt, it is stable across task retries.
    """
    id_cols = [name for name in rows.columns if name.endswith(("_id", "_index"))]
    id_hash = f"bigint(hash({', '.join(id_cols)}))" if id_cols else "0"
    return rows.selectExpr(
        "*", f"int(pmod({id_hash} + spark_partition_id(), {count})) AS _salt"
    )


def repartition_with_hot_key_salting(
    rows: DataFrame, key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by `key` before a wide aggregation, salting the hot keys.

    When a key is scattered over many partitions, shuffling its narrow rows is far cheaper than
    shuffling a wide partial aggregate from each. Pass `source` to estimate the size and hot keys
    from it instead when `rows` is expensive to compute.
    """
    source = rows if source is None else source
    if estimate_size_in_bytes(source) < MIN_GATHER_BYTES:
        return rows
    return (
        with_salt(rows, salt_count(source, [key]))
        .repartition(key, "_salt")
        .drop("_salt")
    )
