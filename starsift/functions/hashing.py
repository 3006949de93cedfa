"""Hash buckets and checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count, expr, format_string, lit, xxhash64


def hash_bucket_sql(key: str, n_buckets: int) -> str:
    """Return SQL that hashes `key` uniformly into a bucket from 0 to `n_buckets` - 1."""
    return f"int(pmod(xxhash64({key}), {n_buckets}))"


def rows_checksum(columns: Sequence[str], salt: str) -> Column:
    """Aggregate to a string containing the row count and an order-independent checksum.

    xxhash64 skips nulls, so each value is hashed with a null flag. Row hashes are summed in four
    16-bit chunks to avoid overflow.
    """
    row_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    sums = (
        expr(f"sum(shiftright({row_hash}, {shift}) & 65535)")
        for shift in range(0, 64, 16)
    )
    return format_string("%d rows (%016x)", count("*"), xxhash64(lit(salt), *sums))
