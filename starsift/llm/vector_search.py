"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

The file stores a few bits per component, identifying its quantization cell. Scanning the cells
gives lower and upper bounds on every score, which prunes nearly all vectors. The remaining
candidates are scored exactly in order of decreasing upper bound, until no unread vector can beat a
query's kth result. With the negated score as the distance, this is increasing lower-bound order.

Both phases run page by page in the task that holds the page, so only k rows per query are emitted,
no matter how tightly the vectors are clustered.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import IntegralType

from starsift.functions.hashing import hash_bucket_sql
from starsift.llm.corpus import store
from starsift.llm.kernels import cells
from starsift.plans.ordering import top_k_per_group
from starsift.plans.scratch import release
from starsift.plans.sizing import core_count, choose_task_count

_VECTORS_PER_TASK = (128, 2**16)
_QUERY_BLOCKS_PER_TILE = 16
_PAGES_PER_TILE = 256


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    bits: int = 6,
    skip_own: bool = False,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and `score` for each query's top `k` vectors.

    `queries` has `query_id` and `vector`; `vectors` has `vec_id` and `vector`. With `skip_own`, a
    query never matches the vector with the same id. Integer vectors produce exact 64-bit scores,
    and overflow raises an error. Neither table is broadcast.

    Ties go to the smaller id, and a query with fewer than `k` candidates returns them all. A row is
    dropped if its id or vector is null, or a component is null or not finite. Shorter or empty
    vectors are treated as zero-padded. Rows are deduplicated by id, extra columns are ignored, and
    empty input produces empty output.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8")
    input_types = [
        table.schema["vector"].dataType.elementType for table in (queries, vectors)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries = store(_select_valid_vectors(queries, "query_id", element_type))
    # Among identical vectors, only those with the k + 1 smallest ids can appear in any result.
    vectors = top_k_per_group(
        _select_valid_vectors(vectors, "vec_id", element_type),
        "vector",
        ["vec_id"],
        k + 1,
    )
    vectors = store(vectors.drop("rank_no"))
    candidates = _scan_tiles(
        queries, build_approximation_file(vectors, bits), k, skip_own, element_type
    )
    release(queries, vectors)
    top_k = top_k_per_group(candidates, "query_id", [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def build_approximation_file(vectors: DataFrame, bits: int) -> DataFrame:
    """Materialize the approximation file, one row per page, from materialized ids and vectors."""
    return store(
        _coalesce_small_partitions(vectors).mapInArrow(
            partial(cells.quantize, bits), cells.PAGES_SCHEMA
        )
    )


def _coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce tiny partitions, whose pages would consist mostly of cell boundaries."""
    cores = core_count(rows.sparkSession)
    return rows.coalesce(choose_task_count(rows.count(), cores, *_VECTORS_PER_TASK))


def _select_valid_vectors(rows: DataFrame, key: str, element_type: str) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    return (
        rows.selectExpr(
            f"bigint({key}) AS {key}",
            f"CAST(vector AS array<{element_type}>) AS vector",
        )
        .filter(f"{key} IS NOT NULL AND forall(vector, x -> {is_finite})")
        .groupBy(key)
        .agg(F.min("vector").alias("vector"))
    )


def _scan_tiles(
    queries: DataFrame, pages: DataFrame, k: int, skip_own: bool, element_type: str
) -> DataFrame:
    """Cross join query blocks with pages on a grid of tiles, and materialize each tile's top k."""
    query_blocks = store(
        _coalesce_small_partitions(queries).mapInArrow(
            cells.pack_queries, cells.PAGES_SCHEMA
        )
    )
    n_blocks = query_blocks.count()
    cores = core_count(queries.sparkSession)
    n_rows = max(1, min(n_blocks, cores), math.ceil(n_blocks / _QUERY_BLOCKS_PER_TILE))
    n_columns = max(1, math.ceil(pages.count() / _PAGES_PER_TILE))
    n_tiles = n_rows * n_columns
    row_start = f"{hash_bucket_sql('page', n_rows)} * {n_columns}"
    column = hash_bucket_sql("page", n_columns)
    row_tiles = f"explode(sequence({row_start}, {row_start} + {n_columns - 1})) AS tile"
    column_tiles = f"explode(sequence({column}, {n_tiles - 1}, {n_columns})) AS tile"
    schema = f"query_id bigint, vec_id bigint, score {element_type}"
    candidates = store(
        query_blocks.selectExpr("*", row_tiles)
        .union(pages.selectExpr("*", column_tiles))
        .repartitionById(n_tiles, "tile")
        .sortWithinPartitions("tile", col("cells").isNotNull(), "page")
        .mapInArrow(partial(cells.scan_tiles, k, skip_own), schema)
    )
    release(query_blocks, pages)
    return candidates
