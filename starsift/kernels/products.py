"""Blockwise multiplication of large row-partitioned matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, flatten_lists, to_list_array, to_matrix

# A block in sparse coordinate (COO) format. `users` and `movies` are block-local indices.
BLOCKS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "movie_ids": pa.list_(pa.int64()),
        "users": pa.list_(pa.int32()),
        "movies": pa.list_(pa.int32()),
        "cells": pa.list_(pa.float64()),
    }
)
PRODUCTS_SCHEMA = "place bigint, product double"


def lay_out(cells: pa.Table) -> pa.Table:
    movie_ids, movie_idx = np.unique(cells["movie_id"].to_numpy(), return_inverse=True)
    block = {
        "block": cells["block"][0].as_py(),
        "movie_ids": movie_ids,
        "users": np.int32(
            np.unique(cells["user_id"].to_numpy(), return_inverse=True)[1]
        ),
        "movies": np.int32(movie_idx),
        "cells": cells["rating"].to_numpy(),
    }
    return pa.Table.from_pylist([block], BLOCKS_SCHEMA)


def there_and_back(block: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compute `A.T @ A @ v` for a block of users `A` and each movie vector `v` in `newest`."""
    vectors = vectors.sort_by("movie_id")
    user_idx, movie_idx = (
        flatten_lists(block[name]).astype(np.intp) for name in ("users", "movies")
    )
    ratings = flatten_lists(block["cells"])
    products = {}
    for i, vector in enumerate(np.ascontiguousarray(to_matrix(vectors["newest"]).T)):
        scores = np.bincount(user_idx, ratings * vector[movie_idx])
        products[f"image{i}"] = np.bincount(movie_idx, ratings * scores[user_idx])
    return pa.table({"movie_id": vectors["movie_id"], **products})


def inner_products(n_last: int, batches: Batches) -> Batches:
    """Yield a partition's partial inner products of all `vectors` with the last `n_last`.

    The result is flattened in row-major order.
    """
    matrices = (to_matrix(batch["vectors"]) for batch in batches if len(batch))
    total = np.ravel(sum((matrix.T @ matrix[:, -n_last:] for matrix in matrices), 0.0))
    yield pa.record_batch({"place": np.arange(len(total)), "product": total})


def combine(weights: np.ndarray, batches: Batches) -> Batches:
    """Replace `vectors` with the linear combinations given by `weights`."""
    for batch in filter(len, batches):
        combined = to_list_array(
            to_matrix(batch["vectors"])[:, : len(weights)] @ weights
        )
        yield pa.record_batch({"movie_id": batch["movie_id"], "vectors": combined})


def squared_products(tile: pa.Table) -> pa.Table:
    """Return a tile's partial sum of squared inner products over all ordered pairs of `vectors`."""
    matrix = to_matrix(tile["vectors"])
    block_ids = tile["block"].to_numpy()
    sum_squares = np.square(
        matrix[block_ids == block_ids.min()] @ matrix[block_ids == block_ids.max()].T
    ).sum()
    return pa.table({"total": [sum_squares * len(np.unique(block_ids))]})
