"""Fixed-radius neighbour search between two row blocks of a matrix with missing values."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import flatten_lists, list_lengths

PAIRS_SCHEMA = "a bigint, b bigint, n_shared bigint, distance double"

COLUMNS_PER_STEP = 32
_PAIRS_PER_CHUNK = 1024


class RadiusSearch(NamedTuple):
    n_columns: int
    radius: float
    min_shared: int
    decimals: int


def find_pairs_within_radius(search: RadiusSearch, tile: pa.Table) -> pa.Table:
    """Find the row pairs within the radius. `tile` holds rows from one or two blocks."""
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    block_ids = tile["block"].to_numpy()
    cells = np.full((len(tile), search.n_columns), np.nan)
    row_idx = np.arange(len(tile)).repeat(list_lengths(tile["columns"]))
    cells[row_idx, flatten_lists(tile["columns"])] = flatten_lists(tile["cells"])

    left_end = np.count_nonzero(block_ids == block_ids[0])
    right_start = np.searchsorted(block_ids, block_ids[-1])
    observed = np.float32(~np.isnan(cells))
    shared_counts = np.triu(
        observed[:left_end] @ observed[right_start:].T, 1 - right_start
    )
    a, b = np.nonzero(shared_counts >= max(1, search.min_shared))
    n_shared = shared_counts[a, b].astype(np.int64)
    b = b + right_start
    max_totals = (
        (search.radius + 10.0**-search.decimals) ** 2 * n_shared / search.n_columns
    )
    candidates, totals = sum_while_within(cells, a, b, max_totals)

    distances = np.sqrt(totals[candidates] * search.n_columns / n_shared[candidates])
    pair_ids = np.sort([ids[a[candidates]], ids[b[candidates]]], axis=0)
    pairs = pa.table(
        [*pair_ids, n_shared[candidates], distances], ["a", "b", "n_shared", "distance"]
    )
    return pairs.filter(
        distances.round(search.decimals) <= round(search.radius, search.decimals)
    )


def sum_while_within(
    cells: np.ndarray, a: np.ndarray, b: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum squared differences of row pairs, pruning a pair as soon as its sum exceeds `allowed`.

    Returns the indices of the remaining pairs and all sums, which are partial for pruned pairs.
    """
    remaining = np.arange(len(a))
    totals = np.zeros(len(a))
    for col_start in range(0, cells.shape[1], COLUMNS_PER_STEP):
        col_slice = np.ascontiguousarray(
            cells[:, col_start : col_start + COLUMNS_PER_STEP]
        )
        for start in range(0, len(remaining), _PAIRS_PER_CHUNK):
            chunk = remaining[start : start + _PAIRS_PER_CHUNK]
            diffs = col_slice.take(a[chunk], axis=0) - col_slice.take(b[chunk], axis=0)
            totals[chunk] += np.fmax(np.square(diffs, out=diffs), 0, out=diffs).sum(
                axis=1
            )
        remaining = remaining[totals[remaining] <= allowed[remaining]]
    return remaining, totals
