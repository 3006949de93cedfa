"""Multiply two column blocks of a sparse rating matrix using a dense accumulator.

A movie's `place` is its global index, `slot * block count + block number`, where `slot` is its
index within the block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, flatten_lists, list_lengths, stable_argsort

ArrayFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
BatchTransform = Callable[[Batches], Batches]

PAIR_SUMS_SCHEMA = "low int, high int, pairs binary, n_shared binary, totals binary"
TOP_NEIGHBOURS_SCHEMA = (
    "place bigint, neighbour_place bigint, n_shared bigint, cost double"
)
COSTS_SCHEMA = "place bigint, neighbour_place bigint, cost double"

# Small enough for all of a chunk's arrays to fit in the CPU cache.
_PAIRS_PER_CHUNK = 2**15


class BlockLayout(NamedTuple):
    count: int
    size: int


def accumulate(term: ArrayFunction, blocks: BlockLayout, histories: Batches) -> Batches:
    """Aggregate a tile's rating histories, sorted by user and block, into sums per movie pair.

    For a block paired with itself, only the upper triangle is filled. Each batch's cells are
    processed in movie order, which keeps one accumulator row in the CPU cache and adds each pair's
    terms in user order. Cells within a history don't need to be sorted.
    """
    n_shared = np.zeros(blocks.size**2, np.int64)
    totals = np.zeros(blocks.size**2)
    last_row = []
    for batch in histories:
        low = batch["low"][0].as_py()
        high = batch["high"][0].as_py()
        rows = batch if low == high else pa.concat_batches([*last_row, batch])
        last_row = [batch[-1:]]
        slots, ratings = _flatten_histories(rows, low == high)
        partner_starts, n_partners = _get_pair_ranges(rows, low == high)
        movie_order = stable_argsort(slots)
        cum_pairs = np.cumsum(n_partners[movie_order])
        chunk_bounds = np.searchsorted(
            cum_pairs, np.arange(_PAIRS_PER_CHUNK, cum_pairs[-1], _PAIRS_PER_CHUNK)
        )
        for cell_idx in np.split(movie_order, chunk_bounds):
            counts = n_partners[cell_idx]
            partner_idx = np.repeat(
                partner_starts[cell_idx] - np.cumsum(counts) + counts, counts
            )
            partner_idx += np.arange(len(partner_idx))
            pair_idx = (
                np.repeat(slots[cell_idx] * blocks.size, counts) + slots[partner_idx]
            )
            np.add.at(n_shared, pair_idx, 1)
            np.add.at(
                totals,
                pair_idx,
                term(np.repeat(ratings[cell_idx], counts), ratings[partner_idx]),
            )
    if last_row:
        co_rated = n_shared > 0
        packed = (
            [arr.tobytes()]
            for arr in (np.packbits(co_rated), n_shared[co_rated], totals[co_rated])
        )
        names = ["low", "high", "pairs", "n_shared", "totals"]
        yield pa.record_batch([last_row[0]["low"], last_row[0]["high"], *packed], names)


def chained(first: BatchTransform, second: BatchTransform, batches: Batches) -> Batches:
    """Run two transforms in one task. `first` finishes and frees its arrays before `second` starts."""
    return second(iter(list(first(batches))))


def _flatten_histories(
    rows: pa.RecordBatch, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened slots and ratings, with each history sorted by slot if `same_block`."""
    slots = flatten_lists(rows["slots"]).astype(np.intp)
    ratings = flatten_lists(rows["ratings"])
    if not same_block:
        return slots, ratings
    order = np.lexsort(
        (slots, np.repeat(np.arange(len(rows)), list_lengths(rows["slots"])))
    )
    return slots[order], ratings[order]


def _get_pair_ranges(
    rows: pa.RecordBatch, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, return the start offset and count of the cells it pairs with."""
    lengths = list_lengths(rows["slots"])
    user_ids = rows["user_id"].to_numpy()
    end_offsets = np.repeat(np.cumsum(lengths), lengths)
    if same_block:
        start_offsets = np.arange(1, len(end_offsets) + 1)
        return start_offsets, end_offsets - start_offsets
    partner_counts = np.append(lengths[1:] * (user_ids[1:] == user_ids[:-1]), 0)
    return end_offsets, np.repeat(partner_counts, lengths)


def _sum_shards(
    blocks: BlockLayout, shards: Batches
) -> tuple[int, int, np.ndarray, np.ndarray]:
    n_shared = np.zeros(blocks.size**2, np.int64)
    totals = np.zeros(blocks.size**2)
    low = high = 0
    for batch in shards:
        for shard in batch.to_pylist():
            low, high = shard["low"], shard["high"]
            pair_idx = np.flatnonzero(
                np.unpackbits(np.frombuffer(shard["pairs"], np.uint8))
            )
            n_shared[pair_idx] += np.frombuffer(shard["n_shared"], np.int64)
            totals[pair_idx] += np.frombuffer(shard["totals"])
    return low, high, n_shared, totals


def all_costs(cost: ArrayFunction, blocks: BlockLayout, shards: Batches) -> Batches:
    """Sum a block pair's shards and yield the cost of every co-rated movie pair."""
    low, high, n_shared, totals = _sum_shards(blocks, shards)
    pair_idx = np.flatnonzero(n_shared)
    yield pa.record_batch(
        {
            "place": pair_idx // blocks.size * blocks.count + low,
            "neighbour_place": pair_idx % blocks.size * blocks.count + high,
            "cost": cost(totals[pair_idx], n_shared[pair_idx]),
        }
    )


def lowest_costs(
    cost: ArrayFunction,
    k: int,
    min_shared: int,
    decimals: int,
    blocks: BlockLayout,
    shards: Batches,
) -> Batches:
    """Sum a block pair's shards and yield each movie's `k` lowest-cost neighbours within it.

    Ties are broken by most shared users, then by lowest slot.
    """
    low, high, n_shared, totals = _sum_shards(blocks, shards)
    pair_idx = np.flatnonzero(n_shared >= max(1, min_shared))
    costs = np.full(len(totals), np.inf)
    costs[pair_idx] = cost(totals[pair_idx], n_shared[pair_idx])
    costs, n_shared = (arr.reshape(blocks.size, -1) for arr in (costs, n_shared))
    views = [(low, high, costs, n_shared), (high, low, costs.T, n_shared.T)]
    if low == high:
        views = [(low, low, np.minimum(costs, costs.T), n_shared + n_shared.T)]

    for row_block, col_block, costs, n_shared in views:
        rounded = np.ascontiguousarray(costs).round(decimals)
        kth = min(k, blocks.size) - 1
        threshold = np.partition(rounded, kth, axis=1)[:, kth, None]
        row_idx, col_idx = np.nonzero((rounded <= threshold) & (rounded < np.inf))
        order = np.lexsort(
            (col_idx, -n_shared[row_idx, col_idx], rounded[row_idx, col_idx], row_idx)
        )
        top_k = order[np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < k]
        row_idx, col_idx = row_idx[top_k], col_idx[top_k]
        yield pa.record_batch(
            {
                "place": row_idx * blocks.count + row_block,
                "neighbour_place": col_idx * blocks.count + col_block,
                "n_shared": n_shared[row_idx, col_idx],
                "cost": costs[row_idx, col_idx],
            }
        )
