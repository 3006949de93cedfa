"""Top-k and nearest-neighbour search within one bounded block of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.kernels.arrays import (
    Batches,
    flatten_lists,
    list_lengths,
    to_list_array,
    to_matrix,
)

_SCORES_PER_CHUNK = 1_000_000
_INITIAL_SCAN_ITEMS = 512


def top_products(k: int, normalize: bool, tile: Batches) -> Batches:
    """Yield the top `k` items by dot product for each query in a tile, excluding ids in `skip`."""
    batches = list(tile)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    items = rows.filter(rows["is_item"]).sort_by("id")
    queries = rows.filter(pc.invert(rows["is_item"]))
    if not (len(items) and len(queries)):
        return
    item_ids = items["id"].to_numpy()
    item_vectors = _vectors(items, normalize)
    norm_order = np.argsort(-np.linalg.norm(item_vectors, axis=1), kind="stable")
    sorted_vectors = item_vectors[norm_order]
    norm_rank = np.argsort(norm_order)
    for batch in queries.to_batches(
        max(1, _SCORES_PER_CHUNK // max(k, _INITIAL_SCAN_ITEMS))
    ):
        vectors = _vectors(batch, normalize)
        skip_ids = flatten_lists(batch["skip"])
        skip_idx = np.searchsorted(item_ids, skip_ids).clip(max=len(item_ids) - 1)
        in_tile = item_ids[skip_idx] == skip_ids
        skip_queries = np.repeat(np.arange(len(batch)), list_lengths(batch["skip"]))
        for query, item in _iter_pruned_candidates(
            k,
            vectors,
            sorted_vectors,
            skip_queries[in_tile],
            norm_rank[skip_idx[in_tile]],
        ):
            item = norm_order[item]
            # Unlike a matrix product, this gives equal vectors equal scores regardless of position.
            score = (vectors[query] * item_vectors[item]).sum(axis=1)
            order = np.lexsort((item, -score, query))
            rank_no = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
            top_k = order[rank_no <= k]
            yield pa.record_batch(
                {
                    "query_id": batch["id"].to_numpy()[query[top_k]],
                    "rank_no": rank_no[rank_no <= k].astype(np.int32),
                    "item_id": item_ids[item[top_k]],
                    "score": score[top_k],
                }
            )


def sort_keys(planes: np.ndarray, batches: Batches) -> Batches:
    """Append `keys`: one locality-sensitive hash of `vector` per set of hyperplanes in `planes`."""
    bit_values = 1 << np.arange(planes.shape[1])[::-1]
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        # In Gray-code order, consecutive keys differ on only one hyperplane.
        keys = [
            np.logical_xor.accumulate(vectors @ p.T > 0, axis=1) @ bit_values
            for p in planes
        ]
        yield batch.append_column("keys", to_list_array(np.column_stack(keys)))


def window_neighbours(k: int, window_size: int, ordered: Batches) -> Batches:
    """Find each user's `k` nearest neighbours within a window of consecutive sorted rows."""
    for window in _rebatch(ordered, window_size):
        # Deduplicate users: a window that spans two sort orders can contain the same user twice.
        ids, first_idx = np.unique(window["user_id"].to_numpy(), return_index=True)
        vectors = to_matrix(window["vector"])[first_idx]
        n_neighbours = min(k, len(ids) - 1)
        if n_neighbours:
            partial_sq_distances = vectors @ (-2 * vectors.T)
            partial_sq_distances += (vectors * vectors).sum(axis=1)
            np.fill_diagonal(partial_sq_distances, np.inf)
            nearest = np.argpartition(partial_sq_distances, n_neighbours - 1, axis=1)[
                :, :n_neighbours
            ]
            distances = np.linalg.norm(vectors[nearest] - vectors[:, None], axis=2)
            columns = [ids, to_list_array(distances), to_list_array(ids[nearest])]
            yield pa.record_batch(columns, ["user_id", "distance", "neighbour_id"])


def _vectors(rows: pa.Table | pa.RecordBatch, normalize: bool) -> np.ndarray:
    vectors = to_matrix(rows["factors"])
    if not normalize:
        return vectors
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _iter_pruned_candidates(
    k: int,
    queries: np.ndarray,
    items: np.ndarray,
    skip_queries: np.ndarray,
    skip_items: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield top-k candidates per chunk of queries. `items` must be sorted by descending norm.

    A query's `k`th score among the highest-norm items is a lower bound. A dot product never exceeds
    the product of the norms, so items too small to reach it are pruned (Teflioudi et al., 2015).
    """

    def compute_scores(rows: np.ndarray, n_items: int) -> np.ndarray:
        scores = queries[rows] @ items[:n_items].T
        row_idx = np.full(len(queries), -1)
        row_idx[rows] = np.arange(len(rows))
        span = slice(*np.searchsorted(skip_queries, [rows[0], rows[-1] + 1]))
        row = row_idx[skip_queries[span]]
        item = skip_items[span]
        in_range = (row >= 0) & (item < n_items)
        scores[row[in_range], item[in_range]] = -np.inf
        return scores

    n_initial = min(len(items), max(k, _INITIAL_SCAN_ITEMS))
    initial_scores = compute_scores(np.arange(len(queries)), n_initial)
    kth = max(0, n_initial - k)
    floor = np.partition(initial_scores, kth, axis=1)[:, kth]
    query_norms, item_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (queries, items)
    )
    pending, n_items = np.arange(len(queries)), n_initial
    while len(pending):
        is_ready = np.ones(len(pending), bool)
        if n_items < len(items):
            is_ready = query_norms[pending] * item_norms[n_items] < _lower_by_tolerance(
                floor[pending]
            )
        ready, chunk_size = pending[is_ready], max(
            1, _SCORES_PER_CHUNK // len(items[:n_items])
        )
        for rows in (
            ready[start : start + chunk_size]
            for start in range(0, len(ready), chunk_size)
        ):
            query, item = _contenders(compute_scores(rows, n_items), k, floor[rows])
            yield rows[query], item
        pending, n_items = pending[~is_ready], 2 * n_items


def _contenders(
    scores: np.ndarray, k: int, floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of a small superset of each row's top `k` finite scores.

    `floor` is a known lower bound on each row's top `k` scores.
    """
    starts = np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k)))
    segment_maxima = np.sort(np.maximum.reduceat(scores, starts, axis=1), axis=1)
    floor = np.maximum(floor, segment_maxima[:, -min(k, len(starts))])
    return np.divmod(
        np.flatnonzero(scores > _lower_by_tolerance(floor)[:, None]), scores.shape[1]
    )


def _lower_by_tolerance(scores: np.ndarray) -> np.ndarray:
    """Subtract a tolerance that exceeds the floating-point rounding error of `scores`."""
    return scores - 1e-9 * (1 + abs(scores))


def _rebatch(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into windows of `size`, merging the remainder into the last window."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= 2 * size:
            yield pending[:size]
            pending = pending[size:]
    if pending is not None:
        yield pending
