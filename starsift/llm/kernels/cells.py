"""Vector-approximation file (VA-file) pages and top-k maximum inner product search over them."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, flatten_lists, list_lengths, stable_argsort
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    owners,
    iter_row_slices,
    concat_ranges,
    iter_row_groups,
)

# A page stores the cell boundaries (`borders`), the bit-packed cell indices and the exact
# `vectors`. Query blocks share this schema but leave `borders` and `cells` null.
PAGES_SCHEMA = "page bigint, ids binary, borders binary, cells binary, vectors binary"

_COMPONENTS_PER_PAGE = 2**18
_QUERIES_PER_BLOCK = 256
_READS_PER_STEP = 4
# Relative tolerance used to widen the score bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-10


def _iter_matrices(
    batches: Batches, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted ids and a matrix with one vector per row, zero-padding shorter vectors."""
    for batch in batches:
        for row_slice in iter_row_slices(
            lengths_to_offsets(list_lengths(batch[1])), _COMPONENTS_PER_PAGE, max_rows
        ):
            ids, vectors = batch[row_slice].sort_by(batch.schema.names[0]).columns
            lengths = list_lengths(vectors)
            components = flatten_lists(vectors)
            matrix = np.zeros((len(ids), max(1, lengths.max())), components.dtype)
            matrix[owners(lengths), concat_ranges(0, lengths)] = components
            yield ids.to_numpy(), matrix


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix, downcasting integers to the smallest dtype that fits."""
    if matrix.dtype.kind == "i":
        matrix = matrix.astype(np.min_scalar_type(min(matrix.min(), -1 - matrix.max())))
    np.save(buffer := io.BytesIO(), matrix)
    return buffer.getvalue()


def _deserialize_matrix(data: bytes) -> np.ndarray:
    matrix = np.load(io.BytesIO(data))
    return matrix.astype(np.int64 if matrix.dtype.kind == "i" else np.float64)


def _build_page(
    ids: np.ndarray, vectors: np.ndarray, **approximation: bytes
) -> pa.RecordBatch:
    columns = {
        key: pa.array([approximation.get(key)], pa.binary())
        for key in ("borders", "cells")
    }
    return pa.record_batch(
        {
            "page": ids[:1],
            "ids": [ids.tobytes()],
            **columns,
            "vectors": [_serialize_matrix(vectors)],
        }
    )


def pack_queries(batches: Batches) -> Batches:
    for ids, matrix in _iter_matrices(batches, _QUERIES_PER_BLOCK):
        yield _build_page(ids, matrix)


def quantize(bits: int, batches: Batches) -> Batches:
    """Quantize each dimension of a page into 2 ** `bits` equal-frequency cells."""
    n_cells = 2**bits
    for ids, matrix in _iter_matrices(batches, 4096):
        order = np.argsort(matrix, axis=0)
        cell_by_rank = (np.arange(len(ids)) * n_cells // len(ids)).astype(np.uint8)
        cells = np.empty(matrix.shape, np.uint8)
        np.put_along_axis(cells, order, cell_by_rank[:, None], axis=0)
        boundary_ranks = np.searchsorted(cell_by_rank, np.arange(n_cells + 1)).clip(
            max=len(ids) - 1
        )
        boundaries = np.take_along_axis(matrix, order[boundary_ranks], axis=0)
        bit_planes = [np.packbits(cells >> bit & 1) for bit in range(bits)]
        yield _build_page(
            ids,
            matrix,
            borders=_serialize_matrix(boundaries),
            cells=np.concatenate(bit_planes).tobytes(),
        )


class VectorPage:
    """A decoded page: vector `ids`, plus bounding box `centres` and half-widths (`radii`)."""

    def __init__(self, row: dict):
        self._row = row
        self.ids = np.frombuffer(row["ids"], np.int64)
        boundaries = np.float64(_deserialize_matrix(row["borders"]))
        bits = (len(boundaries) - 2).bit_length()
        packed = np.frombuffer(row["cells"], np.uint8).reshape(bits, -1)
        bit_planes = np.unpackbits(
            packed, axis=1, count=len(self.ids) * boundaries.shape[1]
        )
        cells = sum(plane << bit for bit, plane in enumerate(bit_planes)).reshape(
            len(self.ids), -1
        )
        low = np.take_along_axis(boundaries[:-1], cells, axis=0)
        high = np.take_along_axis(boundaries[1:], cells, axis=0)
        self.centres = (low + high) / 2
        self.radii = (high - low) / 2 + _BOUND_TOLERANCE * (abs(low) + abs(high))

    @cached_property
    def _vectors(self) -> np.ndarray:
        return _deserialize_matrix(self._row["vectors"])

    def scores(self, queries: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each vector at `indices` with its paired query."""
        vectors = self._vectors[indices, : queries.shape[1]]
        if (abs(np.float64(queries) * vectors).sum(axis=1) >= 2.0**62).any():
            # Python integers don't wrap around, and casting back raises if a result is too large.
            return (queries.astype(object) * vectors).sum(axis=1).astype(queries.dtype)
        return (queries * vectors).sum(axis=1)


class _TopKSearch:
    """Track the running top `k` results for a block of queries as pages are scanned."""

    def __init__(self, block: dict, k: int, skip_own: bool):
        self._ids = np.frombuffer(block["ids"], np.int64)
        self._queries = _deserialize_matrix(block["vectors"])
        self._k, self._skip_own = k, skip_own
        self._best = [
            np.empty(0, dtype) for dtype in (np.int64, np.int64, self._queries.dtype)
        ]
        # Pruning threshold: a lower bound on each query's kth best score.
        self._bar = np.full(len(self._ids), np.finfo(np.float64).min)

    def scan(self, page: VectorPage) -> None:
        """Score a page's vectors by descending upper bound until none can reach the threshold."""
        queries = self._queries[:, : page.centres.shape[1]]
        query_idx, vector_idx, upper_bounds = self._candidates(queries, page)
        if not len(query_idx):
            return
        order = np.lexsort((-upper_bounds, query_idx))
        step = _rank_within_groups(query_idx[order]) // _READS_PER_STEP
        for candidates in np.split(
            order[stable_argsort(step)], np.bincount(step).cumsum()
        ):
            candidates = candidates[
                upper_bounds[candidates] >= self._bar[query_idx[candidates]]
            ]
            if not len(candidates):
                return
            scores = page.scores(queries[query_idx[candidates]], vector_idx[candidates])
            if (scores >= self._bar[query_idx[candidates]]).any():
                self._keep(
                    query_idx[candidates], page.ids[vector_idx[candidates]], scores
                )

    def results(self) -> pa.RecordBatch:
        query_idx, vec_id, score = self._best
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": vec_id, "score": score}
        )

    def _candidates(
        self, queries: np.ndarray, page: VectorPage
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, vector indices and upper bounds of pairs that survive pruning."""
        n_dims = queries.shape[1]
        estimate = np.float64(queries) @ page.centres[:, :n_dims].T
        margin = abs(np.float64(queries)) @ page.radii[:, :n_dims].T
        if self._skip_own:
            estimate[self._ids[:, None] == page.ids] = -np.inf
        # A zero query scores 0 against every vector, so only the smallest ids, which come first,
        # can win the tie-break.
        estimate[~queries.any(axis=1), self._k + 1 :] = -np.inf
        if len(page.ids) >= self._k:
            kth_lower_bound = np.partition(estimate - margin, -self._k, axis=1)[
                :, -self._k
            ]
            self._bar = np.maximum(self._bar, kth_lower_bound)
        upper_bounds = estimate + margin
        query_idx, vector_idx = np.nonzero(upper_bounds >= self._bar[:, None])
        return query_idx, vector_idx, upper_bounds[query_idx, vector_idx]

    def _keep(self, *new_columns: np.ndarray) -> None:
        query_idx, vec_id, score = merged = list(
            map(np.concatenate, zip(self._best, new_columns))
        )
        order = np.lexsort((vec_id, -score, query_idx))
        rank = _rank_within_groups(query_idx[order])
        self._best = [column[order[rank < self._k]] for column in merged]
        kth = order[rank == self._k - 1]
        self._bar[query_idx[kth]] = np.maximum(self._bar[query_idx[kth]], score[kth])


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def scan_tiles(k: int, skip_own: bool, batches: Batches) -> Batches:
    """Find each query's top `k` vectors within its tile.

    Within a tile, query blocks must precede pages, which are then streamed one at a time.
    """
    for tile in iter_row_groups(batches, "tile"):
        searches = []
        for row in tile:
            if row["cells"] is None:
                searches.append(_TopKSearch(row, k, skip_own))
            elif searches:
                page = VectorPage(row)
                for search in searches:
                    search.scan(page)
        yield from (search.results() for search in searches)
