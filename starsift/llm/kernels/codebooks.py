"""Nearest-neighbour codebook search by slicing and intersecting (Nene and Nayar, 1997).

A set of codebook entries is represented as a bitmask with one 64-bit word per 64 entries. Entries
are sorted along each dimension, and each position stores the prefix mask of all entries before it.
The entries within a radius along one dimension are then the XOR of two prefix masks, and those
within a hypercube are the AND across dimensions. Distances are computed only for these candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, flatten_lists, list_lengths, to_list_array
from starsift.llm.kernels.buffers import byte_view, owners, concat_ranges, to_binary

# A code uses one byte per subvector.
MAX_ENTRIES = 256
# `cell` is a flat index into the codebook array, whose axes are (subvector, entry, dimension).
TOTALS_SCHEMA = "cell bigint, total bigint, count bigint"

_COMPONENTS_PER_CHUNK = 2**20
_WORD_BITS = 64
_NOT_FOUND = np.iinfo(np.int64).max


class SlicedCodebook:
    """Exact nearest-neighbour index over one subspace's integer codebook, one entry per row."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        order = np.argsort(entries.T, axis=1)
        self._sorted = np.take_along_axis(entries.T, order, axis=1)
        word, bit = np.divmod(order[:, :, None], _WORD_BITS)
        entry_masks = (word == np.arange(word.max() + 1)).astype(
            np.uint64
        ) << bit.astype(np.uint64)
        self._before = np.pad(
            np.bitwise_or.accumulate(entry_masks, axis=1), ((0, 0), (1, 0), (0, 0))
        )
        # Points are usually about as close to an entry as the entries are to each other.
        sq_distances = np.sort(
            [np.square(entries - entry).sum(axis=1) for entry in entries]
        )
        self.initial_radius = int(np.sqrt(np.median(sq_distances[:, :2].max(axis=1))))

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitmask of the entries within its radius in every dimension."""
        masks = np.tile(self._before[0, -1], (len(points), 1))
        for sorted_coords, prefix_masks, point_coords in zip(
            self._sorted, self._before, points.T
        ):
            low = np.searchsorted(sorted_coords, point_coords - radii, "left")
            high = np.searchsorted(sorted_coords, point_coords + radii, "right")
            masks &= prefix_masks.take(high, axis=0) ^ prefix_masks.take(low, axis=0)
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry and squared distance, breaking ties by lowest index.

        A result is final once its distance is within the search radius. Otherwise the radius
        grows to that distance, or doubles if the hypercube contained no candidates.
        """
        best = np.zeros(len(points), np.uint8)
        errors = np.full(len(points), _NOT_FOUND)
        rows = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        while len(rows):
            pending_points = points[rows]
            masks = self.within(pending_points, radii)
            best[rows], errors[rows] = self._measure(pending_points, masks)
            distances = np.ceil(np.sqrt(errors[rows])).astype(np.int64)
            next_radii = np.where(masks.any(axis=1), distances, 2 * radii + 1)
            rows = rows[next_radii > radii]
            radii = next_radii[next_radii > radii]
        return best, errors

    def _measure(
        self, points: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each point's nearest candidate by popping the lowest set bit of all masks at once."""
        best = np.zeros(len(points), np.uint8)
        errors = np.full(len(points), _NOT_FOUND)
        for word, bits in enumerate(masks.T):
            rows, bits = np.flatnonzero(bits), bits[bits != 0]
            while len(rows):
                remaining = bits & (bits - 1)
                entry = word * _WORD_BITS + np.bitwise_count((bits ^ remaining) - 1)
                residuals = points[rows] - self._entries[entry]
                error = np.einsum("ij,ij->i", residuals, residuals)
                is_closer = error < errors[rows]
                best[rows[is_closer]], errors[rows[is_closer]] = (
                    entry[is_closer],
                    error[is_closer],
                )
                rows = rows[remaining != 0]
                bits = remaining[remaining != 0]
        return best, errors


def split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, n_subvectors: int, subvector_dim: int
) -> np.ndarray:
    """Zero-pad vectors and split them into an array with axes (subvector, vector, dimension)."""
    lengths = list_lengths(vectors)
    if lengths.max(initial=0) > n_subvectors * subvector_dim:
        raise ValueError(
            f"the codebooks take vectors of up to {n_subvectors * subvector_dim} components"
        )
    matrix = np.zeros((len(vectors), n_subvectors * subvector_dim), np.int64)
    matrix[owners(lengths), concat_ranges(0, lengths)] = flatten_lists(vectors)
    return np.ascontiguousarray(
        matrix.reshape(-1, n_subvectors, subvector_dim).transpose(1, 0, 2)
    )


def _assign_codes(
    entries: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their subvectors, nearest-entry codes and per-row squared errors."""
    n_subvectors, _, subvector_dim = entries.shape
    codebooks = None
    chunk_size = max(1, _COMPONENTS_PER_CHUNK // (n_subvectors * subvector_dim))
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        subvectors = split_subvectors(chunk["vector"], n_subvectors, subvector_dim)
        extents = np.ptp(np.hstack([subvectors, entries]).astype(np.float64), axis=1)
        if (
            max(np.square(extents).sum(), abs(subvectors.astype(np.float64)).sum())
            >= 2.0**63
        ):
            raise OverflowError(
                "the components are too large for 64-bit squared distances"
            )
        codebooks = codebooks or list(map(SlicedCodebook, entries))
        codes, errors = zip(*map(SlicedCodebook.nearest, codebooks, subvectors))
        yield chunk, subvectors, np.stack(codes), sum(errors)


def total_by_entry(entries: np.ndarray, batches: Batches) -> Batches:
    """Yield per-chunk partial sums and counts of the subvectors assigned to each entry."""
    for _, subvectors, codes, _ in _assign_codes(entries, batches):
        totals = np.zeros_like(entries)
        counts = np.zeros(entries.shape[:2], np.int64)
        assignments = np.arange(len(entries))[:, None], codes
        np.add.at(totals, assignments, subvectors)
        np.add.at(counts, assignments, 1)
        counts = counts.repeat(entries.shape[2])
        used_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": used_cells,
                "total": totals.flat[used_cells],
                "count": counts[used_cells],
            }
        )


def encode(entries: np.ndarray, batches: Batches) -> Batches:
    """Replace `vector` with its `code` (one byte per subvector) and squared quantization `error`."""
    for chunk, _, codes, errors in _assign_codes(entries, batches):
        code = to_binary(codes.T.ravel(), np.arange(len(chunk) + 1) * len(entries))
        encoded = chunk.drop_columns("vector").append_column("code", code)
        yield encoded.append_column("error", pa.array(errors))


def decode(entries: np.ndarray, batches: Batches) -> Batches:
    """Replace `code` with the `vector` reconstructed from its codebook entries."""
    for batch in filter(len, batches):
        codes = byte_view(batch["code"])[0].reshape(len(batch), len(entries))
        vectors = entries[np.arange(len(entries)), codes].reshape(len(batch), -1)
        yield batch.drop_columns("code").append_column("vector", to_list_array(vectors))
