"""Utilities for ragged arrays, stored as a flat values buffer plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches, list_lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat buffer."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first value of each run of equal values."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    run_starts = is_run_start(values)
    return ~(run_starts & np.roll(run_starts, -1))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary column without nulls."""
    _, offsets_buffer, data_buffer = column.buffers()
    is_large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of a ragged array into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def explode_structs(lists: pa.Array, *fields: str) -> list[np.ndarray]:
    """Explode a list-of-struct column into row indices, then one int64 array per field."""
    values = (
        lists.flatten().field(name).to_numpy().astype(np.int64) for name in fields
    )
    return [owners(list_lengths(lists)), *values]


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary column."""
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def iter_row_slices(
    offsets: np.ndarray, max_length: int, max_rows: int = 2**14
) -> Iterator[slice]:
    """Yield row slices with a total length up to `max_length`. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_length, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def split_batches(
    batches: Batches, column: str, max_bytes: int = 2**20, max_rows: int = 2**14
) -> Batches:
    """Split batches into chunks of up to `max_bytes` of `column`, to bound kernel memory use."""
    for batch in batches:
        for row_slice in iter_row_slices(
            byte_view(batch[column])[1], max_bytes, max_rows
        ):
            yield batch[row_slice]


def iter_row_groups(batches: Batches, key: str) -> Iterator[Iterator[dict]]:
    """Lazily group rows that are already sorted by `key`. Intended for a few large rows."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return (group for _, group in groupby(rows, itemgetter(key)))
