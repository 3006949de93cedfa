"""Remove spans of bytes, words or lines from texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    byte_view,
    split_batches,
    to_binary,
    explode_structs,
)
from starsift.llm.kernels.text import Units

TRIMMED_SCHEMA = (
    "doc_id bigint, n_units bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_spans(
    units_of: Callable[[pa.Array], Units], shortest: int, batches: Batches
) -> Batches:
    """Merge and remove each text's `spans`, which may overlap or extend past the end of the text.

    Spans shorter than `shortest` units after clipping to the text are ignored. Removing a word or
    line also removes its trailing separators. All other bytes are preserved.
    """
    for batch in split_batches(batches, "text"):
        units, text_bounds = units_of(batch["text"]), byte_view(batch["text"])[1]
        n_units = np.diff(units.bounds)
        row, start, end = explode_structs(batch["spans"], "start", "end")
        end = np.minimum(end, n_units[row])
        is_valid = end - start >= shortest
        row, start, end = _merge_spans(
            row[is_valid], start[is_valid], end[is_valid], n_units.max() + 1
        )
        span_bounds = np.searchsorted(row, np.arange(len(batch) + 1))

        byte_start = units.byte_offsets(units.bounds[row] + start)
        byte_end = np.minimum(
            units.byte_offsets(units.bounds[row] + end), text_bounds[row + 1]
        )
        retained_ranges = zip(
            [0, *byte_end.tolist()], [*byte_start.tolist(), len(units.data)]
        )
        retained_bytes = np.concatenate(
            [units.data[low:high] for low, high in retained_ranges]
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "n_removed": np.diff(lengths_to_offsets(end - start)[span_bounds]),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "kept": to_binary(
                    retained_bytes,
                    text_bounds
                    - lengths_to_offsets(byte_end - byte_start)[span_bounds],
                ),
            }
        )


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge each row's overlapping or adjacent spans. `stride` must exceed every end."""
    start = np.sort(row * stride + start)
    end = np.sort(row * stride + end)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = start[1:] > end[:-1]
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    return start // stride, start % stride, end % stride
