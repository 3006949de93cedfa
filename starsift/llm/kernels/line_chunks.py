"""Content-defined chunking of texts at line boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    copy_byte_ranges,
    owners,
    concat_ranges,
    split_batches,
    explode_structs,
)
from starsift.llm.kernels.text import hash_sequences, lines_of

CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, fingerprint bigint, before int, after int"
)
CONTENTS_SCHEMA = "doc_id bigint, start bigint, end bigint, content binary"
CONTEXTS_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, way bigint, is_first boolean, content binary,"
    " lines array<binary>"
)


def chunk_lines(window: int, radius: int, batches: Batches) -> Batches:
    """Fingerprint every chunk of two or more lines and record the lengths of adjacent chunks.

    A rolling hash covers the last `window` line hashes. A chunk ends at a line where it is a strict
    local minimum over the `radius` lines on either side, unless too few lines would remain.
    Repeated lines produce ties and have no such minimum. There, a chunk ends every 2 * `radius` + 1
    lines after the last minimum, so a run of any length is split into equal-sized chunks.
    """
    for batch in split_batches(batches, "text"):
        lines = lines_of(batch["text"])
        hashes = lines.hashes()
        row = owners(np.diff(lines.bounds))
        line_idx = np.arange(len(hashes))
        doc_start = lines.bounds[row]
        doc_end = lines.bounds[row + 1]
        rolling_hash = hash_sequences(
            hashes, np.maximum(doc_start, line_idx + 1 - window), line_idx + 1
        )
        is_interior = (line_idx - radius >= doc_start) & (
            line_idx + radius + 1 < doc_end
        )
        is_local_min = is_interior.copy()
        is_tied = np.zeros(len(line_idx), bool)
        for distance in range(1, radius + 1):
            is_local_min &= rolling_hash < np.minimum(
                np.roll(rolling_hash, distance), np.roll(rolling_hash, -distance)
            )
            is_tied |= rolling_hash == np.roll(rolling_hash, distance)
        cut_points = np.append(
            0, np.flatnonzero(is_local_min | (line_idx + 1 == doc_end)) + 1
        )
        cut_points = _add_cuts_in_tied_runs(
            cut_points, np.flatnonzero(is_tied & is_interior) + 1, radius
        )
        lengths = np.diff(cut_points).astype(np.int32)
        is_multiline = lengths > 1
        start = cut_points[:-1][is_multiline]
        end = cut_points[1:][is_multiline]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row[start]),
                "start": start - doc_start[start],
                "end": end - doc_start[start],
                "fingerprint": hash_sequences(hashes, start, end).view(np.int64),
                "before": np.roll(lengths, 1)[is_multiline]
                * (start > doc_start[start]),
                "after": np.roll(lengths, -1)[is_multiline] * (end < doc_end[start]),
            }
        )


def _add_cuts_in_tied_runs(
    cut_points: np.ndarray, tied_positions: np.ndarray, radius: int
) -> np.ndarray:
    """Add cut points at evenly spaced `tied_positions`.

    A position qualifies if it is a multiple of 2 * `radius` + 1 lines after the previous cut point
    and more than `radius` lines before the next.
    """
    next_idx = np.searchsorted(cut_points, tied_positions)
    is_aligned = (tied_positions - cut_points[next_idx - 1]) % (2 * radius + 1) == 0
    return np.union1d(
        cut_points,
        tied_positions[is_aligned & (cut_points[next_idx] - tied_positions > radius)],
    )


def chunk_contents(batches: Batches) -> Batches:
    """Extract the bytes of each document's `chunks`, excluding the trailing line break."""
    for batch in split_batches(batches, "text"):
        lines = lines_of(batch["text"])
        row, start, end = explode_structs(batch["chunks"], "start", "end")
        # A chunk can only be out of bounds when different texts share the same id.
        in_bounds = end <= np.diff(lines.bounds)[row]
        row = row[in_bounds]
        start = start[in_bounds]
        end = end[in_bounds]
        doc_start = lines.bounds[row]
        content = copy_byte_ranges(
            lines.data, *lines.byte_ranges(doc_start + start, doc_start + end)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start,
                "end": end,
                "content": content,
            }
        )


def edge_surroundings(batches: Batches) -> Batches:
    """For each of a document's `edges`, extract its chunk and up to `reach` context lines.

    Context lines are ordered nearest first. They precede the chunk if `way` is -1 and follow it
    if `way` is 1.
    """
    for batch in split_batches(batches, "text"):
        lines = lines_of(batch["text"])
        row, *edge_fields = explode_structs(
            batch["edges"], "start", "end", "way", "reach", "is_first"
        )
        in_bounds = edge_fields[1] <= np.diff(lines.bounds)[row]
        row, start, end, direction, max_lines, is_first = (
            column[in_bounds] for column in (row, *edge_fields)
        )
        doc_start = lines.bounds[row]
        doc_end = lines.bounds[row + 1]
        counts = np.minimum(
            max_lines, np.where(direction > 0, doc_end - doc_start - end, start)
        )
        nearest_line = doc_start + np.where(direction > 0, end, start - 1)
        context_idx = nearest_line.repeat(counts) + direction.repeat(
            counts
        ) * concat_ranges(0, counts)
        context_lines = copy_byte_ranges(
            lines.data, lines.starts[context_idx], lines.ends[context_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start,
                "end": end,
                "way": direction,
                "is_first": is_first > 0,
                "content": copy_byte_ranges(
                    lines.data, *lines.byte_ranges(doc_start + start, doc_start + end)
                ),
                "lines": pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), context_lines
                ),
            }
        )
