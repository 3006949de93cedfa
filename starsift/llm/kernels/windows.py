"""Kernels that co-locate identical text windows. See `starsift.llm.repeats` for the steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    byte_view,
    copy_byte_ranges,
    has_equal_neighbour,
    is_run_start,
    owners,
    concat_ranges,
    split_batches,
    to_binary,
    explode_structs,
)
from starsift.llm.kernels.text import Units, mix64

PACKED_RUNS_SCHEMA = "bucket bigint, stretches binary"
ANCHOR_RUNS_SCHEMA = "anchor bigint, doc_id bigint, first int, n_windows smallint"
SEGMENTS_SCHEMA = (
    "route bigint, doc_id bigint, first bigint, n_windows bigint, segment binary"
)
SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"

_SEGMENT_COLUMNS = ["route", "doc_id", "first", "n_windows", "segment"]
_ANCHOR_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("text_hash", "<i8"),
        ("doc_id", "<i8"),
        ("first", "<i4"),
        ("n_windows", "<i2"),
        ("shared", "?"),
    ]
)
_MAX_RUN_WINDOWS = 4096
_WINDOWS_AT_ONCE = 2**18


class Method(NamedTuple):
    """Strategy for finding duplicate windows of `length` units.

    `anchors` returns the windows where the anchor position changes, and the anchor's hash from
    each of them on. Position and hash must depend only on the window's content. `number_windows`
    assigns ids to the given windows, such that two ids match if and only if the windows are equal.
    """

    length: int
    units: Callable[[pa.Array], Units]
    anchors: Callable[[Units, int], tuple[np.ndarray, np.ndarray]]
    number_windows: Callable[[Units, np.ndarray, int], np.ndarray]


def pack_stretches(method: Method, n_buckets: int, batches: Batches) -> Batches:
    """Hash-partition the anchor runs of all texts into buckets by anchor.

    Only one run per anchor and batch goes to the anchor's bucket. The others are already flagged
    as shared, so they are salted across buckets to keep hot anchors from causing skew.
    """
    for batch in batches:
        run_chunks = [
            _find_anchor_runs(method, chunk)
            for chunk in split_batches([batch], "text", 2**18)
        ]
        runs = _deduplicate_and_flag_shared(
            np.concatenate([np.empty(0, _ANCHOR_RUN_DTYPE), *run_chunks])
        )
        salt = np.where(
            is_run_start(runs["anchor"]), 0, runs["text_hash"] + runs["first"]
        )
        bucket = (mix64(runs["anchor"] ^ salt) % n_buckets).astype(np.int64)
        order = np.argsort(bucket)
        bucket_starts = np.flatnonzero(is_run_start(bucket[order]))
        packed = to_binary(runs.take(order), np.append(bucket_starts, len(runs)))
        yield from split_batches(
            [
                pa.record_batch(
                    {"bucket": bucket[order[bucket_starts]], "stretches": packed}
                )
            ],
            "stretches",
        )


def _iter_anchors(
    method: Method, units: Units
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute anchors in bounded chunks of windows, regardless of the length of any one text."""
    n_windows = units.bounds[-1] - method.length + 1
    for start in range(0, n_windows, _WINDOWS_AT_ONCE):
        end = min(start + _WINDOWS_AT_ONCE, n_windows) + method.length - 1
        change_points, anchor_hashes = method.anchors(
            units.excerpt(start, end), method.length
        )
        yield start + change_points, anchor_hashes


def _find_anchor_runs(method: Method, batch: pa.RecordBatch) -> np.ndarray:
    units = method.units(batch["text"])
    n_units = units.bounds[-1]
    if n_units < method.length:
        return np.empty(0, _ANCHOR_RUN_DTYPE)
    change_points, anchor_hashes = map(
        np.concatenate, zip(*_iter_anchors(method, units))
    )
    text_starts = units.bounds[units.bounds < n_units]
    start = np.sort(
        np.concatenate([change_points[is_run_start(anchor_hashes)], text_starts])
    )
    text_index = np.searchsorted(units.bounds, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], n_units), units.bounds[text_index + 1] - method.length + 1
    )
    change_index = np.searchsorted(change_points, start, "right") - 1
    # In periodic text the anchor moves but keeps its hash, so it recurs within the run and is shared.
    is_periodic = np.append(change_points, n_units)[change_index + 1] < end

    n_splits = np.maximum(0, -((start - end) // _MAX_RUN_WINDOWS))
    row = owners(n_splits)
    start = start[row] + _MAX_RUN_WINDOWS * concat_ranges(0, n_splits)
    text_index = text_index[row]
    runs = np.empty(len(row), _ANCHOR_RUN_DTYPE)
    runs["anchor"] = anchor_hashes[change_index[row]].view(np.int64)
    runs["text_hash"] = batch["text_hash"].to_numpy()[text_index]
    runs["doc_id"] = batch["doc_id"].to_numpy()[text_index]
    runs["first"] = start - units.bounds[text_index]
    runs["n_windows"] = np.minimum(end[row] - start, _MAX_RUN_WINDOWS)
    runs["shared"] = is_periodic[row]
    return runs


def _deduplicate_and_flag_shared(runs: np.ndarray) -> np.ndarray:
    """Sort runs by anchor, drop those from later duplicates of a text, and flag shared anchors."""
    order = np.argsort(np.ascontiguousarray(runs["anchor"]))
    rows = np.flatnonzero(has_equal_neighbour(runs["anchor"][order]))
    candidates = runs.take(order[rows])
    dedup_key = candidates["text_hash"] + candidates["first"]
    key_order = np.lexsort((candidates["doc_id"], dedup_key, candidates["anchor"]))
    is_original = is_run_start(dedup_key[key_order]) | is_run_start(
        candidates["anchor"][key_order]
    )
    # A dropped duplicate may represent runs sent to other buckets, so the original inherits its flag.
    rows = rows[key_order]
    is_shared = runs["shared"][order]
    is_shared[rows[is_original]] = np.logical_or.reduceat(
        is_shared[rows], np.flatnonzero(is_original)
    )
    deduplicated = runs.take(np.delete(order, rows[~is_original]))
    deduplicated["shared"] = np.delete(
        is_shared, rows[~is_original]
    ) | has_equal_neighbour(deduplicated["anchor"])
    return deduplicated


def shared_stretches(bucket: pa.Table) -> pa.Table:
    """Unpack a bucket and return the runs whose anchor occurs more than once."""
    runs = _deduplicate_and_flag_shared(
        byte_view(bucket["stretches"].combine_chunks())[0].view(_ANCHOR_RUN_DTYPE)
    )
    column_names = ("anchor", "doc_id", "first", "n_windows")
    return pa.table({name: runs[name][runs["shared"]] for name in column_names})


def cut_segments(method: Method, batches: Batches) -> Batches:
    """Extract the text of each document's `stretches`, keyed so equal windows share a `route`.

    A segment equal to an earlier one in the batch is a known duplicate, so it is shuffled without text.
    """
    for batch in split_batches(batches, "text", 2**22):
        row, anchor, first, n_windows, n_routes = explode_structs(
            batch["stretches"], "anchor", "first", "n_windows", "n_routes"
        )
        units = method.units(batch["text"])
        # A run can only extend past the end of its text if different texts share an id.
        n_windows = np.minimum(
            n_windows, np.diff(units.bounds)[row] - method.length + 1 - first
        )
        row, anchor, first, n_windows, n_routes = (
            column[n_windows > 0]
            for column in (row, anchor, first, n_windows, n_routes)
        )
        doc_id = batch["doc_id"].to_numpy()[row]
        unit_start = units.bounds[row] + first
        segments = _build_segments(
            method, units, unit_start, anchor, doc_id, first, n_windows
        )

        content_ids = segments["segment"].dictionary_encode().indices.to_numpy()
        is_duplicate = _is_later_duplicate(content_ids, doc_id, first)
        yield _build_known_duplicate_rows(
            doc_id[is_duplicate], first[is_duplicate], n_windows[is_duplicate]
        )
        yield segments.filter(~is_duplicate & (n_routes == 1))
        with_route_counts = segments.append_column("n_routes", pa.array(n_routes))
        for chunk in split_batches(
            [with_route_counts.filter(~is_duplicate & (n_routes > 1))], "segment", 2**17
        ):
            yield from _split_hot_segments(method, chunk)


def _build_segments(
    method: Method,
    units: Units,
    unit_start: np.ndarray,
    route: np.ndarray,
    doc_id: np.ndarray,
    first: np.ndarray,
    n_windows: np.ndarray,
) -> pa.RecordBatch:
    text = copy_byte_ranges(
        units.data,
        *units.byte_ranges(unit_start, unit_start + n_windows + method.length - 1),
    )
    return pa.record_batch([route, doc_id, first, n_windows, text], _SEGMENT_COLUMNS)


def _build_known_duplicate_rows(
    doc_id: np.ndarray, first: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    """Build rows for known duplicate windows. They need no text and can go to any partition."""
    route = mix64(mix64(doc_id).view(np.int64) + first).view(np.int64)
    return pa.record_batch(
        [route, doc_id, first, n_windows, pa.repeat(b"", len(route))], _SEGMENT_COLUMNS
    )


def _split_hot_segments(method: Method, hot_segments: pa.RecordBatch) -> Batches:
    """Resolve duplicates among hot-anchor segments locally, and salt the rest by window hash."""
    windows = _Windows(method, hot_segments)
    yield _build_known_duplicate_rows(*windows.repeats())
    remaining = np.flatnonzero(~windows.later)
    row = windows.row[remaining]
    starts = windows.starts[remaining]
    run_id = np.cumsum(windows.new)[remaining]
    salt = windows.units.hash_ranges(starts, starts + method.length).view(np.int64)
    salt %= hot_segments["n_routes"].to_numpy()[row]
    order = np.lexsort((salt, run_id))
    is_group_start = is_run_start(run_id[order]) | is_run_start(salt[order])
    first_indices = order[is_group_start]
    last_indices = order[np.roll(is_group_start, -1)]
    yield _build_segments(
        method,
        windows.units,
        starts[first_indices],
        hot_segments["route"].to_numpy()[row[first_indices]] + salt[first_indices],
        windows.doc_id[remaining[first_indices]],
        windows.position[remaining[first_indices]],
        starts[last_indices] - starts[first_indices] + 1,
    )


class _Windows:
    """All windows in a batch of segments. `later` flags those that duplicate an earlier one."""

    def __init__(self, method: Method, segments: pa.RecordBatch):
        doc_id, first, n_windows = _get_segment_locations(segments)
        self.units = method.units(segments["segment"])
        self.row = owners(n_windows)
        self.starts = concat_ranges(self.units.bounds[:-1], n_windows)
        self.doc_id = doc_id[self.row]
        self.position = concat_ranges(first, n_windows)
        content_ids = method.number_windows(self.units, self.starts, method.length)
        self.later = _is_later_duplicate(content_ids, self.doc_id, self.position)
        self.new = is_run_start(self.row) | is_run_start(self.later)

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document id, start position and length of each run of duplicate windows."""
        first_indices = np.flatnonzero(self.new & self.later)
        last_indices = np.flatnonzero(np.roll(self.new, -1) & self.later)
        return (
            self.doc_id[first_indices],
            self.position[first_indices],
            last_indices - first_indices + 1,
        )


def repeated_spans(method: Method, batches: Batches) -> Batches:
    """Find the spans covered by duplicates of earlier windows, given segments sorted by route.

    If a route continues into the next batch, only its segments that contain a first occurrence are
    carried over, so memory use does not grow with the number of duplicates.
    """
    carryover = []
    for batch in split_batches(batches, "segment"):
        is_known_duplicate = np.diff(byte_view(batch["segment"])[1]) == 0
        yield _build_spans(
            method, *_get_segment_locations(batch.filter(is_known_duplicate))
        )
        if is_known_duplicate.all():
            continue
        batch = pa.concat_batches([*carryover, batch.filter(~is_known_duplicate)])
        windows = _Windows(method, batch)
        route = batch["route"].to_numpy()
        yield _build_spans(method, *windows.repeats())
        has_first_occurrence = (
            np.bincount(windows.row[windows.new & ~windows.later], minlength=len(batch))
            > 0
        )
        carryover = [batch.filter(has_first_occurrence & (route == route[-1]))]


def _get_segment_locations(segments: pa.RecordBatch) -> list[np.ndarray]:
    return [segments[name].to_numpy() for name in ("doc_id", "first", "n_windows")]


def _build_spans(
    method: Method, doc_id: np.ndarray, first: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    end = first + n_windows + method.length - 1
    return pa.record_batch({"doc_id": doc_id, "start": first, "end": end})


def _is_later_duplicate(
    content_ids: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Flag all but the first occurrence of each content id, ordered by document and then position."""
    sentinel = np.iinfo(np.int64).max
    is_duplicate = np.zeros(len(content_ids), bool)
    for key in (doc_id, position):
        min_key = np.full(len(content_ids), sentinel)
        np.minimum.at(min_key, content_ids, np.where(is_duplicate, sentinel, key))
        is_duplicate |= key != min_key[content_ids]
    return is_duplicate
