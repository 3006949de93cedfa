"""Per-partition kernels for a half-step of alternating least squares. See `starsift.models.als`.

Each lane (logical partition) decodes its messages, then streams through its blocks, holding one
in memory at a time. A block's layout is a few rows of arrays, each with a `role`:

- `pull`: cells of the block's non-heavy ids, aggregated using the vectors it receives.
- `push`: cells of the other side's heavy (skewed) ids, aggregated using its local vectors.
- `pull from`, `push from`: the ids whose vectors those cells reference by index.
- `route`: which lanes (`targets`) need the vector of each of the block's non-heavy ids.

Ids with similar cell counts are padded into one rectangular stack, stored as one layout row, so
their normal equations take a single matrix product. A stack's integer arrays are packed as binary,
which Spark transfers as one buffer; lists would be converted element by element every half-step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels import least_squares
from starsift.kernels.arrays import (
    Batches,
    flatten_lists,
    downcast_unsigned,
    stable_argsort,
    to_list_array,
    to_matrix,
)

# `cells` holds a header (the cell count and the byte size of each `_CELL_DTYPE` field), then the
# fields. Each is compressed separately, so a block can be decompressed one field at a time.
PACKED_CELLS_SCHEMA = pa.schema(
    {"block": pa.int32(), "side": pa.string(), "cells": pa.binary()}
)
SIDES = ("user", "movie")
# `sources` is 1-based, and only cells with multiple ratings have a `variance`. When `rating_no` is
# set, ratings are dictionary-encoded: each byte is a cell's index into `rating`.
LAYOUT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "side": pa.string(),
        "role": pa.string(),
        "ids": pa.list_(pa.int64()),
        "targets": pa.list_(pa.int32()),
        "sources": pa.binary(),
        "n_ratings": pa.binary(),
        "rating": pa.list_(pa.float32()),
        "rating_no": pa.binary(),
        "variance": pa.list_(pa.float32()),
        "part": pa.binary(),
    }
)
# `values` has a row per id and fit. Its dtype depends on `kind`: float32 for `factors`,
# `_partial_sums_dtype` for `sums`, and float64 for `results`.
MESSAGES_SCHEMA = pa.schema(
    {
        "addressee": pa.int32(),
        "sender": pa.int32(),
        "step": pa.int32(),
        "kind": pa.string(),
        "ids": pa.list_(pa.int64()),
        "values": pa.binary(),
    }
)
RESULTS_SCHEMA = "step int, fit_no int, entity_id bigint, n_ratings bigint, squares double, factors array<float>"

MAX_CELLS_PER_STACK = 2**16
CELLS_PACKED_AT_ONCE = 2**18
# Id of the placeholder block that sorts first in each lane. Each of its rows carries a `message`.
INBOX_BLOCK_ID = -1

_CELLS_PER_CHUNK = 2**13
_CELL_DTYPE = np.dtype(
    [
        ("own", np.int64),
        ("own_heavy", np.bool_),
        ("other_lane", np.int32),
        ("other", np.int64),
        ("other_heavy", np.bool_),
        ("part", np.int16),
        ("n_ratings", np.int64),
        ("rating", np.float64),
        ("variance", np.float32),
    ]
)
_LIST_COLUMNS = ("ids", "targets", "rating", "variance")
_PACKED_COLUMNS = ("sources", "n_ratings", "part")


class HalfStep(NamedTuple):
    """Settings for one ALS half-step.

    Each entry of `fits` has the L1 and L2 penalties of the side being solved and the held-out part.
    """

    step: int
    rank: int
    n_lanes: int
    fits: Sequence[tuple[float, float, int]]
    keep_results: bool


def pack_cells(batches: Batches) -> Batches:
    """Buffer batches of cells and serialize them to a row per `tile` (2 * block + side index)."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= CELLS_PACKED_AT_ONCE:
            yield _pack_cells(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield _pack_cells(pa.Table.from_batches(pending))


def _pack_cells(cells: pa.Table) -> pa.RecordBatch:
    tiles = cells["tile"].to_numpy()
    order = stable_argsort(_factorize_ids(cells["own"].to_numpy())[1])
    order = order[stable_argsort(tiles[order])]
    tiles, starts = np.unique(tiles[order], return_index=True)
    columns = (
        cells[name].to_numpy().astype(_CELL_DTYPE[name], copy=False)
        for name in _CELL_DTYPE.names
    )
    fields = [
        list(map(_byte_shuffle, np.split(column[order], starts[1:])))
        for column in columns
    ]
    packed = [
        b"".join([np.int32([n_cells, *map(len, buffers)]), *buffers])
        for n_cells, *buffers in zip(
            np.diff(starts, append=len(order)), *fields, strict=True
        )
    ]
    return pa.record_batch(
        [tiles // 2, [SIDES[tile % 2] for tile in tiles], packed], PACKED_CELLS_SCHEMA
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Compress `values` with zstd, grouping bytes by position first for a better ratio."""
    return pa.compress(
        values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", True
    )


def _unpack_field(parcels: pa.ChunkedArray, name: str) -> np.ndarray:
    dtype = _CELL_DTYPE[name]
    field_idx = _CELL_DTYPE.names.index(name)
    byte_planes = []
    for payload in (scalar.as_buffer() for scalar in parcels):
        header = np.frombuffer(payload, np.int32, 1 + len(_CELL_DTYPE))
        n_cells, *sizes = header.tolist()
        compressed = payload.slice(
            header.nbytes + sum(sizes[:field_idx]), sizes[field_idx]
        )
        decompressed = pa.decompress(compressed, n_cells * dtype.itemsize, "zstd", True)
        byte_planes.append(
            np.frombuffer(decompressed, np.uint8).reshape(dtype.itemsize, -1)
        )
    return (
        np.stack(tuple(np.concatenate(byte_planes, axis=1)), axis=1).view(dtype).ravel()
    )


def _merge_cells(
    parcels: pa.ChunkedArray,
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Aggregate to one cell per (`own`, `other`, `part`), sorted by that key.

    Each cell arrives either pre-aggregated or as individual ratings. Returns the cell columns, with
    the three key columns dictionary-encoded, and the unique values of each key column.
    """
    uniques, codes, key = {}, {}, np.int64(0)
    for name in ("own", "other", "part"):
        uniques[name], codes[name] = _factorize_ids(_unpack_field(parcels, name))
        key = key * len(uniques[name]) + codes[name]
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])).astype(np.int32)
    del key
    sizes = downcast_unsigned(np.diff(starts, append=len(order)))
    first_rows = order[starts]
    columns = _compute_moments(_unpack_field(parcels, "rating")[order], starts, sizes)
    columns["variance"] += _unpack_field(parcels, "variance")[first_rows]
    columns["n_ratings"] = downcast_unsigned(
        _unpack_field(parcels, "n_ratings")[first_rows] * sizes
    )
    for name in ("own_heavy", "other_heavy", "other_lane"):
        columns[name] = _unpack_field(parcels, name)[first_rows]
    return (
        columns | {name: encoded[first_rows] for name, encoded in codes.items()},
        uniques,
    )


def _compute_moments(
    ratings: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the mean `rating` and the `variance` of each contiguous group of `ratings`."""
    means = np.float32(ratings)[starts]
    variances = np.zeros(len(starts), np.float32)
    is_repeated = sizes > 1
    ratings = ratings[is_repeated.repeat(sizes)]
    sizes = np.int64(sizes[is_repeated])
    starts = np.cumsum(sizes) - sizes
    means[is_repeated] = means_f64 = np.add.reduceat(ratings, starts) / sizes
    variances[is_repeated] = (
        np.add.reduceat(np.square(ratings - means_f64.repeat(sizes)), starts) / sizes
    )
    return {"rating": means, "variance": variances}


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and each id's index into them, without sorting all of `ids`."""
    encoded = pa.array(ids).dictionary_encode()
    uniques, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, downcast_unsigned(codes)[encoded.indices.to_numpy()]


def _compact_ids(ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the `ids` that `codes` reference, and the codes remapped to that subset."""
    is_used = np.bincount(codes, minlength=len(ids)) > 0
    return ids[is_used], downcast_unsigned(np.cumsum(is_used) - is_used)[codes]


def lay_out(parcels: pa.Table) -> pa.Table:
    """Build the layout of one block and side, which is reused across all iterations."""
    columns, uniques = _merge_cells(parcels["cells"])
    ids = uniques["own"]
    is_pulled = ~columns["own_heavy"]
    is_pushed = columns["other_heavy"]
    routes = np.unique(
        np.int64(columns["other_lane"][~is_pushed]) * len(ids)
        + columns["own"][~is_pushed]
    )
    rows = [
        {
            "role": "route",
            "ids": ids[routes % len(ids)],
            "targets": np.int32(routes // len(ids)),
        },
        *_build_stacks("pull", "own", "other", columns, uniques, is_pulled),
        *_build_stacks("push", "other", "own", columns, uniques, is_pushed),
    ]
    group_key = {name: parcels[name][0].as_py() for name in ("block", "side")}
    return pa.Table.from_pylist([group_key | row for row in rows], LAYOUT_SCHEMA)


def _build_stacks(
    role: str,
    solved_col: str,
    fixed_col: str,
    columns: dict,
    uniques: dict,
    mask: np.ndarray,
) -> Iterator[dict]:
    ids, id_codes = _compact_ids(uniques[solved_col], columns[solved_col][mask])
    source_ids, sources = _compact_ids(uniques[fixed_col], columns[fixed_col][mask])
    yield {"role": f"{role} from", "ids": source_ids}
    if not len(ids):
        return
    rows = np.int32(np.flatnonzero(mask))
    order = np.int32(stable_argsort(id_codes))
    sizes = np.bincount(id_codes)
    starts = np.cumsum(sizes) - sizes
    size_buckets = np.ceil(2 * np.log2(sizes))
    for bucket in np.unique(size_buckets):
        in_bucket = np.flatnonzero(size_buckets == bucket)
        offsets = np.arange(sizes[in_bucket].max())
        ids_per_stack = max(1, MAX_CELLS_PER_STACK // len(offsets))
        for members in np.split(
            in_bucket, range(ids_per_stack, len(in_bucket), ids_per_stack)
        ):
            is_valid = offsets < sizes[members, None]
            indices = order[(starts[members, None] + offsets) * is_valid]
            cell_idx = rows[indices].ravel()
            n_ratings = columns["n_ratings"][cell_idx] * is_valid.ravel()
            yield {
                "role": role,
                "ids": ids[members],
                "targets": columns["other_lane"][rows[indices[:, 0]]],
                "sources": _pack_integers(np.int32(sources[indices]) + 1),
                "n_ratings": _pack_integers(n_ratings),
                "rating": columns["rating"][cell_idx],
                "variance": columns["variance"][cell_idx[n_ratings > 1]],
                "part": _pack_integers(uniques["part"][columns["part"][cell_idx]]),
            }


def _pack_integers(integers: np.ndarray) -> bytes:
    """Serialize integers using the narrowest signed dtype that holds them all."""
    return integers.astype(np.min_scalar_type(-1 - int(abs(integers).max()))).tobytes()


def code_ratings(layout: Batches) -> Batches:
    """Dictionary-encode ratings as one byte per cell in stacks with at most 256 distinct values."""
    for row in (batch[i : i + 1] for batch in layout for i in range(len(batch))):
        columns = dict(
            zip(LAYOUT_SCHEMA.names, row.cast(LAYOUT_SCHEMA).columns, strict=True)
        )
        encoded = row["rating"].flatten().dictionary_encode()
        if 0 < len(encoded.dictionary) <= 2**8:
            columns["rating"] = [encoded.dictionary.to_numpy()]
            columns["rating_no"] = [np.uint8(encoded.indices.to_numpy()).tobytes()]
        yield pa.record_batch(columns, schema=LAYOUT_SCHEMA)


def announce(half: HalfStep, rows: Batches) -> Batches:
    """Send each lane's initial factors: `noise`, with each fit's level added to the first one."""
    for lane, initial, blocks in _iter_lanes(rows):
        if not len(initial):
            continue
        factors = np.repeat(
            np.float32(to_matrix(initial["noise"]))[:, None], len(half.fits), axis=1
        )
        factors[:, :, 0] += to_matrix(initial["levels"])
        ids = initial["id"].to_numpy()
        accumulator = _PartialSumsAccumulator(half)
        is_heavy = np.ones(len(ids), bool)
        for roles in blocks:
            is_heavy &= ~np.isin(ids, _concat_field(roles["pull"], "ids"))
            accumulator.push(roles, ids, factors)
            yield from _encode_messages(
                half, lane, _route_factors(half, roles, ids, factors)
            )
        yield from _encode_messages(
            half, lane, accumulator.close(ids[is_heavy], factors[is_heavy])
        )


def advance(half: HalfStep, rows: Batches) -> Batches:
    """Solve each lane's factors and emit the next step's messages, forwarding earlier results."""
    for lane, inbox, blocks in _iter_lanes(rows):
        yield from _filter_by_kind(inbox, "results").cast(MESSAGES_SCHEMA).to_batches()
        yield from _encode_messages(
            half, lane, _process_lane(half, lane, inbox, blocks)
        )


def finish(half: HalfStep, rows: Batches) -> Batches:
    """Run the final half-step and yield all of each lane's results as `RESULTS_SCHEMA` rows."""
    for lane, inbox, blocks in _iter_lanes(rows):
        pull_only = (roles | {"push": [], "route": []} for roles in blocks)
        new_results = (
            msg
            for msg in _process_lane(half, lane, inbox, pull_only)
            if msg[1] == "results"
        )
        results = chain(
            _filter_by_kind(inbox, "results").to_batches(),
            _encode_messages(half, lane, new_results),
        )
        yield from unpack_results(len(half.fits), results)


def _process_lane(
    half: HalfStep, lane: int, inbox: pa.Table, blocks: Iterable[dict]
) -> Iterator[tuple]:
    fixed_ids, fixed_factors = _decode_vectors(half, _filter_by_kind(inbox, "factors"))
    heavy_ids, heavy_results = _solve_heavy_ids(half, inbox)
    accumulator = _PartialSumsAccumulator(half)
    for roles in blocks:
        ids = _concat_field(roles["pull"], "ids")
        source_idx = _find_indices(fixed_ids, _concat_field(roles["pull from"], "ids"))
        results = np.empty((len(ids), len(half.fits), 2 + half.rank))
        equations = (
            _build_normal_equations(half, roles["pull"], fixed_factors, source_idx)
            if len(ids)
            else ()
        )
        for fit_no, sums in enumerate(equations):
            results[:, fit_no] = _solve_factors(half, fit_no, np.hstack(sums))
        solved = np.append(ids, heavy_ids), np.float32(
            np.concatenate([results, heavy_results])[:, :, 2:]
        )
        accumulator.push(roles, *solved)
        yield from _route_factors(half, roles, *solved)
        if half.keep_results:
            yield lane, "results", ids, results
    yield from accumulator.close(heavy_ids, np.float32(heavy_results[:, :, 2:]))
    if half.keep_results:
        yield lane, "results", heavy_ids, heavy_results


def _solve_factors(half: HalfStep, fit_no: int, sums: np.ndarray) -> np.ndarray:
    """Return each row's rating count, sum of squared errors (0 unless requested) and factors."""
    factors = least_squares.solve(sums, half.rank, *half.fits[fit_no][:2])
    sse = (
        least_squares.squared_errors(sums, factors)
        if half.keep_results
        else 0 * sums[:, -1]
    )
    return np.column_stack([sums[:, -1], sse, factors])


def _solve_heavy_ids(half: HalfStep, inbox: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the partial sums of a lane's heavy ids in sender order, and solve for their factors."""
    n_fits = len(half.fits)
    dtype = _partial_sums_dtype(half.rank)
    message_idx = np.flatnonzero(inbox["kind"].to_numpy() == "sums")
    message_idx = message_idx[np.argsort(inbox["sender"].to_numpy()[message_idx])]
    ids_per_message = [inbox["ids"][i].values.to_numpy() for i in message_idx]
    partial_sums = [
        np.frombuffer(inbox["values"][i].as_buffer(), dtype) for i in message_idx
    ]
    ids = np.unique(np.concatenate([np.empty(0, np.int64), *ids_per_message]))
    positions = [np.searchsorted(ids, message_ids) for message_ids in ids_per_message]
    results = np.empty((len(ids), n_fits, 2 + half.rank))
    for fit_no in range(n_fits):
        sums = np.zeros((len(ids), least_squares.row_width(half.rank)))
        for rows, sender_sums in zip(positions, partial_sums, strict=True):
            sums[rows, :-2] += sender_sums["products"][fit_no::n_fits]
            sums[rows, -2:] += sender_sums["totals"][fit_no::n_fits]
        results[:, fit_no] = _solve_factors(half, fit_no, sums)
    return ids, results


def _partial_sums_dtype(rank: int) -> np.dtype:
    """Return the wire format of a row of sums. Only the last two are computed in float64."""
    n_products = least_squares.row_width(rank) - 2
    return np.dtype(
        [("products", np.float32, (n_products,)), ("totals", np.float64, (2,))]
    )


class _PartialSumsAccumulator:
    """Accumulates partial sums for the other side's heavy ids across a lane's blocks."""

    def __init__(self, half: HalfStep) -> None:
        self.half = half
        self.ids, self.owners = np.empty((2, 0), np.int64)
        self.share = _partial_sums_dtype(half.rank)
        self.parts = [[np.empty(0, self.share[i]) for i in range(2)] for _ in half.fits]

    def push(self, roles: dict, ids: np.ndarray, factors: np.ndarray) -> None:
        """Add a block's partial sums, computed from the `factors` of its local `ids`."""
        if not roles["push"]:
            return
        pushed_ids = _concat_field(roles["push"], "ids")
        is_new = ~np.isin(pushed_ids, self.ids)
        self.ids = np.append(self.ids, pushed_ids[is_new])
        self.owners = np.append(
            self.owners, _concat_field(roles["push"], "targets")[is_new]
        )
        rows = _find_indices(self.ids, pushed_ids)
        source_idx = _find_indices(ids, _concat_field(roles["push from"], "ids"))
        equations = _build_normal_equations(
            self.half, roles["push"], factors, source_idx
        )
        for buffers, sums in zip(self.parts, equations, strict=True):
            if n_new := len(self.ids) - len(buffers[0]):
                buffers[:] = (
                    np.pad(buffer, [(0, n_new), (0, 0)]) for buffer in buffers
                )
            for buffer, increment in zip(buffers, sums, strict=True):
                buffer[rows] = buffer.take(rows, axis=0) + increment

    def close(
        self, heavy_ids: np.ndarray, heavy_factors: np.ndarray
    ) -> Iterator[tuple]:
        """Broadcast local heavy factors to all lanes, and send partial sums to the owning lanes."""
        for target in range(self.half.n_lanes):
            yield target, "factors", heavy_ids, heavy_factors
        if len(self.ids):
            by_owner = np.split(
                stable_argsort(self.owners), np.bincount(self.owners).cumsum()
            )
            for owner, rows in enumerate(by_owner):
                partial_sums = np.empty((len(rows), len(self.parts)), self.share)
                for fit_no, buffers in enumerate(self.parts):
                    for name, buffer in zip(self.share.names, buffers, strict=True):
                        partial_sums[name][:, fit_no] = buffer.take(rows, axis=0)
                yield owner, "sums", self.ids[rows], partial_sums


def _route_factors(
    half: HalfStep, roles: dict, ids: np.ndarray, factors: np.ndarray
) -> Iterator[tuple]:
    """Route the factors of a block's non-heavy ids to the lanes that pull them."""
    routed_idx = _find_indices(ids, _concat_field(roles["route"], "ids"))
    bounds = np.searchsorted(
        _concat_field(roles["route"], "targets"), np.arange(half.n_lanes + 1)
    )
    for target, (start, end) in enumerate(pairwise(bounds)):
        yield target, "factors", ids[routed_idx[start:end]], factors[
            routed_idx[start:end]
        ]


def _build_normal_equations(
    half: HalfStep, stacks: list[dict], vectors: np.ndarray, source_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each fit's (products, totals) for every id in `stacks`, using `vectors[source_idx]`.

    Regularization keeps the products well conditioned, so single precision is enough.
    """
    dim = half.rank + 1
    triu_idx = np.ravel_multi_index(np.triu_indices(dim), (dim, dim))
    padded_vectors = np.zeros((1 + len(source_idx), dim), np.float32)
    for left_out, fit_numbers in groupby(
        range(len(half.fits)), lambda i: half.fits[i][2]
    ):
        slices, totals = zip(
            *(_slice_stack(stack, left_out) for stack in stacks), strict=True
        )
        slices, totals = list(chain(*slices)), np.concatenate(totals)
        scratch = np.empty(
            (2, max(len(sources) for _, sources, *_ in slices), dim), np.float32
        )
        for fit_no in fit_numbers:
            padded_vectors[1:, :-1] = vectors[source_idx, fit_no]
            products = np.empty((len(totals), len(triu_idx)), np.float32)
            offset = 0
            for n_ids, sources, ratings, repeated_idx, weights in slices:
                cells, weighted = scratch[:, : len(sources)]
                padded_vectors.take(sources, axis=0, out=cells, mode="clip")
                cells[:, -1] = ratings
                weighted[:] = cells
                weighted[repeated_idx] *= weights
                gram = weighted.reshape(n_ids, -1, dim).mT @ cells.reshape(
                    n_ids, -1, dim
                )
                products[offset : offset + n_ids] = gram.reshape(n_ids, -1).take(
                    triu_idx, axis=1
                )
                offset += n_ids
            yield products[:, :-1], np.column_stack(
                [products[:, -1] + totals[:, 0], totals[:, 1]]
            )


def _slice_stack(stack: dict, left_out: int) -> tuple[list[tuple], np.ndarray]:
    """Split a stack into slices that fit the CPU cache.

    Also returns each id's within-cell sum of squares and rating count.
    """
    n_ids = len(stack["ids"])
    counts = stack["n_ratings"] * (stack["part"] != left_out)
    # Zero out padding and held-out cells, so only the few cells with multiple ratings need weights.
    is_used = counts > 0
    repeated_idx = np.flatnonzero(stack["n_ratings"] > 1)
    sources = stack["sources"] * is_used
    ratings = stack["rating"] * is_used
    width = len(counts) // n_ids
    weights = counts[repeated_idx, None].astype(np.float32)
    bounds = [
        *range(0, len(counts), width * max(1, _CELLS_PER_CHUNK // width)),
        len(counts),
    ]
    repeated_bounds = np.searchsorted(repeated_idx, bounds).tolist()
    slices = [
        (
            (end - start) // width,
            sources[start:end],
            ratings[start:end],
            repeated_idx[lo:hi] - start,
            weights[lo:hi],
        )
        for (start, end), (lo, hi) in zip(
            pairwise(bounds), pairwise(repeated_bounds), strict=True
        )
    ]
    sum_squares = counts[repeated_idx] * stack["variance"].astype(np.float64)
    totals = np.bincount(repeated_idx // width, sum_squares, n_ids), counts.reshape(
        n_ids, -1
    ).sum(axis=1)
    return slices, np.column_stack(totals)


def unpack_results(n_fits: int, batches: Batches) -> Batches:
    """Decode result messages into one row per fit and id, dropping rows with no ratings."""
    for batch in batches:
        for step, ids, values in zip(batch["step"], batch["ids"], batch["values"]):
            results = np.frombuffer(values.as_buffer()).reshape(len(ids) * n_fits, -1)
            columns = {
                "step": np.full(len(results), step.as_py(), np.int32),
                "fit_no": np.tile(np.arange(n_fits, dtype=np.int32), len(ids)),
                "entity_id": ids.values.to_numpy().repeat(n_fits),
                "n_ratings": results[:, 0].astype(np.int64),
                "squares": results[:, 1].copy(),
                "factors": to_list_array(np.float32(results[:, 2:])),
            }
            yield pa.record_batch(columns).filter(results[:, 0] > 0)


def _group_layout_by_role(layout: pa.Table) -> dict[str, list[dict[str, np.ndarray]]]:
    roles = {role: [] for role in ("route", "pull", "pull from", "push", "push from")}
    for row, role in enumerate(layout["role"].to_pylist()):
        lists = {name: layout[name][row] for name in _LIST_COLUMNS}
        arrays = {
            name: scalar.values.to_numpy()
            for name, scalar in lists.items()
            if scalar.is_valid
        }
        if (rating_codes := layout["rating_no"][row]).is_valid:
            arrays["rating"] = arrays["rating"].take(
                np.frombuffer(rating_codes.as_buffer(), np.uint8)
            )
        for name in _PACKED_COLUMNS if "rating" in arrays else ():
            packed = layout[name][row].as_buffer()
            arrays[name] = np.frombuffer(
                packed, f"i{len(packed) // len(arrays['rating'])}"
            )
        roles[role].append(arrays)
    return roles


def _concat_field(rows: list[dict[str, np.ndarray]], name: str) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(row[name] for row in rows)])


def _find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], lookup_ids)]


def _iter_lanes(rows: Batches) -> Iterator[tuple[int, pa.Table, Iterator[dict]]]:
    """Yield (lane, messages, blocks) for each lane. Rows must be sorted by `lane` and `block`."""
    for lane, lane_batches in groupby(
        _split_batches_by_block(rows), lambda batch: batch["lane"][0].as_py()
    ):
        by_block = groupby(lane_batches, lambda batch: batch["block"][0].as_py())
        blocks = (
            pa.Table.from_batches(list(block_batches)) for _, block_batches in by_block
        )
        messages = next(blocks)["message"]
        inbox = pa.Table.from_struct_array(messages)
        yield lane, inbox[: len(inbox) - messages.null_count], map(
            _group_layout_by_role, blocks
        )


def _split_batches_by_block(rows: Batches) -> Batches:
    last_key = -np.inf
    for batch in filter(len, rows):
        keys = np.int64(batch["lane"].to_numpy()) * 2**32 + batch["block"].to_numpy()
        if (np.diff(keys, prepend=last_key) < 0).any():
            raise RuntimeError(
                "the blocks are out of order; was the cache cleared while training?"
            )
        last_key, splits = keys[-1], np.flatnonzero(np.diff(keys)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *splits.tolist(), len(batch)])
        )


def _filter_by_kind(inbox: pa.Table, kind: str) -> pa.Table:
    return inbox.filter(inbox["kind"].to_numpy() == kind)


def _decode_vectors(
    half: HalfStep, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(
        b"".join(value.as_buffer() for value in messages["values"]), np.float32
    )
    return flatten_lists(messages["ids"]), values.reshape(-1, len(half.fits), half.rank)


def _encode_messages(half: HalfStep, sender: int, messages: Iterable[tuple]) -> Batches:
    for target, kind, ids, values in messages:
        if len(ids):
            row = (target, sender, half.step, kind, ids, values.tobytes())
            yield pa.RecordBatch.from_pylist(
                [dict(zip(MESSAGES_SCHEMA.names, row))], MESSAGES_SCHEMA
            )
