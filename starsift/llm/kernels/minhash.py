"""Word shingling, MinHash labels, and exact Jaccard similarity within tiles of documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.kernels.arrays import Batches, flatten_lists, list_lengths
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    byte_view,
    is_run_start,
    owners,
    concat_ranges,
    split_batches,
    to_binary,
)
from starsift.llm.kernels.text import mix64, words_of

SIGNATURES_SCHEMA = "doc_id bigint, set_digest binary, n_shingles bigint, labels binary"
MATCHES_SCHEMA = "doc_id bigint, label binary, matched int"
# A bundle holds the concatenated shingle sets of a batch of documents.
BUNDLES_SCHEMA = "doc_ids binary, sizes binary, shingles binary"
SHINGLE_BUCKETS_SCHEMA = "bundle bigint, bucket bigint, shingles binary, counts binary"
RAREST_SHINGLES_SCHEMA = "doc_id bigint, node bigint"
LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"

DIGIT_BYTES = 2

_SHINGLES_PER_PASS = 512
# Shingles in more sets than this are counted by matrix product; the rest by enumerating pairs.
_COMMON_SHINGLE_THRESHOLD = 16
_COLUMNS_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct shingle hashes of each text.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = words_of(texts)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    hashes = words.hash_ranges(
        starts, starts + np.repeat(np.minimum(n_words, width), counts)
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles = np.sort(hashes[start:end])
        yield shingles[is_run_start(shingles)]


def sign(width: int, n_trees: int, depth: int, seed: int, batches: Batches) -> Batches:
    """Compute one label per document and tree: the tree index, then `depth` MinHash digits."""
    multipliers = mix64(np.arange(n_trees * depth) + (seed << 32)).astype(np.uint32) | 1
    for batch in split_batches(batches, "text", max_rows=4096):
        signatures = np.full((len(batch), n_trees * depth), 2**32 - 1, np.uint32)
        digests, sizes = [], []
        for signature, shingles in zip(signatures, shingle_sets(batch["text"], width)):
            digests.append(hashlib.sha256(shingles).digest()[:16])
            sizes.append(len(shingles))
            column = shingles.astype(np.uint32)[:, None]
            for offset in range(0, len(shingles), _SHINGLES_PER_PASS):
                permuted = column[offset : offset + _SHINGLES_PER_PASS] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        labels = np.empty((len(batch), n_trees, 1 + depth), f">u{DIGIT_BYTES}")
        labels[:, :, 0] = np.arange(n_trees)
        labels[:, :, 1:] = mix64(signatures).reshape(len(batch), n_trees, depth)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "set_digest": pa.array(digests, pa.binary()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "labels": to_binary(
                    labels.ravel(), np.arange(len(batch) + 1) * labels[0].size
                ),
            }
        )


def match_prefixes(shortest: int, batches: Batches) -> Batches:
    """Keep sorted labels that share a prefix of at least `shortest` digits with an adjacent label.

    Sorted labels are the leaves of a trie, so a label's longest common prefix is always with an
    adjacent label. The first and last rows of a batch are missing a neighbour and are always kept.
    """
    for batch in filter(len, batches):
        digits = (
            byte_view(batch["label"])[0].view(f"u{DIGIT_BYTES}").reshape(len(batch), -1)
        )
        lcp = (
            np.logical_and.accumulate(digits[1:] == digits[:-1], axis=1).sum(axis=1) - 1
        )
        matched = np.maximum(np.append(0, lcp), np.append(lcp, 0)).astype(np.int32)
        keep = matched >= shortest
        keep[[0, -1]] = True
        yield batch.append_column("matched", pa.array(matched)).filter(keep)


def bundle_shingles(width: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 2**22):
        sets = list(shingle_sets(batch["text"], width))
        arrays = (
            batch["doc_id"].to_numpy(),
            np.array(list(map(len, sets))),
            np.concatenate(sets),
        )
        columns = [[array.tobytes()] for array in arrays]
        yield pa.record_batch(columns, ["doc_ids", "sizes", "shingles"])


def deal_shingles(n_buckets: int, bundles: Batches) -> Batches:
    """Count each distinct shingle in a bundle and partition the counts by hash bucket."""
    for bundle in split_batches(bundles, "shingles", max_rows=1):
        shingles, counts = np.unique(
            _decode_int64(bundle["shingles"]), return_counts=True
        )
        order = np.argsort(shingles % n_buckets)
        buckets, lengths = np.unique(shingles % n_buckets, return_counts=True)
        yield pa.record_batch(
            {
                "bundle": pa.repeat(bundle["bundle"][0], len(buckets)),
                "bucket": buckets,
                "shingles": to_binary(shingles[order], lengths_to_offsets(lengths)),
                "counts": to_binary(counts[order], lengths_to_offsets(lengths)),
            }
        )


def total_shingles(parcels: pa.Table) -> pa.Table:
    """Compute a bucket's document frequencies and keep shingles found in multiple documents."""
    _, inverse = np.unique(
        shingles := _decode_int64(parcels["shingles"]), return_inverse=True
    )
    doc_freqs = np.bincount(inverse, _decode_int64(parcels["counts"])).astype(np.int64)[
        inverse
    ]
    offsets = lengths_to_offsets(doc_freqs > 1)[
        byte_view(parcels["counts"].combine_chunks())[1] // 8
    ]
    packed = (
        to_binary(values[doc_freqs > 1], offsets) for values in (shingles, doc_freqs)
    )
    return pa.table(
        [parcels["bundle"], parcels["bucket"], *packed], parcels.column_names
    )


def rarest_shingles(threshold: float, bundle: pa.Table, parcels: pa.Table) -> pa.Table:
    """Apply prefix filtering to each document's shared shingles, ordered rarest first.

    Drops the longest suffix of frequent shingles that is too small to reach `threshold` by itself.
    """
    shared = _decode_int64(parcels["shingles"])
    doc_freqs = _decode_int64(parcels["counts"])
    by_frequency = shared[np.lexsort((shared, doc_freqs))]
    sizes = _decode_int64(bundle["sizes"])
    rank = (
        pc.index_in(_decode_int64(bundle["shingles"]), pa.array(by_frequency))
        .fill_null(-1)
        .to_numpy()
    )
    doc_idx = owners(sizes)[rank >= 0]
    rank = rank[rank >= 0]
    rank = rank[np.lexsort((rank, doc_idx))]
    n_remaining = np.searchsorted(doc_idx, doc_idx, "right") - np.arange(len(doc_idx))
    in_prefix = n_remaining / sizes[doc_idx] >= threshold
    doc_ids = _decode_int64(bundle["doc_ids"])[doc_idx[in_prefix]]
    return pa.table({"doc_id": doc_ids, "node": by_frequency[rank[in_prefix]]})


def _decode_int64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


class _Candidate(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    doc_id: int
    copies: int
    groups: np.ndarray
    shingles: np.ndarray


def verify_tiles(width: int, threshold: float, batches: Batches) -> Batches:
    """Return each document's link count and its connected component's minimum id, per tile.

    A tile is a candidate group and a pair of its blocks. Input must be sorted by tile, then by id.
    """
    tiles = groupby(_iter_candidates(width, batches), attrgetter("tile"))
    tile_links = (
        _link_similar_documents(threshold, tile, list(candidates))
        for tile, candidates in tiles
    )
    for chunk in batched(tile_links, 512):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), ["doc_id", "root", "n_links"]
        )


def _iter_candidates(width: int, batches: Batches) -> Iterator[_Candidate]:
    for batch in split_batches(batches, "text"):
        names = ("group", "low", "high", "block", "doc_id", "copies")
        group, low, high, *columns = (batch[name].to_numpy().tolist() for name in names)
        groups = np.split(
            flatten_lists(batch["groups"]), np.cumsum(list_lengths(batch["groups"]))
        )
        shingles = shingle_sets(batch["text"], width)
        yield from map(_Candidate, zip(group, low, high), *columns, groups, shingles)


def _link_similar_documents(
    threshold: float, tile: tuple[int, int, int], candidates: list[_Candidate]
) -> np.ndarray:
    group, low, high = tile
    _, *columns, groups, shingles = zip(*candidates)
    block, doc_id, copies = map(np.array, columns)
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    overlaps = intersection_sizes(shingles)
    adjacency = overlaps / np.maximum(1, sizes[:, None] + sizes - overlaps) >= threshold
    adjacency &= (
        (block[:, None] != block) if low != high else (doc_id[:, None] != doc_id)
    )
    # Count a pair only in the first group that contains both documents.
    if any(doc_groups[0] < group for doc_groups in groups):
        adjacency &= (
            intersection_sizes(
                [doc_groups[doc_groups < group] for doc_groups in groups]
            )
            == 0
        )

    root = np.arange(len(candidates), dtype=np.int32)
    while not np.array_equal(
        root, min_root := np.where(adjacency, root, root[:, None]).min(axis=1)
    ):
        root = min_root[min_root]
    n_links = adjacency @ copies
    return np.stack([doc_id, doc_id[root], n_links])[:, n_links > 0]


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal values are unspecified."""
    n_sets, elements = len(sets), np.concatenate(sets)
    order = np.argsort(elements)
    set_idx = owners([len(values) for values in sets])[order]
    run_starts = np.flatnonzero(is_run_start(elements[order]))
    freqs = np.diff(run_starts, append=len(elements))

    is_rare = (freqs > 1) & (freqs <= _COMMON_SHINGLE_THRESHOLD)
    left = concat_ranges(run_starts[is_rare], freqs[is_rare])
    n_after = np.repeat((run_starts + freqs)[is_rare], freqs[is_rare]) - left - 1
    pair_idx = (
        np.repeat(set_idx[left] * n_sets, n_after)
        + set_idx[concat_ranges(left + 1, n_after)]
    )
    overlaps = np.bincount(pair_idx, minlength=n_sets**2).reshape(n_sets, n_sets)
    overlaps = overlaps + overlaps.T

    common = np.flatnonzero(freqs > _COMMON_SHINGLE_THRESHOLD)
    for offset in range(0, len(common), _COLUMNS_PER_PRODUCT):
        chunk = common[offset : offset + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_idx[concat_ranges(run_starts[chunk], freqs[chunk])],
            owners(freqs[chunk]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
