"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from starsift.llm.kernels.buffers import has_equal_neighbour, is_run_start
from starsift.llm.kernels.text import (
    GOLDEN_GAMMA,
    ByteUnits,
    sliding_8byte_view,
    hash_bytes,
)

# A minimum difference cover modulo 64: every residue is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_IS_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of residues, a shift less than PERIOD that moves both to sampled positions.
_SHIFT = (_IS_SAMPLED_AFTER_SHIFT[:, None] & _IS_SAMPLED_AFTER_SHIFT[None]).argmax(
    axis=2
)


def sorted_buckets(
    data: np.ndarray, starts: np.ndarray, bucket_size: int = 2**15
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the suffixes of `data` at `starts`, one bucket at a time.

    Each comparison reads at most `PERIOD` bytes. Remaining ties are broken by shifting both
    suffixes to sampled positions and comparing their precomputed ranks. Apart from those ranks,
    only one bucket is processed at a time, however repetitive the text is.
    """
    prefixes = sliding_8byte_view(data, ">u8", PERIOD)
    ranks = _rank_sampled_suffixes(prefixes, len(data), bucket_size)
    for bucket, tie_ids in _sort_by_period(prefixes, starts, bucket_size):
        yield _break_ties(bucket, tie_ids, ranks)


def _sort_by_period(
    prefixes: np.ndarray, starts: np.ndarray, bucket_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield buckets of suffixes sorted by their first `PERIOD` bytes, with tie group ids."""
    keys = prefixes[starts].astype(np.uint64)
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    splitters = np.unique(np.searchsorted(keys, keys[::bucket_size]))
    for low, high in pairwise([*splitters, len(keys)]):
        bucket = starts[low:high]
        is_group_start = is_run_start(keys[low:high])
        for depth in range(8, PERIOD, 8):
            key = prefixes[bucket + depth].astype(np.uint64)
            inversions = np.flatnonzero((key[1:] < key[:-1]) & ~is_group_start[1:])
            if len(inversions):
                tie_ids = np.cumsum(is_group_start)
                is_unsorted = np.zeros(tie_ids[-1] + 1, bool)
                is_unsorted[tie_ids[inversions]] = True
                rows = np.flatnonzero(is_unsorted[tie_ids])
                sorted_rows = rows[np.lexsort((key[rows], tie_ids[rows]))]
                bucket[rows], key[rows] = bucket[sorted_rows], key[sorted_rows]
            is_group_start |= is_run_start(key)
        yield bucket, np.cumsum(is_group_start)


def _sample_indices(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & PERIOD - 1]
    )


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start(values))


def _rank_sampled_suffixes(
    prefixes: np.ndarray, n_bytes: int, bucket_size: int
) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling.

    Positions past the end of the data rank lowest, in descending order of position.
    """
    positions = np.add.outer(
        np.arange(0, n_bytes + 2 * PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    ranks = n_bytes - 1 - positions
    n_ranked = 0
    tied_samples = [np.empty(0, np.int64)]
    for bucket, tie_ids in _sort_by_period(
        prefixes, positions[positions < n_bytes], bucket_size
    ):
        sample_idx = _sample_indices(bucket)
        ranks[sample_idx] = n_ranked + _run_start_indices(tie_ids)
        tied_samples.append(sample_idx[has_equal_neighbour(tie_ids)])
        n_ranked += len(bucket)
    sample_idx = np.concatenate(tied_samples)
    step = len(DIFFERENCE_COVER)
    while len(sample_idx):
        next_ranks = np.where(
            sample_idx + step < n_ranked,
            ranks.take(sample_idx + step, mode="clip"),
            -1 - sample_idx,
        )
        keys = ranks[sample_idx] * 2 * n_ranked + next_ranks
        order = np.argsort(keys)
        sample_idx, keys = sample_idx[order], keys[order]
        ranks[sample_idx] += _run_start_indices(keys) - _run_start_indices(
            ranks[sample_idx]
        )
        sample_idx = sample_idx[has_equal_neighbour(keys)]
        step = 2 * step
    return ranks


def _break_ties(
    bucket: np.ndarray, tie_ids: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Quicksort all groups of tied suffixes at once, using two rank lookups per comparison."""
    rows = np.arange(len(bucket))
    rng = np.random.default_rng(0)
    while (is_tied := has_equal_neighbour(tie_ids)).any():
        rows = rows[is_tied]
        is_group_start = is_run_start(tie_ids[is_tied])
        suffixes = bucket[rows]
        group = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)
        pivot_idx = group_starts + rng.integers(2**31) % np.diff(
            group_starts, append=len(rows)
        )
        pivots = suffixes[pivot_idx][group]
        shift = _SHIFT[suffixes & PERIOD - 1, pivots & PERIOD - 1]
        rank_diff = (
            ranks[_sample_indices(suffixes + shift)]
            - ranks[_sample_indices(pivots + shift)]
        )
        tie_ids = 3 * group + np.sign(rank_diff)
        order = np.argsort(tie_ids, kind="stable")
        bucket[rows], tie_ids = suffixes[order], tie_ids[order]
    return bucket


def equal_byte_windows(text: ByteUnits, starts: np.ndarray, length: int) -> np.ndarray:
    """Assign the same id to identical byte windows, which are adjacent in the suffix array."""
    suffix_array = np.concatenate(list(sorted_buckets(text.data, starts)))
    prefixes = sliding_8byte_view(text.data)
    is_group_start = np.zeros(len(starts), bool)
    for depth in range(0, length, 8):
        is_group_start |= is_run_start(
            prefixes[suffix_array + depth] << 8 * max(0, depth + 8 - length)
        )
    window_ids = np.empty(len(text.data), np.int64)
    window_ids[suffix_array] = np.cumsum(is_group_start) - 1
    return window_ids[starts]


def minimizer_anchors(text: ByteUnits, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window at its minimizer (Roberts et al., 2004).

    The minimizer is the k-mer, one third of the window long, whose leading bytes hash lowest.
    """
    kmer_size = max(1, length // 3)
    n_kmers = len(text.data) - kmer_size + 1
    kmers_per_window = length - kmer_size + 1
    minimizers = sliding_8byte_view(text.data)[:n_kmers] << 8 * max(0, 8 - kmer_size)
    minimizers *= GOLDEN_GAMMA
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(n_kmers, dtype=np.uint64)
    n_covered = 1
    while n_covered < kmers_per_window:
        step = min(n_covered, kmers_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    run_starts = np.flatnonzero(is_run_start(minimizers))
    positions = (minimizers[run_starts] & 0xFFFFFFFF).astype(np.int64)
    return run_starts, hash_bytes(text.data, positions, positions + kmer_size)
