"""Recompression (Jeż, 2016): locally consistent parsing of word sequences.

Each round replaces every run of one symbol with a new symbol, then does the same for every pair of
a "left" and a "right" symbol. Sides are reassigned each round. A new symbol's name is the hash of
its children, so all tasks derive the same names without sharing a dictionary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.kernels.buffers import is_run_start, to_binary
from starsift.llm.kernels.text import GOLDEN_GAMMA, FieldUnits, hash_sequences, mix64


class Symbols(NamedTuple):
    """Parse symbols in columnar form. Symbol i covers the word range [`start[i]`, `end[i]`).

    Its context, the range [`low[i]`, `high[i]`), includes every word read to form it. Any
    occurrence of that context produces the same symbol.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: np.ndarray) -> Symbols:
        return Symbols(*(column.take(rows) for column in self))


def parse(words: np.ndarray, rounds: int) -> Symbols:
    """Return the symbols of all parse levels. The first and last word hashes must be padding."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    all_symbols = [level]
    for round_idx in range(rounds):
        level, runs = _compress_runs(level, words)
        all_symbols.append(level.take(runs))
        level, pairs = _compress_pairs(level, round_idx)
        all_symbols.append(level.take(pairs))
    return Symbols(*map(np.concatenate, zip(*all_symbols)))


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    first = np.flatnonzero(is_run_start(level.name))
    merged, last = _merge_symbols(level, first)
    runs = np.flatnonzero(last > first)
    merged.name[runs] = mix64(merged.name[runs] + mix64(last[runs] - first[runs]))
    # One adjacent word usually shows where a run ends. Otherwise, add the neighbour's full context.
    np.minimum(merged.low, merged.start - 1, out=merged.low)
    np.maximum(merged.high, merged.end + 1, out=merged.high)
    same_last_word = words.take(merged.start - 1, mode="clip") == words.take(
        merged.end - 1
    )
    same_first_word = words.take(merged.end, mode="clip") == words.take(merged.start)
    _extend_context(merged, np.flatnonzero(same_last_word), level, first - 1)
    _extend_context(merged, np.flatnonzero(same_first_word), level, last + 1)
    return merged, runs


def _compress_pairs(level: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    is_left = (level.name & np.uint64(1 << round_idx)) != 0
    first = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
    merged, last = _merge_symbols(level, first)
    pairs = np.flatnonzero(last > first)
    merged.name[pairs] = mix64(
        merged.name[pairs] * GOLDEN_GAMMA + level.name[last[pairs]]
    )
    # An unpaired symbol depends on the neighbour it failed to pair with, so add that context.
    _extend_context(
        merged, np.flatnonzero(last == first), level, first - 1 + 2 * is_left[first]
    )
    return merged, pairs


def _merge_symbols(level: Symbols, first: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge the symbol groups that start at `first`. Also return each group's last index."""
    last = np.append(first[1:], len(level.name)) - 1
    low = np.minimum.reduceat(level.low, first)
    high = np.maximum.reduceat(level.high, first)
    return (
        Symbols(level.name[first], level.start[first], level.end[last], low, high),
        last,
    )


def _extend_context(
    symbols: Symbols, rows: np.ndarray, prev_level: Symbols, neighbours: np.ndarray
) -> None:
    neighbour_idx = neighbours[rows].clip(0, len(prev_level.name) - 1)
    symbols.low[rows] = np.minimum(symbols.low[rows], prev_level.low[neighbour_idx])
    symbols.high[rows] = np.maximum(symbols.high[rows], prev_level.high[neighbour_idx])


def interior_anchors(words: FieldUnits, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window at the highest-scoring symbol whose context lies entirely inside it.

    Scoring favours high-level symbols whose context is long enough to be rare but no longer, so
    that many consecutive windows share an anchor. Single words are the fallback, which guarantees
    an anchor for every window. The anchor key combines the hashes of the symbol and its context.
    """
    padded = np.pad(words.hashes(), 1)
    symbols = parse(padded, rounds=length.bit_length())
    context_len = symbols.high - symbols.low
    is_eligible = (
        (context_len <= length) & (symbols.low > 0) & (symbols.high < len(padded))
    )
    priority = np.minimum(context_len, max(1, 2 * length // 5)) + np.minimum(
        symbols.end - symbols.start, max(1, length // 5)
    )
    # Bit fields, high to low: priority, context length (shorter wins), name hash bits, symbol index.
    score = (
        priority.astype(np.int64) << 53 | (length - context_len).astype(np.int64) << 43
    )
    score |= (symbols.name >> 53).astype(np.int64) << 32 | np.arange(len(context_len))

    # After iteration `width`, best_score[i] is the top score of contexts within [i, i + width).
    context_len = np.where(is_eligible, context_len, 0).astype(np.uint16)
    best_score = np.zeros(len(padded) - 1, np.int64)
    for width in range(1, length + 1):
        best_score = np.maximum(best_score[:-1], best_score[1:])
        rows = np.flatnonzero(context_len == width)
        np.maximum.at(best_score, symbols.low[rows] - 1, score[rows])
    run_starts = np.flatnonzero(is_run_start(best_score))
    anchors = symbols.take(best_score[run_starts] & 0xFFFFFFFF)
    return run_starts, anchors.name ^ hash_sequences(padded, anchors.low, anchors.high)


def equal_word_windows(
    words: FieldUnits, starts: np.ndarray, length: int
) -> np.ndarray:
    """Assign window ids that are equal if and only if the windows have the same word sequence."""
    words_and_separators = to_binary(
        words.data, np.column_stack([words.starts, words.ends]).ravel()
    )
    tokens = words_and_separators.take(np.arange(0, len(words_and_separators), 2))
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    windows = sliding_window_view(token_ids, length)[starts]
    window_keys = to_binary(windows.ravel(), np.arange(len(starts) + 1) * length)
    return window_keys.dictionary_encode().indices.cast(pa.int64()).to_numpy()
