"""Byte, word and line views of texts, and 64-bit hashing of ranges within them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starsift.llm.kernels.buffers import lengths_to_offsets, byte_view, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_8byte_view(
    data: np.ndarray, dtype: str = "<u8", padding: int = 1
) -> np.ndarray:
    """Read the 8 bytes at each offset as one integer, zero-padded to `padding` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 7, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each of the given ranges of `data`."""
    chunks = sliding_8byte_view(data)
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_rows = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_rows] - 1) // 8
    row = np.repeat(long_rows, n_tail_chunks)
    offset = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[row] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[row] - offset, 8)]
    )
    tail_chunks = mix64(tail_chunks + offset.astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_rows] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash short ranges of a sequence of hashes with a polynomial rolling hash."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


@dataclass(frozen=True)
class ByteUnits:
    """Concatenated texts with bytes as units. Indices are global; text i starts at `bounds[i]`."""

    data: np.ndarray
    bounds: np.ndarray

    def byte_ranges(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return start, end

    def byte_offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return unit_indices

    def hash_ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return hash_bytes(self.data, start, end)

    def excerpt(self, start: int, end: int) -> ByteUnits:
        return ByteUnits(self.data[start:end], np.array([0, end - start]))


@dataclass(frozen=True)
class FieldUnits:
    """Like `ByteUnits`, but the units are separator-delimited fields."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def byte_ranges(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[start], self.ends[end - 1]

    def byte_offsets(self, unit_indices: np.ndarray) -> np.ndarray:
        return np.append(self.starts, len(self.data))[unit_indices]

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def hash_ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return hash_sequences(self.hashes(), start, end)

    def excerpt(self, start: int, end: int) -> FieldUnits:
        byte_start, byte_end = self.byte_ranges(start, end)
        starts = self.starts[start:end] - byte_start
        ends = self.ends[start:end] - byte_start
        return FieldUnits(
            self.data[byte_start:byte_end], np.array([0, end - start]), starts, ends
        )


Units = ByteUnits | FieldUnits


def bytes_of(texts: pa.Array) -> ByteUnits:
    return ByteUnits(*byte_view(texts))


def words_of(texts: pa.Array) -> FieldUnits:
    data, bounds = byte_view(texts)
    return _split_fields(data, bounds, is_space(data))


def lines_of(texts: pa.Array) -> FieldUnits:
    """Split texts into non-empty lines. Both LF and CR terminate a line."""
    data, bounds = byte_view(texts)
    return _split_fields(data, bounds, (data == 0x0A) | (data == 0x0D))


def _split_fields(
    data: np.ndarray, text_bounds: np.ndarray, is_separator: np.ndarray
) -> FieldUnits:
    after_separator = np.append(True, is_separator)
    before_separator = np.append(is_separator, True)
    after_separator[text_bounds] = before_separator[text_bounds] = True
    starts = np.flatnonzero(after_separator[:-1] & ~is_separator)
    ends = np.flatnonzero(before_separator[1:] & ~is_separator) + 1
    return FieldUnits(data, np.searchsorted(starts, text_bounds), starts, ends)
