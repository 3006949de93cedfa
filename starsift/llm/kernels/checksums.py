"""Vectorized CRC-32 over many byte strings.

Strings of equal length are stacked as the rows of a matrix, so each column updates the CRC
registers of all rows with a single table lookup.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starsift.kernels.arrays import stable_argsort
from starsift.llm.kernels.buffers import is_run_start

# The reflected generator polynomial of CRC-32, as used by zlib and Ethernet.
_POLYNOMIAL = np.uint32(0xEDB88320)
_MAX_COLUMNS = 64


def _build_crc_table() -> np.ndarray:
    registers = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * _POLYNOMIAL
    return registers


_CRC_TABLE = _build_crc_table()


def crc32_of_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the CRC-32 of each given byte range of `data`."""
    checksums = np.zeros(len(starts), np.uint32)
    if len(starts):
        order = stable_argsort(lengths)
        for rows in np.split(order, np.flatnonzero(is_run_start(lengths[order]))[1:]):
            matrix = sliding_window_view(data, lengths[rows[0]])[starts[rows]]
            checksums[rows] = crc32_of_rows(matrix)
    return checksums


def crc32_of_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each row of a byte matrix."""
    if matrix.shape[1] > _MAX_COLUMNS:
        return ~_update_crc_folded(matrix)
    return ~_update_crc(np.full(len(matrix), 0xFFFFFFFF, np.uint32), matrix)


def _update_crc(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _update_crc_folded(matrix: np.ndarray) -> np.ndarray:
    """Compute the CRC registers of wide rows in chunks, so even a 1 MB word takes few iterations.

    This relies on CRC linearity: leading zeros leave a zero register unchanged, an all-ones
    initial register is equivalent to inverting the first four bytes, and two chunks are combined
    by advancing the first one's register over zero bytes and XORing it with the second's.
    """
    n_rows, length = matrix.shape
    padding = (1 << (length - 1).bit_length()) - length
    padded = np.pad(matrix, ((0, 0), (padding, 0)))
    padded[:, padding : padding + 4] ^= 0xFF
    chunks = padded.reshape(-1, _MAX_COLUMNS)
    registers = _update_crc(np.zeros(len(chunks), np.uint32), chunks).reshape(
        n_rows, -1
    )

    single_bytes = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    shift_tables = _update_crc(single_bytes, np.zeros((1, _MAX_COLUMNS), np.uint8))
    while registers.shape[1] > 1:
        registers = (
            _advance_over_zeros(shift_tables, registers[:, ::2]) ^ registers[:, 1::2]
        )
        shift_tables = _advance_over_zeros(shift_tables, shift_tables)
    return registers[:, 0]


def _advance_over_zeros(shift_tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Advance registers over a run of zero bytes, using one lookup table per register byte."""
    terms = [
        table[registers >> 8 * byte_idx & 0xFF]
        for byte_idx, table in enumerate(shift_tables)
    ]
    return np.bitwise_xor.reduce(terms)
