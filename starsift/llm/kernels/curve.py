"""Compute Hilbert curve keys for documents and split their token ids at sequence boundaries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    byte_view,
    owners,
    concat_ranges,
    split_batches,
    to_binary,
)
from starsift.llm.kernels.text import mix64
from starsift.llm.kernels.tokens import get_worker_encoder

CURVE_KEYS_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
PIECES_SCHEMA = (
    "doc_id bigint, copy int, curve_key bigint, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

_N_FEATURES = 1024


def place_documents(
    tokenizer: Broadcast, dimensions: int, seed: int, batches: Batches
) -> Batches:
    """Tokenize documents and compute the Hilbert key of each randomly projected bag of tokens."""
    bits = 62 // dimensions
    projection = np.random.default_rng(seed).standard_normal((_N_FEATURES, dimensions))
    for batch in split_batches(batches, "text", 2**22, max_rows=2048):
        ids, offsets = get_worker_encoder(tokenizer).encode(batch["text"])
        lengths = np.diff(offsets)
        token_to_feature = (mix64(np.arange(int(ids.max()) + 1)) % _N_FEATURES).astype(
            np.int16
        )
        flat_idx = owners(lengths) * _N_FEATURES + token_to_feature[ids]
        counts = np.bincount(flat_idx, minlength=len(batch) * _N_FEATURES).reshape(
            len(batch), -1
        )
        points = np.sqrt(counts / lengths[:, None]) @ projection
        # The vectors have unit length, so the projected coordinates are standard normal; tanh
        # makes them roughly uniform.
        grid = ((np.tanh(0.85 * points) + 1) / 2 * (2**bits - 1)).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(grid, bits),
                "doc_tokens": lengths,
                "ids": to_binary(ids, offsets),
            }
        )


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = grid.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits
    keys = np.zeros(len(grid), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> bit) ^ keys) & 1
    return keys


def cut_pieces(sequence_length: int, id_bytes: int, batches: Batches) -> Batches:
    """Split documents at sequence boundaries, given their `position` in the global token stream."""
    for batch in split_batches(batches, "ids", 2**21):
        position = batch["position"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        first_sequence = position // sequence_length
        n_pieces = (position + doc_tokens - 1) // sequence_length - first_sequence + 1
        row, sequence_id = owners(n_pieces), concat_ranges(first_sequence, n_pieces)
        start = np.maximum(position[row], sequence_id * sequence_length)
        end = np.minimum(
            (position + doc_tokens)[row], (sequence_id + 1) * sequence_length
        )
        ids = byte_view(batch["ids"])[0].view(f"<u{id_bytes}").astype("<u4")
        passthrough_columns = ("doc_id", "copy", "curve_key", "doc_tokens")
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in passthrough_columns},
                "start": start - position[row],
                "length": end - start,
                "sequence_id": sequence_id,
                "offset": start % sequence_length,
                "ids": to_binary(ids, lengths_to_offsets(end - start)),
            }
        )
