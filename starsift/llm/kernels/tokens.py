"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded only once."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from starsift.llm.kernels.buffers import lengths_to_offsets, byte_view, to_binary
from starsift.llm.kernels.text import hash_bytes, is_space

# A cache entry takes about 40 bytes.
_MAX_CACHED_PIECES = 2**21
_MAX_CACHED_PIECE_LENGTH = 32
# Tokenizer calls have high overhead, so uncached words are batched, each followed by this separator.
_WORD_SEPARATOR = " ~"
_WORDS_PER_CHAIN = 64


class _TokenCache:
    """Cache of text pieces and their token ids, in insertion order and indexed by sorted hash."""

    def __init__(self) -> None:
        self.pieces = self.ids = pa.array([b""], pa.binary())
        self._hashes = np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each piece's row, or -1 on a miss. Bytes are compared to rule out hash collisions."""
        rows = self._rows.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(pc.equal(self.pieces.take(rows), pieces), rows, -1)

    def add(self, pieces: pa.Array, sorted_hashes: np.ndarray, ids: pa.Array) -> None:
        if len(self.pieces) + len(pieces) > _MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent words tend to be cached early.
            n_retained = _MAX_CACHED_PIECES // 2
            is_retained = self._rows < n_retained
            self.pieces, self.ids = self.pieces[:n_retained], self.ids[:n_retained]
            self._hashes, self._rows = (
                self._hashes[is_retained],
                self._rows[is_retained],
            )
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._rows = np.insert(
            self._rows, insert_positions, len(self.pieces) + np.arange(len(pieces))
        )
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, ids])


class Encoder:
    """Encodes whole texts to token ids and appends `end_id` to each."""

    def __init__(self, definition: str, by_word: bool, end_id: int, id_bytes: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word, self._end_id = by_word, end_id
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._memory = _TokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated little-endian token ids of all texts, and the texts' offsets."""
        data, bounds = byte_view(texts)
        is_boundary = (
            _find_token_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary(data, split_offsets).dictionary_encode()
        encoded, piece_bounds = byte_view(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        bounds = (
            piece_bounds[np.searchsorted(split_offsets, bounds)] // self._dtype.itemsize
        )
        ids = np.insert(encoded.view(self._dtype), bounds[1:], self._end_id)
        return ids, bounds + np.arange(len(bounds))

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        data, bounds = byte_view(distinct_pieces)
        hashes = hash_bytes(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        rows = self._memory.find(distinct_pieces.take(order), hashes[order])
        hits, misses = order[rows >= 0], order[rows < 0]
        cached_ids = self._memory.ids.take(rows[rows >= 0])
        new_ids = self._ask(distinct_pieces.take(misses))
        is_cacheable = np.diff(bounds)[misses] <= _MAX_CACHED_PIECE_LENGTH
        self._memory.add(
            distinct_pieces.take(misses[is_cacheable]),
            hashes[misses[is_cacheable]],
            new_ids.filter(is_cacheable),
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _ask(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece with the underlying tokenizer, bypassing the cache."""
        strings = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        separator_ids = self._library_ids(_WORD_SEPARATOR)
        word_rows = (
            row
            for row, string in enumerate(
                strings if self._by_word and len(separator_ids) == 1 else ()
            )
            if string[0] == " " and not string[-1].isspace()
        )
        batched_rows, batched_ids = [], []
        for rows in batched(word_rows, _WORDS_PER_CHAIN):
            joined_ids = self._library_ids(
                "".join([strings[row] + _WORD_SEPARATOR for row in rows])
            )
            if joined_ids.count(separator_ids[0]) == len(rows):
                batched_rows += rows
                batched_ids += joined_ids
        batched_ids = np.array(batched_ids, self._dtype)
        separator_positions = np.flatnonzero(np.isin(batched_ids, separator_ids))
        unbatched_rows = np.delete(np.arange(len(strings)), batched_rows)
        unbatched_ids = [
            np.array(self._library_ids(strings[row]), self._dtype)
            for row in unbatched_rows
        ]
        lengths = [
            *(np.diff(separator_positions, prepend=-1) - 1).tolist(),
            *map(len, unbatched_ids),
        ]
        ids = to_binary(
            np.concatenate(
                [np.delete(batched_ids, separator_positions), *unbatched_ids]
            ),
            lengths_to_offsets(lengths),
        )
        return ids.take(np.argsort([*batched_rows, *unbatched_rows]))

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def get_worker_encoder(settings: Broadcast) -> Encoder:
    """Return this worker's encoder, cached in the broadcast value so it is reused across tasks."""
    worker_state = settings.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(**worker_state)
    return worker_state["encoder"]


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag offsets that no token spans: before a whitespace run, or a word's comma or period."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[:-2]
    current_byte = data[1:-1]
    next_byte = data[2:]
    # Non-ASCII whitespace has one of these as the second-to-last byte of its UTF-8 encoding.
    maybe_unicode_space = (current_byte >= 0x80) & (
        (prev_byte == 0xC2) | (prev_byte == 0x9A) | (prev_byte - np.uint8(0x80) <= 1)
    )
    is_word_end = is_space(next_byte) & (current_byte > 0x20) & ~maybe_unicode_space
    is_letter = (current_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[2:-1] = is_word_end | (
        is_letter & ((next_byte == ord(",")) | (next_byte == ord(".")))
    )
    return is_boundary
