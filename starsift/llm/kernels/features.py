"""Hashed n-gram features: lowercased word n-grams, bucketed by CRC-32."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    byte_view,
    concat_ranges,
    split_batches,
    to_binary,
)
from starsift.llm.kernels.checksums import crc32_of_ranges
from starsift.llm.kernels.text import FieldUnits

COUNTS_SCHEMA = "bucket bigint, count bigint"
WEIGHTS_SCHEMA = "doc_id bigint, n_words bigint, n_features bigint, weight bigint"

_SPACE = ord(" ")
# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_SLICE_BYTES = 2**18


class HashedNgramConfig(NamedTuple):
    """Settings for hashing n-grams of 1 to `longest` words into `n_buckets` buckets."""

    longest: int = 2
    n_buckets: int = 10_000


def normalize_words(texts: pa.Array) -> FieldUnits:
    """Normalize texts to words followed by one space each, so any n-gram is a single byte range."""
    data, offsets = byte_view(texts)
    normalized = (
        np.insert(data, offsets[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
    )
    data = np.frombuffer(normalized, np.uint8)
    in_word = data != _SPACE
    is_word_end = ~in_word & np.roll(in_word, 1)
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    data = data[in_word | is_word_end]
    ends = np.flatnonzero(data == _SPACE)
    return FieldUnits(data, word_offsets, np.append(0, ends + 1)[:-1], ends)


def feature_buckets(
    features: HashedNgramConfig, words: FieldUnits
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the bucket of every n-gram and the per-text offsets.

    Each distinct n-gram is hashed only once, and its bucket is reused for all occurrences.
    """
    word_array = to_binary(words.data, np.append(words.starts, len(words.data)))
    word_ids = word_array.dictionary_encode().indices.to_numpy()
    ngram_id_by_start = word_ids.astype(np.int64)
    for n_extra_words in range(features.longest):
        counts = (np.diff(words.bounds) - n_extra_words).clip(0)
        ngram_starts = concat_ranges(words.bounds[:-1], counts)
        if n_extra_words:
            ngram_keys = (
                ngram_id_by_start[ngram_starts] * len(word_ids)
                + word_ids[ngram_starts + n_extra_words]
            )
            ngram_id_by_start[ngram_starts] = (
                pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
            )
        ngram_ids = ngram_id_by_start[ngram_starts]
        distinct_starts = np.empty(ngram_ids.max(initial=-1) + 1, np.int64)
        distinct_starts[ngram_ids] = ngram_starts
        starts, ends = words.byte_ranges(
            distinct_starts, distinct_starts + n_extra_words + 1
        )
        buckets = (
            crc32_of_ranges(words.data, starts, ends - starts) % features.n_buckets
        )
        yield buckets[ngram_ids], lengths_to_offsets(counts)


def count_buckets(features: HashedNgramConfig, batches: Batches) -> Batches:
    """Count the features in each bucket across a whole partition."""
    counts = np.zeros(features.n_buckets, np.int64)
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        for buckets, _ in feature_buckets(features, normalize_words(batch["text"])):
            np.add.at(counts, buckets, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def weigh(features: HashedNgramConfig, gains: np.ndarray, batches: Batches) -> Batches:
    """Weight each text by the mean gain of its features, rounded down, or 0 if it has none."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        words = normalize_words(batch["text"])
        n_features, total_gain = np.zeros((2, len(batch)), np.int64)
        for buckets, offsets in feature_buckets(features, words):
            n_features += np.diff(offsets)
            total_gain += np.diff(lengths_to_offsets(gains[buckets])[offsets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_features": n_features,
                "weight": total_gain // n_features.clip(1),
            }
        )
