"""Sharded n-gram counting and Kneser-Ney estimation over hashed words.

Each word is a 64-bit hash whose lowest bit encodes the fold, so folds share no keys. N-grams are
sharded by the most recent word of their history. For every order above the first, this co-locates
the counts, continuation counts and back-off weights in one shard, which also stores the unigram
counts of its words.

A word's probability is its unigram probability, stored in its own shard, times a factor stored in
the preceding word's shard. Each shard sums the logarithms of its own terms per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    is_run_start,
    owners,
    concat_ranges,
    iter_row_groups,
    split_batches,
)
from starsift.llm.kernels.text import mix64, words_of

COUNTS_SCHEMA = "shard int, words binary, grams binary, counts binary"
CONTINUATIONS_SCHEMA = "shard int, word bigint, count bigint"
LOOKUP_REQUESTS_SCHEMA = (
    "tile int, block bigint, words binary, grams binary, counts binary"
)
LOOKUP_RESPONSES_SCHEMA = "block bigint, is_roster boolean, content binary"
SHARDS_SCHEMA = f"{COUNTS_SCHEMA}, tallies array<bigint>"
SCORES_SCHEMA = (
    "doc_id bigint, lang string, digest bigint, n_words bigint, repetition double, "
    "n_unknown bigint, log_probability double"
)

N_FOLDS = 2
# Special tokens: BOUNDARY marks the start and end of a text; STUTTER replaces a repeated word.
BOUNDARY, STUTTER = 0, N_FOLDS
# Out-of-vocabulary words are scored under a uniform distribution over this many words.
ASSUMED_VOCAB_SIZE = 10**7
# Discounts are estimated from the number of n-grams that occur 1 to 4 times (counts of counts).
# Two extra entries hold the number that occur more often and the sum of all counts.
N_TALLIED_COUNTS = 4
N_TALLIES = N_TALLIED_COUNTS + 2
# Sentinel block ids for the rows that carry a tile's model counts.
NGRAMS_ROW, UNIGRAMS_ROW = -2, -1

_BLOCK_BYTES = 2**22


class NgramLayout(NamedTuple):
    """The n-gram order and the number of shards the n-grams are partitioned into."""

    order: int
    n_shards: int


class SmoothingParams(NamedTuple):
    """Per-fold discounts (by order and count), unigram count totals, and probability floors."""

    discounts: np.ndarray
    totals: np.ndarray
    floors: np.ndarray


def word_keys(texts: pa.Array, folds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word keys of all texts, each text ending in BOUNDARY, and the per-text offsets.

    From its third consecutive occurrence, a word is treated as unknown. Otherwise, repeated words
    would score as fluent text.
    """
    words = words_of(texts)
    hashes = words.hashes().view(np.int64)
    is_repeat = ~(is_run_start(hashes) | is_run_start(owners(np.diff(words.bounds))))
    keys = np.where(is_repeat & np.roll(is_repeat, 1), STUTTER, hashes & -N_FOLDS)
    bounds = words.bounds + np.arange(len(words.bounds))
    return (
        np.insert(keys, words.bounds[1:], BOUNDARY) + np.repeat(folds, np.diff(bounds)),
        bounds,
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and each input key's index into them."""
    encoded = pa.array(keys.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(keys.shape)


def _partition_by_shard(
    layout: NgramLayout, keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each non-empty shard's id, vocabulary, n-grams, and n-gram positions in `keys`.

    An n-gram is a column of vocabulary indices: its history, most recent word first, followed by
    the predicted word. This dictionary encoding shuffles each word hash only once per packed row.
    """
    history_columns = [np.roll(keys, lag) for lag in range(1, layout.order)]
    boundary = BOUNDARY + keys % N_FOLDS
    past_boundary = np.zeros(len(keys), bool)
    for history_word in history_columns:
        past_boundary |= history_word & -N_FOLDS == BOUNDARY
        history_word[past_boundary] = boundary[past_boundary]
    shard_ids = (history_columns[0] % layout.n_shards).astype(np.uint16)
    order = np.argsort(shard_ids, kind="stable")
    for shard, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(shard_ids)))
    ):
        if end > start:
            positions = order[start:end]
            yield shard, *_factorize_keys(
                np.stack([column[positions] for column in (*history_columns, keys)])
            ), positions


def _aggregate_ngram_counts(
    grams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams and sum the counts of duplicates. `counts` defaults to 1 per n-gram."""
    keys = grams[0].astype(np.int64)
    radix = int(grams.max()) + 1
    for column in grams[1:]:
        if keys.max() >= 2**62 // radix:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    counts = np.ones(len(keys), np.int64) if counts is None else counts[order]
    return grams[:, order[run_starts]], np.add.reduceat(counts, run_starts)


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, entropy-coding each significant byte plane separately."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    stream = zstandard.ZstdCompressor(1).compressobj(width * values.size)
    value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    planes = np.ascontiguousarray(value_bytes[:, :width].T).reshape(
        -1, values.shape[-1]
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [stream.compress(plane) + stream.flush(flush_mode) for plane in planes]
    return b"".join([bytes([width]), *chunks, stream.flush()])


def _decompress_integers(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_idx for byte_idx, plane in enumerate(planes)
    )


def _encode_counts_row(
    shard: int, words: np.ndarray, grams: np.ndarray, counts: np.ndarray
) -> dict:
    """Pack sorted n-grams, delta-encoding each word whose prefix matches the previous n-gram's."""
    deltas = np.diff(grams, prepend=0)
    restarts = np.logical_or.accumulate(deltas[:-1] != 0)
    deltas[1:][restarts] = grams[1:][restarts]
    return {
        "shard": pa.array([shard], pa.int32()),
        "words": [words.tobytes()],
        "grams": [_compress_integers(deltas)],
        "counts": [_compress_integers(counts)],
    }


def _decode_lookup_request(
    layout: NgramLayout, row: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grams = _decompress_integers(row["grams"]).reshape(layout.order, -1)
    return (
        np.frombuffer(row["words"], np.int64),
        grams,
        _decompress_integers(row["counts"]),
    )


def _decode_counts_row(
    layout: NgramLayout, row: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, deltas, counts = _decode_lookup_request(layout, row)
    grams = np.empty(deltas.shape, np.int32)
    restarts = np.zeros(len(counts), bool)
    for column, delta in zip(grams, deltas):
        sums = np.cumsum(delta)
        column[:] = sums - np.maximum.accumulate((sums - delta) * restarts)
        restarts |= delta != 0
    return words, grams, counts


def count_ngrams(layout: NgramLayout, batches: Batches) -> Batches:
    """Count the n-grams in each block of documents, keyed by each document's own fold."""
    for batch in split_batches(batches, "text", _BLOCK_BYTES):
        keys, _ = word_keys(batch["text"], batch["fold"].to_numpy())
        yield pa.concat_batches(
            [
                pa.record_batch(
                    _encode_counts_row(shard, words, *_aggregate_ngram_counts(grams))
                )
                for shard, words, grams, _ in _partition_by_shard(layout, keys)
            ]
        )


def merge_counts(layout: NgramLayout, partial_counts: pa.Table) -> pa.Table:
    """Merge a shard's partial counts, sort its vocabulary, and add smoothing stats for n >= 2."""
    vocabs, grams, counts = zip(
        *(_decode_counts_row(layout, row) for row in partial_counts.to_pylist())
    )
    words, index_maps = np.unique(np.concatenate(vocabs), return_inverse=True)
    index_maps = np.split(
        index_maps.astype(np.int32), np.cumsum([len(vocab) for vocab in vocabs])
    )
    grams = np.hstack(
        [index_map[local_grams] for index_map, local_grams in zip(index_maps, grams)]
    )
    grams, counts = _aggregate_ngram_counts(grams, np.concatenate(counts))
    stats = sum(
        _compute_smoothing_stats(layout, len(level), words[level[0]], level_counts)
        for level, level_counts in _levels(grams, counts)
    )
    row = _encode_counts_row(partial_counts["shard"][0].as_py(), words, grams, counts)
    return pa.table({**row, "tallies": [stats]})


def count_continuations(layout: NgramLayout, batches: Batches) -> Batches:
    """Count the distinct words that precede each word within each shard."""
    for (row,) in iter_row_groups(batches, "shard"):
        words, grams, _ = _decode_counts_row(layout, row)
        counts = np.bincount(
            _aggregate_ngram_counts(grams[[0, -1]])[0][1], minlength=len(words)
        )
        shard = np.full(len(words), row["shard"], np.int32)
        yield pa.record_batch({"shard": shard, "word": words, "count": counts})


def pack_unigrams(layout: NgramLayout, rows: pa.Table) -> pa.Table:
    """Pack a shard's unigram counts in word order, with smoothing stats for the words it owns."""
    rows = rows.sort_by("word")
    words = rows["word"].to_numpy()
    counts = rows["count"].to_numpy()
    is_owned = words % layout.n_shards == rows["shard"][0].as_py()
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "words": pa.nulls(1, pa.binary()),
            "grams": pa.nulls(1, pa.binary()),
            "counts": [_compress_integers(counts)],
            "tallies": [
                _compute_smoothing_stats(layout, 1, words[is_owned], counts[is_owned])
            ],
        }
    )


def _compute_smoothing_stats(
    layout: NgramLayout, n: int, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return one shard's contribution to the global smoothing statistics for order `n`."""
    stats = np.zeros((N_FOLDS, layout.order, N_TALLIES), np.int64)
    for fold in range(N_FOLDS):
        fold_counts = counts[words % N_FOLDS == fold]
        stats[fold, n - 1, :-1] = np.bincount(
            fold_counts.clip(max=N_TALLIES - 1), None, N_TALLIES
        )[1:]
        stats[fold, n - 1, -1] = fold_counts.sum()
    return stats.ravel()


def _levels(
    grams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-grams and counts per order from bigrams up. Lower orders use continuation counts."""
    levels = [(grams, counts)]
    while len(levels[0][0]) > 2:
        levels.insert(0, _aggregate_ngram_counts(np.delete(levels[0][0], -2, axis=0)))
    return levels


class _ShardModel:
    """Kneser-Ney estimates for one shard. History keys extend the next shorter history's index."""

    def __init__(
        self,
        layout: NgramLayout,
        smoothing: SmoothingParams,
        ngrams_row: dict,
        unigrams_row: dict,
    ):
        self._words, grams, counts = _decode_counts_row(layout, ngrams_row)
        fold = self._words % N_FOLDS
        level_counts = _decompress_integers(unigrams_row["counts"])
        discounted = (
            level_counts - smoothing.discounts[fold, 0, np.minimum(level_counts, 3)]
        )
        self._unigrams = discounted / smoothing.totals[fold]
        self._levels = []
        for level, level_counts in _levels(grams, counts):
            discount = smoothing.discounts[
                fold[level[0]], len(level) - 1, np.minimum(level_counts, 3)
            ]
            history = np.zeros(len(level_counts), np.int64)
            for (histories, *_), history_word in zip(self._levels, level):
                history = _find_indices(
                    histories, self._extended(history, history_word)
                )
            history = self._extended(history, level[-2])
            is_new_history = is_run_start(history)
            run_starts = np.flatnonzero(is_new_history)
            history_idx = np.cumsum(is_new_history) - 1
            totals = np.add.reduceat(level_counts, run_starts)
            backoff_weights = np.add.reduceat(discount, run_starts) / totals
            keys = self._extended(history_idx, level[-1])
            discounted = (level_counts - discount) / totals[history_idx]
            self._levels.append(
                (history[run_starts], backoff_weights, keys, discounted)
            )

    def _extended(self, history: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Combine two indices into a composite key. If either is -1, it matches no valid key."""
        return history * (len(self._words) + 1) + word

    def estimate(
        self, words: np.ndarray, grams: np.ndarray, floors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the words in this shard, their unigram probabilities, and n-gram ones."""
        word_idx = _find_indices(self._words, words)
        unigram_probs = floors + np.where(word_idx < 0, 0.0, self._unigrams[word_idx])
        probs = unigram_probs[grams[-1]]
        history = np.zeros_like(grams[0])
        grams = word_idx[grams]
        # An n-gram can only be present if its lower-order suffix is.
        gram_idx = grams[-1]
        for (histories, backoff_weights, keys, discounted), history_word in zip(
            self._levels, grams
        ):
            history = _find_indices(
                histories,
                self._extended(history, history_word),
                (history | history_word) >= 0,
            )
            gram_idx = _find_indices(
                keys, self._extended(history, grams[-1]), (history | gram_idx) >= 0
            )
            probs *= np.where(history < 0, 1.0, backoff_weights[history])
            probs += np.where(gram_idx < 0, 0.0, discounted[gram_idx])
        return word_idx >= 0, unigram_probs, probs


def _find_indices(
    keys: np.ndarray, queries: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Return each query's index in sorted `keys`, or -1. Sorts the queries for cache locality."""
    rows = np.arange(len(queries)) if mask is None else np.flatnonzero(mask)
    # np.sort is much faster than np.argsort, so pack the row indices into the low bits.
    row_bits = len(queries).bit_length()
    spare_bits = 63 - int(abs(queries).max()).bit_length()
    rows = (
        np.sort(queries[rows] << spare_bits >> row_bits << row_bits | rows)
        & 2**row_bits - 1
    )
    indices = np.full(len(queries), -1)
    queries = queries[rows]
    positions = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    indices[rows] = np.where(keys[positions] == queries, positions, -1)
    return indices


def shard_loads(n_shards: int, batches: Batches) -> Batches:
    """Count the n-gram lookups that the documents would send to each shard."""
    loads = np.zeros(n_shards, np.int64)
    for batch in split_batches(batches, "text"):
        keys, _ = word_keys(batch["text"], batch["fold"].to_numpy())
        loads += np.bincount(keys % n_shards, minlength=n_shards)
    yield pa.record_batch({"shard": np.arange(n_shards), "load": loads})


def ask_shards(
    layout: NgramLayout, first_tiles: list[int], batches: Batches
) -> Batches:
    """Build lookup requests that route each block's n-grams to one tile of their shard.

    N-grams are keyed by the fold that scores the document. A request's `counts` holds its number
    of n-grams per document in the block. Document metadata is sent as an extra request without
    n-grams.
    """
    partition_id = TaskContext.get().partitionId()
    payload_fields = dict.fromkeys(("words", "grams", "counts"), pa.binary())
    schema = pa.schema({"tile": pa.int32(), "block": pa.int64(), **payload_fields})
    for batch_idx, batch in enumerate(split_batches(batches, "text", _BLOCK_BYTES)):
        block = partition_id << 32 | batch_idx
        salt = partition_id * 31 + batch_idx
        keys, bounds = word_keys(batch["text"], batch["fold"].to_numpy())
        doc_metadata = _serialize_doc_metadata(
            batch,
            np.diff(bounds) - 1,
            _mean_ngram_frequency(layout.order, keys, bounds),
        )
        requests = [(salt % first_tiles[-1], block, None, None, doc_metadata)]
        for shard, words, grams, positions in _partition_by_shard(layout, keys):
            tile = first_tiles[shard] + salt % (
                first_tiles[shard + 1] - first_tiles[shard]
            )
            counts = np.diff(np.searchsorted(positions, bounds))
            requests.append(
                (
                    tile,
                    block,
                    words.tobytes(),
                    _compress_integers(grams),
                    _compress_integers(counts),
                )
            )
        yield pa.record_batch(list(zip(*requests)), schema)


def _mean_ngram_frequency(
    order: int, keys: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the mean number of occurrences per distinct n-gram in each document."""
    positions = concat_ranges(0, np.diff(bounds))
    hashes = mix64(keys)
    for lag in range(1, order):
        hashes = mix64(
            hashes ^ (np.roll(keys, lag) * (positions >= lag)).view(np.uint64)
        )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    return np.diff(bounds) / np.add.reduceat(
        is_run_start(hashes) | (positions == 0), bounds[:-1]
    )


def _serialize_doc_metadata(
    batch: pa.RecordBatch, n_words: np.ndarray, repetition: np.ndarray
) -> bytes:
    metadata = batch.select(["doc_id", "lang", "digest"]).append_column(
        "n_words", pa.array(n_words)
    )
    metadata = metadata.append_column("repetition", pa.array(repetition))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, metadata.schema) as stream:
        stream.write_batch(metadata)
    return sink.getvalue().to_pybytes()


def answer_parcels(
    layout: NgramLayout, smoothing: SmoothingParams, batches: Batches
) -> Batches:
    """Join lookup requests to their tile's model counts and return per-document partial sums.

    Within each tile, the count rows must precede the requests.
    """
    for tile_rows in iter_row_groups(batches, "tile"):
        model = None
        for row in tile_rows:
            if row["block"] == NGRAMS_ROW:
                model = _ShardModel(layout, smoothing, row, next(tile_rows))
                continue
            is_metadata = row["grams"] is None
            content = (
                row["counts"]
                if is_metadata
                else _score_lookup_request(layout, smoothing, model, row)
            )
            yield pa.record_batch(
                {
                    "block": [row["block"]],
                    "is_roster": [is_metadata],
                    "content": [content],
                }
            )


def _score_lookup_request(
    layout: NgramLayout,
    smoothing: SmoothingParams,
    model: _ShardModel | None,
    request: dict,
) -> bytes:
    """Serialize a shard's partial log probabilities, then its unknown-word counts, per document.

    A predicted word missing from the shard never follows any of the shard's histories. Its factor
    reduces to their back-off weights, so the placeholder unigram probability cancels out.
    """
    words, grams, counts = _decode_lookup_request(layout, request)
    unigram_probs = smoothing.floors[words % N_FOLDS]
    if model is None:
        is_known = np.zeros(len(words), bool)
        ngram_probs = unigram_probs[grams[-1]]
    else:
        is_known, unigram_probs, ngram_probs = model.estimate(
            words, grams, unigram_probs
        )
    prev_word = grams[0]
    doc_idx = owners(counts)
    tokens = words & -N_FOLDS
    adjusted_probs = np.where(
        is_known & (tokens == STUTTER),
        unigram_probs / ASSUMED_VOCAB_SIZE,
        unigram_probs,
    )
    log_probs = np.bincount(
        doc_idx,
        np.log(adjusted_probs[prev_word] * ngram_probs / unigram_probs[grams[-1]]),
        len(counts),
    )
    is_unknown = (tokens == STUTTER) | ~(is_known | (tokens == BOUNDARY))
    n_unknown = np.bincount(doc_idx[is_unknown[prev_word]], minlength=len(counts))
    return log_probs.astype("<f4").tobytes() + _compress_integers(n_unknown)


def total_answers(block: pa.Table) -> pa.Table:
    """Sum the lookup responses from all shards for one block of documents."""
    *responses, doc_metadata = block.sort_by("is_roster")["content"].to_pylist()
    docs = pa.ipc.open_stream(doc_metadata).read_all()
    partial_sums = np.sort(
        [np.frombuffer(response, "<f4", len(docs)) for response in responses], axis=0
    )
    n_unknown = pa.array(
        sum(
            _decompress_integers(response[partial_sums[0].nbytes :])
            for response in responses
        )
    )
    log_probs = pa.array(partial_sums.sum(axis=0, dtype=np.float64))
    return docs.append_column("n_unknown", n_unknown).append_column(
        "log_probability", log_probs
    )
