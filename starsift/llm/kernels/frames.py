"""Read and write shard files of token ids, with one zstandard frame per document."""

from __future__ import annotations

import uuid
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext

from starsift.kernels.arrays import Batches
from starsift.llm.kernels.buffers import (
    lengths_to_offsets,
    is_run_start,
    iter_row_slices,
    split_batches,
    to_binary,
)
from starsift.llm.kernels.tokens import get_worker_encoder

FRAME_INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard int, file string, offset bigint, "
    "n_bytes bigint"
)
DECODED_TOKENS_SCHEMA = "doc_id bigint, start bigint, ids binary"

_TOKENS_PER_READ = 2**20


def serialize_ids(tokenizer: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 2**22):
        yield pa.record_batch(
            {"ids": to_binary(*get_worker_encoder(tokenizer).encode(batch["text"]))}
        )


def write_shard(
    tokenizer: Broadcast,
    dictionary: bytes,
    level: int,
    folder_uri: str,
    batches: Batches,
) -> Batches:
    """Write a partition's documents to one shard file and yield its index rows.

    `start` is the zero-based token offset within the shard. Each task attempt writes to a unique
    file, so a failed or straggling attempt can't corrupt another attempt's output.
    """
    chunks = split_batches(batches, "text", 2**22)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )
    file_system, folder = FileSystem.from_uri(folder_uri)
    n_tokens = 0
    with file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None
    ) as file:
        for batch in chain([first_chunk], chunks):
            ids, token_offsets = get_worker_encoder(tokenizer).encode(batch["text"])
            frames = [
                compressor.compress(ids[a:b])
                for a, b in pairwise(token_offsets.tolist())
            ]
            frame_sizes = np.array([len(frame) for frame in frames])
            index = {
                "doc_id": batch["doc_id"],
                "start": n_tokens + token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "shard": np.full(len(batch), shard, np.int32),
                "file": pa.repeat(file_name, len(batch)),
                "offset": file.tell() + lengths_to_offsets(frame_sizes)[:-1],
                "n_bytes": frame_sizes,
            }
            file.write(b"".join(frames))
            n_tokens += len(ids)
            yield pa.record_batch(index)


def read_frames(
    dictionary: bytes, id_bytes: int, folder_uri: str, batches: Batches
) -> Batches:
    """Read the documents referenced by index rows, coalescing adjacent frames into one read."""
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    file_system, folder = FileSystem.from_uri(folder_uri)
    for batch in batches:
        for row_slice in iter_row_slices(
            lengths_to_offsets(batch["n_tokens"].to_numpy()), _TOKENS_PER_READ
        ):
            index = batch[row_slice]
            file_offsets = index["offset"].to_numpy()
            byte_offsets = lengths_to_offsets(index["n_bytes"].to_numpy())
            is_read_start = is_run_start(index["shard"].to_numpy()) | is_run_start(
                file_offsets - byte_offsets[:-1]
            )
            documents = []
            for start, end in pairwise([*np.flatnonzero(is_read_start), len(index)]):
                frame_offsets = (
                    byte_offsets[start : end + 1] - byte_offsets[start]
                ).tolist()
                with file_system.open_input_file(
                    f"{folder}/{index['file'][start]}"
                ) as file:
                    frames = file.read_at(frame_offsets[-1], file_offsets[start])
                documents += [
                    decompressor.decompress(frames[a:b])
                    for a, b in pairwise(frame_offsets)
                ]
            ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype("<u4")
            lengths = np.array([len(document) // id_bytes for document in documents])
            yield index.select(["doc_id", "start"]).append_column(
                "ids", to_binary(ids, lengths_to_offsets(lengths))
            )


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
