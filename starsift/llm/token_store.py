"""On-disk token id storage, compressed per document with a shared zstandard dictionary.

A store is a directory containing:

- `shard-*.zst`: one zstandard frame of little-endian ids per document, sorted by `doc_id`.
- `dictionary.zdict`: the shared dictionary, which lets short documents compress well individually.
- `index/`: Parquet rows with each document's file, byte offset and size, and its `start` offset in
  the global token stream. Fetching a document takes one seek and one small read.
- `manifest.json`: the id width, totals, and SHA-256 checksums of the dictionary and the tokenizer.
  It is written last, so its presence marks the store as complete.

Executors access the shards through PyArrow, so the directory must be on a file system that PyArrow
also supports: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from starsift.functions.hashing import hash_bucket_sql
from starsift.functions.literals import format_in_list
from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import frames
from starsift.llm.tokenizing import TokenizerSpec
from starsift.plans.scratch import release
from starsift.plans.sizing import core_count
from starsift.sources import files

# Longer documents compress well on their own, so they are excluded from dictionary training.
_SHORT_TEXT_BYTES = 8192
# Minimums that zstandard requires to train a dictionary.
_MIN_SAMPLES = 7
_MIN_DICTIONARY_BYTES = 256
_TOKENS_PER_READ_TASK = 2**26


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str
    manifest: dict
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open a complete store and verify the dictionary checksum against the manifest."""
        manifest = json.loads(files.read_text(spark, f"{path}/manifest.json"))
        dictionary = files.read_bytes(spark, f"{path}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary in {path} doesn't match its manifest")
        return cls(spark, path, manifest, dictionary)

    def index(self) -> DataFrame:
        return self.spark.read.schema(frames.FRAME_INDEX_SCHEMA).parquet(
            f"{self.path}/index"
        )

    def read(self, where: str | Column = "true") -> DataFrame:
        """Return `doc_id`, `start` and `ids` for the documents whose index rows match `where`.

        `ids` holds little-endian unsigned 32-bit integers. Only matching documents are read.
        """
        min_tasks = math.ceil(self.manifest["n_tokens"] / _TOKENS_PER_READ_TASK)
        uri = files.to_uri(self.spark, self.path)
        read_frames = partial(
            frames.read_frames, self.dictionary, self.manifest["id_bytes"], uri
        )
        return (
            self.index()
            .filter(where)
            .repartitionByRange(max(min_tasks, core_count(self.spark)), "start")
            .sortWithinPartitions("start")
            .mapInArrow(read_frames, frames.DECODED_TOKENS_SCHEMA)
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerSpec,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 2000,
    level: int = 3,
) -> TokenStore:
    """Tokenize the full text of each document in `docs` and write a new store at `path`.

    The dictionary is trained on the token ids of at most `sample_documents` short documents,
    sampled by a hash of `doc_id`. If the sample is too small to train on, the dictionary is empty.

    A null or empty text is stored as just the end id. Each text is one frame, regardless of length.
    Rows with duplicate ids are all stored, ordered by text; rows with a null id and extra columns
    are ignored. Empty input produces an empty store. A failed task may leave an orphaned file,
    which the index does not reference.
    """
    spark = docs.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    texts = select_texts(docs)
    tokenizer_bc = tokenizer.broadcast(spark)
    dictionary = _train_dictionary(
        texts, tokenizer_bc, dictionary_bytes, sample_documents, level
    )
    files.write_bytes(spark, f"{path}/dictionary.zdict", dictionary)

    write_shard = partial(
        frames.write_shard, tokenizer_bc, dictionary, level, files.to_uri(spark, path)
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    frame_index = store(sorted_texts.mapInArrow(write_shard, frames.FRAME_INDEX_SCHEMA))
    token_counts = dict(frame_index.groupBy("shard").sum("n_tokens").collect())
    n_shards = max(token_counts, default=0) + 1
    shard_offsets = list(
        accumulate((token_counts.get(shard, 0) for shard in range(n_shards)), initial=0)
    )
    global_start = expr(f"start + array({format_in_list(shard_offsets)})[shard]")
    frame_index.withColumn("start", global_start).write.parquet(f"{path}/index")
    release(frame_index)

    manifest = {
        "id_bytes": tokenizer.id_bytes,
        "end_id": tokenizer.end_id,
        "n_tokens": shard_offsets[-1],
        "n_shards": len(token_counts),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer.definition.encode()).hexdigest(),
    }
    files.write_text(spark, f"{path}/manifest.json", json.dumps(manifest, indent=2))
    return TokenStore.open(spark, path)


def _train_dictionary(
    texts: DataFrame,
    tokenizer: Broadcast,
    dictionary_bytes: int,
    n_samples: int,
    level: int,
) -> bytes:
    n_buckets = max(1, math.ceil(texts.count() / n_samples))
    sample = (
        texts.filter(
            f"{hash_bucket_sql('doc_id', n_buckets)} = 0 AND octet_length(text) <= {_SHORT_TEXT_BYTES}"
        )
        .orderBy(xxhash64("doc_id"))
        .limit(n_samples)
        .repartition(core_count(texts.sparkSession))
        .mapInArrow(partial(frames.serialize_ids, tokenizer), "ids binary")
    )
    serialized = sorted(bytes(row.ids) for row in sample.collect())
    dictionary_bytes = min(dictionary_bytes, sum(map(len, serialized)) // 10)
    if len(serialized) < _MIN_SAMPLES or dictionary_bytes < _MIN_DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        dictionary_bytes, serialized, k=64, d=6, level=level
    ).as_bytes()
