"""Compress vectors to one byte per subvector with product quantization (Jégou et al., 2011).

Vectors are split into equal-length subvectors, and each subspace has its own codebook, trained with
Lloyd's algorithm on all rows. The vectors are never shuffled: each iteration is a single scan whose
tasks emit only partial sums per centroid. All arithmetic uses integers, so results don't depend on
the partitioning.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct
from pyspark.sql.types import StructType

from starsift.functions.literals import double
from starsift.llm.corpus import store
from starsift.llm.kernels import codebooks as kernel
from starsift.plans.joins import lookup_join
from starsift.plans.scratch import release
from starsift.sources import files


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`), indexed by subspace, centroid and dimension.

    Their size is bounded by the settings, regardless of the number of rows.
    """

    entries: np.ndarray

    def encode(self, vectors: DataFrame, *keep_cols: str) -> DataFrame:
        """Return each row's `vec_id`, `keep_cols`, `code` and squared quantization `error`."""
        rows = vectors.select("vec_id", *keep_cols, "vector")
        schema = (
            StructType(rows.schema.fields[:-1])
            .add("code", "binary")
            .add("error", "long")
        )
        return rows.mapInArrow(partial(kernel.encode, self.entries), schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's `vec_id` and the integer `vector` reconstructed from its `code`."""
        decode = partial(kernel.decode, self.entries)
        rows = encoded.select(col("vec_id").cast("bigint"), "code")
        return rows.mapInArrow(decode, "vec_id bigint, vector array<bigint>")

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Return the codebooks after one iteration of Lloyd's algorithm.

        Each centroid becomes the floored mean of its assigned subvectors. Unused ones don't change.
        """
        partial_sums = vectors.select("vector").mapInArrow(
            partial(kernel.total_by_entry, self.entries), kernel.TOTALS_SCHEMA
        )
        flat_indices, totals, counts = (
            partial_sums.groupBy("cell").sum("total", "count").toArrow().columns
        )
        entries = self.entries.copy()
        entries.flat[flat_indices.to_numpy()] = totals.to_numpy() // counts.to_numpy()
        return Codebooks(entries)

    def digest(self) -> str:
        """Return the SHA-256 of all components in order, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "shape": self.entries.shape,
            "entries": self.entries.ravel().tolist(),
        }
        files.write_text(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        payload = json.loads(files.read_text(spark, path))
        return cls(np.array(payload["entries"], np.int64).reshape(payload["shape"]))


def quantize_embeddings(
    embeddings: DataFrame, scale: float, *keep_cols: str
) -> DataFrame:
    """Return `vec_id`, `keep_cols` and `floor(embedding * scale)` as `vector` for each valid row."""
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    vector = expr(f"transform(embedding, x -> floor({double(scale)} * double(x)))")
    valid_rows = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_rows.select(
        col("vec_id").cast("bigint"), *keep_cols, vector.alias("vector")
    )


def train_codebooks(
    vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2
) -> Codebooks:
    """Train codebooks, seeding the centroids from the `n_entries` vectors with the smallest ids."""
    if n_parts < 1 or rounds < 0 or not 1 <= n_entries <= kernel.MAX_ENTRIES:
        raise ValueError(
            f"need a part, 1 to {kernel.MAX_ENTRIES} entries, and 0 or more rounds"
        )
    max_dim = vectors.agg(F.max(size("vector"))).first()[0] or 1
    seeds = (
        vectors.orderBy("vec_id", "vector").select("vector").limit(n_entries).toArrow()
    )
    codebooks = Codebooks(
        kernel.split_subvectors(seeds["vector"], n_parts, math.ceil(max_dim / n_parts))
    )
    for _ in range(rounds):
        codebooks = codebooks.refined(vectors)
    return codebooks


def compress_vectors(
    embeddings: DataFrame,
    *keep_cols: str,
    scale: float = 256,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
) -> tuple[Codebooks, DataFrame]:
    """Quantize each `embedding` to steps of 1 / `scale`, train codebooks and materialize the codes.

    The returned DataFrame has `vec_id`, `keep_cols`, the binary `code` and the squared `error`.

    A row is dropped if its id or vector is null, or a component is null or not finite. Vectors,
    including empty ones, are zero-padded to the maximum length, rounded up to a multiple of
    `n_parts`. Ties go to the lower centroid index. Duplicate rows all count toward training and get
    the same code. With fewer than `n_entries` rows there is one centroid per row, and empty input
    produces empty output. Extra columns are ignored. A squared distance that overflows 64 bits
    raises an error.
    """
    vectors = store(quantize_embeddings(embeddings, scale, *keep_cols))
    codebooks = train_codebooks(vectors, n_parts, n_entries, rounds)
    encoded = store(codebooks.encode(vectors, *keep_cols))
    release(vectors)
    return codebooks, encoded


def with_group_error(encoded: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with the total `error` per `group_col` value. Nulls form one group."""
    keyed = encoded.withColumn("_group", struct(group_col))
    totals = store(keyed.groupBy("_group").agg(F.sum("error").alias(output_col)))
    return lookup_join(keyed, totals, "_group").drop("_group")
