"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's bag of tokens is hashed into a vector, randomly projected to a few dimensions, and
mapped to an index on a Hilbert curve. Points that are close on the curve are also close in space,
so a range sort on that key groups related documents without pairwise comparisons. The token ids
are then concatenated in curve order and split into sequences.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from starsift.llm.corpus import store, select_texts
from starsift.llm.kernels import curve
from starsift.llm.tokenizing import TokenizerSpec
from starsift.plans.ordering import with_running_total


def pack_by_similarity(
    docs: DataFrame,
    tokenizer: TokenizerSpec,
    sequence_length: int = 1024,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences 0, 1, ... Only the last can be incomplete.

    A piece is `length` tokens of a document, beginning at `start` and placed at `offset` in
    `sequence_id`. It also has `doc_id`, `copy`, `curve_key`, `doc_tokens`, and the token `ids` as
    little-endian unsigned 32-bit integers. The result does not depend on input partitioning.

    Null or empty text yields only the end token, and a long text spans multiple sequences. Ties on
    the curve are broken by the smaller id. Rows that share an id, e.g. after mixing, get a
    zero-based `copy` number, and each number is packed in a separate pass over the curve to keep
    duplicates apart. Rows with a null id and extra columns are ignored. Empty input produces empty
    output.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions from 2 to 16"
        )
    curve_key_fn = partial(
        curve.place_documents, tokenizer.broadcast(docs.sparkSession), dimensions, seed
    )
    keyed_docs = select_texts(docs).mapInArrow(curve_key_fn, curve.CURVE_KEYS_SCHEMA)
    keyed_docs = store(
        keyed_docs.withColumn("row", monotonically_increasing_id()), "zstd"
    )

    # Sort only the narrow key columns, then join the token ids to the resulting positions.
    copy_window = Window.partitionBy("doc_id").orderBy("curve_key", "doc_tokens", "row")
    keys = keyed_docs.drop("ids").withColumn("copy", row_number().over(copy_window) - 1)
    end_offsets = with_running_total(
        keys, ["copy", "curve_key", "doc_id"], col("doc_tokens"), "end"
    )
    positions = store(
        end_offsets.selectExpr("row", "copy", "end - doc_tokens AS position")
    )
    split_fn = partial(curve.cut_pieces, sequence_length, tokenizer.id_bytes)
    return keyed_docs.join(positions, "row").mapInArrow(split_fn, curve.PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per training sequence.

    Returns `sequence_id`, `n_tokens`, the pieces' `doc_ids` and `offsets` (for attention masks),
    and the token `ids`. A short sequence is padded, unless its length is a power of two.
    """
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {sequence_length} - n_tokens))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)),"
            f" if(bit_count(n_tokens) = 1, X'', {padding})) AS ids",
        )
    )
