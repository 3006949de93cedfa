"""Queries that run each text operator on a full table of a data directory, with standard settings.

Texts and token ids are reported as digests. The operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lit, lower, regexp_replace, sha2, trim

from starsift.llm.corpus import WHITESPACE_PATTERN, read_corpus
from starsift.llm.exact_dedup import find_exact_copies
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.jaccard_join import find_near_copies
from starsift.llm.line_dedup import remove_repeated_chunks
from starsift.llm.mixing import cyclic_weights, mix_sources
from starsift.llm.packing import pack_by_similarity
from starsift.llm.quality import classify_quality
from starsift.llm.resampling import importance_resample
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.suffix_dedup import remove_repeated_bytes
from starsift.llm.token_store import write_token_store
from starsift.llm.tokenizing import TokenizerSpec
from starsift.llm.vector_codes import compress_vectors, with_group_error
from starsift.llm.vector_search import top_inner_products
from starsift.plans.scratch import scratch_path

SOURCE_WEIGHTS = cyclic_weights((1, 2, 3))


def word_tokenizer() -> TokenizerSpec:
    return TokenizerSpec.from_file("word_bpe_49k.json", end_id=1)


def byte_tokenizer() -> TokenizerSpec:
    return TokenizerSpec.from_file("byte_bpe_50k.json", end_id=0)


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace the `ids` column with its checksum, `ids_crc32`."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    docs = read_corpus(spark, data_dir)
    token_store = write_token_store(
        docs, out_dir or scratch_path(spark), word_tokenizer()
    )
    return with_ids_checksum(
        token_store.read().selectExpr(
            "doc_id", "start", "length(ids) div 4 AS n_tokens", "ids"
        )
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic weights 1, 2, 3 and a three-epoch cap."""
    mixed = mix_sources(read_corpus(spark, data_dir), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document pieces packed into 1,024-token sequences, with similar documents adjacent."""
    return describe_pieces(
        pack_by_similarity(read_corpus(spark, data_dir), byte_tokenizer())
    )


def describe_pieces(pieces: DataFrame) -> DataFrame:
    return with_ids_checksum(pieces).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate 20-word passages."""
    normalized_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity on five-word shingles."""
    return find_near_copies(read_corpus(spark, data_dir))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate line chunks removed."""
    return remove_repeated_chunks(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate 100-byte substrings."""
    return remove_repeated_bytes(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products for each vector whose id is a multiple of 50.

    Vector components are quantized in steps of 1/256.
    """
    quantize_expr = "if(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = read_corpus(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS vector"
    )
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, vectors, k=5, skip_own=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a trigram model of trusted text, and a keep flag."""
    return classify_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page, without the site template and other boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's product quantization code, with the error per vector and per label.

    Uses 16 codebooks of 64 centroids each.
    """
    codebooks, encoded = compress_vectors(
        read_corpus(spark, data_dir, "embeddings"), "label"
    )
    return with_group_error(encoded, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if in the 25% sample."""
    docs, target = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, target).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
