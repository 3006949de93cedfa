"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return full input rows, including any extra columns. Every stage drops rows with a
null ID and returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, crc32, expr, length, max_by, struct, to_json

from starsift.llm.corpus import read_corpus, store
from starsift.llm.exact_dedup import find_exact_copies
from starsift.llm.jaccard_join import find_near_copies
from starsift.llm.mixing import mix_sources
from starsift.llm.packing import pack_by_similarity
from starsift.llm.quality import classify_quality
from starsift.llm.queries import SOURCE_WEIGHTS, byte_tokenizer
from starsift.llm.selection import filter_by_ids, replicate_rows
from starsift.plans.scratch import release
from starsift.sources.output import OutputFolder

MAX_EPOCHS = 3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the perplexity classifier, including null and empty texts.

    Texts are scored without truncation, thresholds are inclusive, and null languages form one
    group. Duplicate rows get the same result, and all rows with an ID are kept if any one passes.
    """
    classified_df = classify_quality(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_by_ids(docs, classified_df.filter("keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID.

    Texts are compared without truncation, and nulls are treated as empty. Among rows with the same
    ID, identical or not, only the one with the longest text is kept.
    """
    return _deduplicate_by_doc_id(docs, find_exact_copies(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates.

    Texts are shingled without truncation, and the similarity threshold is inclusive. Null texts and
    texts with no words are all kept. Among rows with the same ID, identical or not, only the one
    with the longest text is kept.
    """
    return _deduplicate_by_doc_id(docs, find_near_copies(docs), "doc_id = class_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each row 0 to 3 times with its original ID.

    Texts are counted and sampled without truncation. Null and empty texts count as zero words, and
    null sources form one group. Ties in the seeded sampling are broken by smallest ID. Input rows
    with the same ID all use the minimum copy count among them.
    """
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)
    copy_counts_df = mixed_df.groupBy("doc_id").agg(F.min("copies").alias("copies"))
    return replicate_rows(docs, copy_counts_df, MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences; return segments with IDs.

    A long text spans multiple sequences, and a null or empty text yields only its end token. Ties
    in the similarity ordering are broken by smallest ID.
    """
    return pack_by_similarity(docs, byte_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, each reading the previous Parquet output.

    If `out_dir` is set, each output is saved there under its stage name, and an interrupted run
    resumes after the last completed stage. Otherwise, each is released once the next is written.
    """
    docs = read_corpus(spark, sf_dir)
    if out_dir is not None:
        output = OutputFolder(spark, out_dir)
        output.claim(
            "corpus", documents=docs, labels=read_corpus(spark, sf_dir, "labels")
        )
        for name, stage in STAGES:
            docs = output.table(name, partial(stage, spark, docs, sf_dir))
        return docs
    for _, stage in STAGES:
        previous_df = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs


def _deduplicate_by_doc_id(
    docs: DataFrame, dedup_df: DataFrame, keep_expr: str
) -> DataFrame:
    by_id_df = dedup_df.groupBy("doc_id").agg(
        expr(f"any({keep_expr}) AS stays"), count("*").alias("n")
    )
    retained_ids_df = store(by_id_df.filter("stays"))
    filtered_df = filter_by_ids(docs, retained_ids_df)
    if retained_ids_df.filter("n > 1").isEmpty():
        return filtered_df
    sort_key = struct(length("text"), to_json(struct("*")))
    longest_row = max_by(struct("*"), sort_key).alias("row")
    return filtered_df.groupBy("doc_id").agg(longest_row).select("row.*")
