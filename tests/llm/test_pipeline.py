"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from starsift.llm import quality
from starsift.llm.corpus import read_corpus
from starsift.llm.queries import byte_tokenizer
from starsift.llm.selection import replicate_rows
from starsift.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    make_edge_case_corpus,
)
from tests.support import to_multiset, to_sorted_pandas

NAMES, FUNCTIONS = zip(*corpus_pipeline.STAGES, strict=True)


def test_each_stage_consumes_previous_stage_output(spark, tiny_dir, output):
    packed = to_sorted_pandas(corpus_pipeline.run(spark, tiny_dir, output.path))
    docs = to_sorted_pandas(read_corpus(spark, tiny_dir))
    filtered, exact_deduped, near_deduped, mixed = (
        to_sorted_pandas(output.read(name)) for name in NAMES[:-1]
    )
    assert (
        to_multiset(docs)
        > to_multiset(filtered)
        > to_multiset(exact_deduped)
        > to_multiset(near_deduped)
    )

    labels = to_sorted_pandas(read_corpus(spark, tiny_dir, "labels"))
    assert (labels.doc_id.isin(filtered.doc_id) == (labels.quality == 1)).mean() > 0.97
    normalized_texts = [
        [b"".join(brute_force.words(text)) for text in pdf.text]
        for pdf in (filtered, exact_deduped)
    ]
    assert sorted(set(normalized_texts[0])) == sorted(normalized_texts[1])
    classes = brute_force.find_near_duplicates(
        list(zip(exact_deduped.doc_id, exact_deduped.text, strict=True))
    )
    assert sorted(near_deduped.doc_id) == sorted(
        {class_id for class_id, _ in classes.values()}
    )
    assert set(to_multiset(mixed)) < set(to_multiset(near_deduped))
    assert 1 < max(to_multiset(mixed).values()) <= 3

    tokenizer, n_tokens = byte_tokenizer(), Counter()
    for doc_id, text in zip(mixed.doc_id, mixed.text, strict=True):
        n_tokens[doc_id] += len(brute_force.encode_text(tokenizer, text))
    assert packed.groupby("doc_id").length.sum().to_dict() == n_tokens

    output_paths = sorted(Path(output.path).rglob("*"))
    assert to_multiset(
        corpus_pipeline.run(spark, tiny_dir, output.path)
    ) == to_multiset(packed)
    assert sorted(Path(output.path).rglob("*")) == output_paths
    assert to_multiset(corpus_pipeline.run(spark, tiny_dir)) == to_multiset(packed)


@pytest.mark.parametrize("stage", FUNCTIONS[:-1], ids=NAMES[:-1])
def test_stages_preserve_schema_and_row_values_on_edge_cases(spark, tiny_dir, stage):
    duplicate_row = (-1000, "a row that is there twice")
    docs_df = make_edge_case_documents_df(
        spark, [*make_edge_case_corpus(), duplicate_row, duplicate_row]
    )
    result_df = stage(spark, docs_df, tiny_dir)
    assert result_df.dtypes == docs_df.dtypes
    result_pdf = to_sorted_pandas(result_df)
    assert set(to_multiset(result_pdf)) < set(to_multiset(docs_df))
    assert result_pdf.doc_id.notna().all()
    if stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert (result_pdf.doc_id == duplicate_row[0]).sum() == 1


def test_packing_preserves_token_counts_on_edge_cases(spark, tiny_dir):
    rows = [*make_edge_case_corpus(), *make_edge_case_corpus()[:5]]
    tokenizer = byte_tokenizer()
    n_tokens = Counter()
    for doc_id, text in rows:
        n_tokens[doc_id] += len(brute_force.encode_text(tokenizer, text))
    packed = to_sorted_pandas(
        corpus_pipeline.pack(spark, make_edge_case_documents_df(spark, rows), tiny_dir)
    )
    assert packed.groupby("doc_id").length.sum().to_dict() == n_tokens


@pytest.mark.parametrize("stage", FUNCTIONS[1:3], ids=NAMES[1:3])
def test_deduplication_keeps_longest_text_per_id(spark, tiny_dir, stage):
    rows = [(1, "short"), (1, "the longest"), (1, None), (2, "tie b"), (2, "tie a")]
    result_df = stage(spark, make_edge_case_documents_df(spark, rows), tiny_dir).select(
        "doc_id", "text"
    )
    assert sorted(result_df.collect()) == [(1, "the longest"), (2, "tie b")]


@pytest.mark.parametrize("stage", FUNCTIONS, ids=NAMES)
def test_empty_input_returns_empty_output(spark, tiny_dir, stage):
    assert stage(spark, make_documents_df(spark, []), tiny_dir).collect() == []


@pytest.mark.parametrize("most", [1, 3, 5])
def test_replicates_rows_by_copy_count(spark, most, small_or_large):
    ids = [-(2**63), *range(-70, 70), 2**63 - 1]
    copies = {
        doc_id: position % (most + 1)
        for position, doc_id in enumerate(ids, 1)
        if position % 7
    }
    copies_df = create_small_dataframe(
        spark, copies.items(), "doc_id bigint, copies int"
    )
    replicated_df = replicate_rows(
        make_edge_case_documents_df(spark, [(doc_id, "text") for doc_id in ids]),
        copies_df,
        most,
    )
    assert Counter(to_sorted_pandas(replicated_df).doc_id) == Counter(copies)


def test_quality_stage_trains_on_all_trusted_texts(spark, tmp_path, monkeypatch):
    def raise_with_row_count(trusted_df, _order):
        raise InterruptedError(f"{trusted_df.count()} texts")

    monkeypatch.setattr(quality, "train_kneser_ney", raise_with_row_count)
    ids_df = spark.range(201_000).withColumnRenamed("id", "doc_id")
    ids_df.selectExpr("*", "1 AS quality", "0 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = ids_df.selectExpr("*", "'words' AS text", "'xx' AS lang")
    with pytest.raises(InterruptedError, match="^201000 texts"):
        corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path))
