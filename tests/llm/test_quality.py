"""Tests for the Kneser-Ney model and the quality classifier. All junk texts are synthetic."""

import math
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from starsift.llm import kneser_ney, queries
from starsift.llm.corpus import SCHEMAS, read_corpus
from starsift.llm.kernels.ngrams import ASSUMED_VOCAB_SIZE
from starsift.llm.kneser_ney import train_kneser_ney
from starsift.llm.quality import (
    classify_quality,
    apply_language_thresholds,
    select_trusted_texts,
)
from starsift.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    make_edge_case_corpus,
    prose,
    run_sql,
)
from tests.support import to_sorted_pandas


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, SCHEMAS["labels"])


def tokens(text):
    """Tokenize text and append the end marker 0, masking third and later repeats in a row as None."""
    words = brute_force.words(text)
    trigrams = zip(words, (None, *words), (None, None, *words))
    return [
        *(None if word == prev1 == prev2 else word for word, prev1, prev2 in trigrams),
        0,
    ]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_perplexities_match_reference_implementation(
    spark, order, small_or_large
):
    rows = [row for row in make_edge_case_corpus() if len(row[1] or "") < 5_000]
    train_rows = rows[::2]
    model = train_kneser_ney(make_documents_df(spark, train_rows), order)
    docs_df = make_documents_df(spark, rows)
    fold_by_id = dict(
        docs_df.selectExpr("doc_id", "pmod(xxhash64(ifnull(text, '')), 2)").collect()
    )
    tokens_by_id = {doc_id: tokens(text) for doc_id, text in rows}
    fold_texts = [
        [tokens_by_id[i] for i, _ in train_rows if fold_by_id[i] == n] for n in range(2)
    ]
    vocabs = [set().union(*texts) for texts in fold_texts]
    ref_models = [
        brute_force.KneserNey(fold_texts[n], order, len(vocabs[n]) + ASSUMED_VOCAB_SIZE)
        for n in range(2)
    ]
    context = ref_models[0].ngrams(tokens_by_id[rows[30][0]])[4][:-1]
    total_prob = sum(ref_models[0].probability((*context, word)) for word in vocabs[0])
    total_prob += ASSUMED_VOCAB_SIZE * ref_models[0].probability(
        (*context, "any unknown word")
    )
    assert total_prob == pytest.approx(1)

    actual = model.perplexities(docs_df, words_per_task=2_000).collect()
    assert len(actual) == len(rows)
    for doc_id, _, _, n_words, repetition, n_unknown, perplexity in actual:
        other_fold, words = 1 - fold_by_id[doc_id], tokens_by_id[doc_id][:-1]
        assert n_words == len(brute_force.words(dict(rows)[doc_id]))
        assert repetition == (n_words + 1) / len(
            set(ref_models[0].ngrams(tokens_by_id[doc_id]))
        )
        assert n_unknown == sum(
            word is None or word not in vocabs[other_fold] for word in words
        )
        neg_log_prob = (
            (None in vocabs[other_fold])
            * words.count(None)
            * math.log(ASSUMED_VOCAB_SIZE)
        )
        neg_log_prob -= ref_models[other_fold].log_probability(tokens_by_id[doc_id])
        expected = pytest.approx(math.exp(neg_log_prob / (n_words + 1)), 1e-5)
        assert perplexity == (expected if n_words else None)


def test_smaller_disk_budget_gives_same_perplexities_in_more_passes(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_MIN_BYTES_PER_TURN", 70_000)
    docs_df = make_documents_df(
        spark, [(n, " ".join(prose(60, n))) for n in range(500)]
    )
    model = train_kneser_ney(docs_df.where("doc_id < 100"))
    high_budget_df, low_budget_df = (
        model.perplexities(docs_df, disk_share=share) for share in (1000, 0)
    )
    count_files = [urlparse(uri).path for uri in model.counts[0][0].inputFiles()]
    model.release()
    assert count_files and not any(Path(path).exists() for path in count_files)
    n_passes = [
        len({Path(uri).parent for uri in df.inputFiles()})
        for df in (high_budget_df, low_budget_df)
    ]
    assert 2 == n_passes[0] < n_passes[1]
    assert sorted(low_budget_df.collect()) == sorted(high_budget_df.collect())


def test_vocabulary_includes_every_training_word(spark):
    words = [f"w{n}" for n in range(70_000)]
    train_rows = [(n, " ".join(words) + " " * n) for n in range(8)]
    docs_df = make_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(reversed(words)))]
    )
    result = to_sorted_pandas(
        train_kneser_ney(make_documents_df(spark, train_rows)).perplexities(docs_df),
        "doc_id",
    )
    assert result.n_unknown.tolist() == [0, 0]
    assert result.perplexity[0] < 3 < len(words) < result.perplexity[1]


def test_each_language_has_its_own_threshold(spark):
    rows = [("easy", 10.0 * n) for n in range(1, 6)] + [
        ("hard", 1000.0 * n) for n in range(1, 6)
    ]
    rows += [(None, 7.0), ("", 7.0), ("easy", None)]
    scored_df = create_small_dataframe(spark, rows, "lang string, perplexity double")
    result = to_sorted_pandas(
        apply_language_thresholds(scored_df, quantile=0.5, tolerance=1)
    )
    assert sorted(result.perplexity[result.keep]) == [
        7,
        7,
        10,
        20,
        30,
        1000,
        2000,
        3000,
    ]


def test_rejects_junk_and_keeps_prose_with_edge_case_rows(spark, small_or_large):
    rows = [(n, " ".join(prose(150, n)), [None, "xx"][n % 2]) for n in range(60)]
    rows += [rows[7], (60, " ".join(prose(50_000, 60)))]
    junk = [
        " ".join(f"{word.upper()}!!" for word in prose(99, 1)),
        "ka " * 99,
        None,
        "",
        " \n",
    ]
    labels = [(n, 1, None) for n in range(0, 60, 3)] + [
        (100, None, 0),
        (101, 1, 1),
        (999, 1, 0),
    ]
    docs_df = make_edge_case_documents_df(
        spark, rows + list(enumerate(junk, start=100))
    )
    result = to_sorted_pandas(classify_quality(docs_df, make_labels_df(spark, labels)))
    assert len(result) == len(rows) + len(junk)
    assert (result.keep == (result.doc_id < 100)).all()


@pytest.mark.parametrize(
    ("lang", "n_junk_texts"),
    [("xx", 1), ("xx", 45), ("yy", 1)],
    ids=["copies", "different texts", "copies in a language without labels"],
)
def test_rejects_junk_that_makes_up_a_third_of_rows(spark, lang, n_junk_texts):
    rows = [(n, " ".join(prose(150, n)), "xx" if n < 60 else "yy") for n in range(90)]
    # The junk texts are synthetic.
    junk = [
        " ".join(f"{word.upper()}!!" for word in prose(99, n))
        for n in range(n_junk_texts)
    ]
    rows += [(100 + n, junk[n % n_junk_texts], lang) for n in range(45)]
    labels_df = make_labels_df(spark, [(n, 1, 0) for n in range(30)])
    result = to_sorted_pandas(
        classify_quality(make_documents_df(spark, rows), labels_df)
    )
    assert sorted(result.doc_id[result.keep]) == list(range(90))


def test_rejects_repeated_phrases_and_derives_thresholds_from_trusted_texts(
    spark, sample_dir
):
    sample = run_sql(
        sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)"
    ).to_pandas()
    trusted_docs = sample[(sample.quality == 1) & (sample.toxic != 1)]
    rows = list(zip(sample.doc_id, sample.text, sample.lang, strict=True))
    rows += [(10**6 + n, text, "rare") for n, text in enumerate(trusted_docs.text[:5])]
    phrases = zip(trusted_docs.text, trusted_docs.lang, [1, 2, 3, 8] * 20, strict=False)
    for n, (text, lang, length) in enumerate(phrases, start=1):
        rows.append((-n, " ".join(text.split()[:length] * (400 // length)), lang))
    labels_df = read_corpus(spark, sample_dir, "labels")
    result = to_sorted_pandas(
        classify_quality(make_documents_df(spark, rows), labels_df)
    )
    assert not result.keep[result.doc_id < 0].any()
    assert (result.perplexity <= result.threshold)[result.doc_id < 0].mean() > 0.5
    assert result.keep[result.doc_id.isin(trusted_docs.doc_id)].mean() > 0.99

    texts = result.doc_id.map({doc_id: text for doc_id, text, _ in rows})
    result = result.assign(text=texts, trusted=result.doc_id.isin(trusted_docs.doc_id))
    deduped = result.sort_values("trusted").drop_duplicates(
        ["lang", "text"], keep="last"
    )
    for metric_col, limit_col in (
        ("perplexity", "threshold"),
        ("repetition", "max_repetition"),
    ):
        trusted_by_lang = np.log(deduped[metric_col][deduped.trusted]).groupby(
            deduped.lang
        )
        expected = trusted_by_lang.quantile(0.99)
        spread = np.average(
            expected - trusted_by_lang.median(), weights=trusted_by_lang.count()
        )
        expected["rare"] = (
            np.log(deduped[metric_col][deduped.lang == "rare"]).median() + spread
        )
        np.testing.assert_allclose(
            result[limit_col], 2 * np.exp(result.lang.map(expected)), 3e-3
        )
    within_limits = (result.perplexity <= result.threshold) & (
        result.repetition <= result.max_repetition
    )
    assert (result.keep == within_limits).all()


def test_trusted_texts_include_only_high_quality_documents(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n}") for n in range(50)])
    labels_df = make_labels_df(spark, [(n, n % 2, 0) for n in range(50)])
    trusted = to_sorted_pandas(select_trusted_texts(docs_df, labels_df))
    assert len(trusted) == (trusted.doc_id % 2).sum() == 25


def test_trusted_text_count_is_not_capped(spark, small_or_large):
    ids_df = spark.range(-1_000, 209_000).withColumnRenamed("id", "doc_id")
    labels_df = ids_df.selectExpr("*", "1 AS quality", "int(doc_id % 100 = 0) AS toxic")
    trusted_df = select_trusted_texts(
        ids_df.selectExpr("*", "'words' AS text"), labels_df.union(labels_df)
    )
    assert trusted_df.selectExpr("count(*)", "count_if(doc_id % 100 = 0)").first() == (
        207_900,
        0,
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, "other words")]])
def test_keeps_all_documents_without_trusted_texts(spark, rows):
    result = to_sorted_pandas(
        classify_quality(make_documents_df(spark, rows), make_labels_df(spark, []))
    )
    assert result.keep.tolist() == [True] * len(rows)


def test_predicts_held_out_labels(spark, large_dir):
    labels_df = read_corpus(spark, large_dir, "labels")
    classified_df = classify_quality(
        read_corpus(spark, large_dir), labels_df.where("doc_id % 2 = 0")
    )
    held_out = to_sorted_pandas(
        classified_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    keep_rate = held_out.groupby("quality").keep.mean()
    assert keep_rate[1] > 0.99
    assert keep_rate[0] < 0.05


def test_classifies_every_sample_document(spark, tiny_dir):
    result = to_sorted_pandas(queries.document_quality(spark, tiny_dir), "doc_id")
    assert (
        result.doc_id.tolist()
        == to_sorted_pandas(read_corpus(spark, tiny_dir), "doc_id").doc_id.tolist()
    )
    assert 0.75 < result.keep.mean() < 0.95
