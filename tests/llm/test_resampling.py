"""Tests for importance resampling towards a target corpus. All texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.kernels.checksums import crc32_of_ranges
from starsift.llm.kernels.features import HashedNgramConfig
from starsift.llm.resampling import (
    ImportanceModel,
    select_sampled_documents,
    fit_importance,
    importance_resample,
)
from starsift.sources.tables import create_small_dataframe
from tests.llm.brute_force import utf8
from tests.llm.corpora import (
    make_edge_case_documents_df,
    make_documents_df,
    make_edge_case_corpus,
    prose,
    run_sql,
    read_texts,
)
from tests.support import to_sorted_pandas

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())


def resample_brute_force(rows, target_texts, max_n=2, n_buckets=10_000):
    def hash_ngrams(text):
        words = split_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, max_n + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    n_raw = raw_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    log_ratios = {
        bucket: math.floor(
            1000 * math.log((target_counts[bucket] + 1) * n_raw / ((n + 1) * n_target))
        )
        for bucket, n in raw_counts.items()
    }
    scored = []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(1, len(doc_buckets))
        id_hash = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            (
                len(split_words(text)) < 20,
                -weight - gumbel_noise,
                doc_id,
                len(doc_buckets),
                weight,
            )
        )
    n_sampled = sum(not is_short for is_short, *_ in scored) // 4
    return Counter(
        (doc_id, n_features, weight, -neg_score, rank if rank <= n_sampled else None)
        for rank, (_, neg_score, doc_id, n_features, weight) in enumerate(
            sorted(scored), start=1
        )
    )


def make_targets_df(spark, texts):
    return create_small_dataframe(spark, zip(texts), "text string")


def collect_row_counts(df):
    return Counter(map(tuple, df.select(*COLUMNS).collect()))


@settings(database=None, deadline=None)
@given(st.lists(st.binary(max_size=12) | st.binary(min_size=60, max_size=300)))
def test_crc32_matches_zlib(strings):
    lengths = np.array(list(map(len, strings)), np.int64)
    data = np.frombuffer(b"".join(strings), np.uint8)
    actual = crc32_of_ranges(data, np.cumsum(lengths) - lengths, lengths)
    assert actual.tolist() == list(map(zlib.crc32, strings))


def test_crc32_matches_zlib_for_very_long_strings():
    data = np.random.default_rng(0).integers(0, 256, 3_000_000, np.uint8)
    starts = np.array([0, 5, 9, 1, 2])
    lengths = np.array([2**20, 2**20, 2_999_991, 65, 128])
    expected = [
        zlib.crc32(data[start : start + n])
        for start, n in zip(starts, lengths, strict=True)
    ]
    assert crc32_of_ranges(data, starts, lengths).tolist() == expected


def test_benchmark_like_sample_matches_brute_force(spark, sample_dir):
    target_texts = run_sql(sample_dir, "FROM benchmark")["text"].to_pylist()
    result_df = queries.benchmark_like_sample(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert collect_row_counts(result_df) == resample_brute_force(
        read_texts(sample_dir), target_texts
    )


@pytest.mark.parametrize(
    "features",
    [HashedNgramConfig(), HashedNgramConfig(1, 7), HashedNgramConfig(3, 2**16)],
)
def test_edge_case_and_duplicate_rows_match_brute_force(spark, features):
    rows = [
        *make_edge_case_corpus(),
        *make_edge_case_corpus()[20:40],
        (700, "A_b-C`d{e@Z[9:" + "é" * 200_000),
    ]
    target_texts = [None, "", *(text for _, text in rows[::9])]
    result_df = importance_resample(
        make_edge_case_documents_df(spark, rows),
        make_targets_df(spark, target_texts),
        features=features,
    )
    assert collect_row_counts(result_df) == resample_brute_force(
        rows, target_texts, *features
    )


def test_sample_is_biased_towards_target_corpus(spark, without_broadcasts):
    def make_text(seed, suffix):
        return " ".join(word + suffix for word in prose(100, seed))

    rows = [(n, make_text(n, "x" * (n % 4))) for n in range(400)]
    target_df = make_targets_df(
        spark, [make_text(seed, "") for seed in range(1000, 1200)]
    )
    sampled = to_sorted_pandas(
        importance_resample(make_documents_df(spark, rows), target_df, fraction=0.07)
    ).dropna()
    assert sorted(sampled["rank"]) == list(range(1, 29))
    assert (sampled.doc_id % 4 == 0).mean() > 0.6


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(n, "same word " * 10) for n in range(8)]]
)
def test_handles_empty_inputs_and_targets(spark, rows):
    result_df = importance_resample(
        make_documents_df(spark, rows), make_targets_df(spark, [])
    )
    assert collect_row_counts(result_df) == resample_brute_force(rows, [])


def test_saved_model_samples_full_documents_from_new_crawl(
    spark, tmp_path, small_or_large
):
    def make_crawl_df(doc_ids):
        rows = [
            (n, "moon and stars " * 9 if n % 4 == 0 else "buy now " * 12, -n)
            for n in doc_ids
        ]
        return create_small_dataframe(
            spark, rows, "doc_id bigint, text string, rank bigint"
        )

    old_df = make_crawl_df(range(400))
    new_df = make_crawl_df(range(400, 440))
    path = str(tmp_path / "model.json")
    fitted = fit_importance(
        old_df, old_df.where("doc_id % 4 = 0"), HashedNgramConfig(3, 997)
    )
    fitted.save(spark, path)
    loaded = ImportanceModel.load(spark, path)
    assert (loaded.features, loaded.gains.tolist()) == (
        fitted.features,
        fitted.gains.tolist(),
    )
    sampled_df = select_sampled_documents(new_df, loaded.draw(new_df, fraction=0.25))
    assert sorted(sampled_df.collect()) == sorted(
        new_df.where("doc_id % 4 = 0").collect()
    )
