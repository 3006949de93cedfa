"""Tests for exact top-k search using a vector-approximation file (VA-file)."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starsift.llm import queries, queries_sql, vector_search
from starsift.llm.kernels import cells
from starsift.llm.vector_search import top_inner_products
from starsift.sources.tables import create_small_dataframe
from tests.llm.corpora import run_sql
from tests.support import assert_same_rows, session_settings


def search(spark, rows, k, element_type="bigint", **options):
    """Query with every fifth vector, adding input columns that clash with the operator's own."""
    vectors_df = create_small_dataframe(
        spark, rows, f"vec_id bigint, vector array<{element_type}>"
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("score", "rank_no", "bound"), lit("clutter"))
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return sorted(
        top_inner_products(
            queries_df, vectors_df, k, skip_own=True, **options
        ).collect()
    )


def search_brute_force(rows, k):
    results = []
    for query_id, query in sorted(row for row in rows if row[0] % 5 == 0):
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return results


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize("bits", [1, 8])
def test_handles_ties_duplicates_and_coarse_quantization_across_tiles(
    spark, bits, monkeypatch, without_broadcasts
):
    vectors = np.random.default_rng(bits).integers(-3, 4, (400, 6))
    vectors[::3], vectors[10::35] = [3, 3, -3, 2, 0, 1], 0
    rows = list(enumerate(vectors.tolist(), start=-100))
    monkeypatch.setattr(vector_search, "_PAGES_PER_TILE", 3)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert search(spark, rows, 3, bits=bits) == search_brute_force(rows, 3)


def test_ignores_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [(0, [1.5, -2.0]), (1, [0.5]), (2, []), (5, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (10, None),
        (15, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    assert search(
        spark, [*valid_rows, valid_rows[0], *invalid_rows], 5, "double"
    ) == search_brute_force(valid_rows, 5)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), *((n, [2**30, n % 7]) for n in range(1, 60) if n % 5)]
    assert search(spark, rows, 2) == search_brute_force(rows, 2)


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])], [(1, [1, 2]), (2, [3, 4])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 5) == []


def make_single_tile(vectors, n_queries):
    batch = pa.record_batch({"id": np.arange(len(vectors)), "vector": list(vectors)})
    parts = [*cells.pack_queries([batch[:n_queries]]), *cells.quantize(6, [batch])]
    return [part.append_column("tile", pa.array([0])) for part in parts]


@pytest.fixture
def reads(monkeypatch):
    """Record the upper bound and exact score of every full-precision vector a search reads."""
    original_scores = cells.VectorPage.scores
    recorded = []

    def record_scores(page, query_vectors, indices):
        bounds = (
            query_vectors * page.centres[indices]
            + abs(query_vectors) * page.radii[indices]
        ).sum(axis=1)
        recorded.extend(
            zip(
                bounds,
                scores := original_scores(page, query_vectors, indices),
                strict=True,
            )
        )
        return scores

    monkeypatch.setattr(cells.VectorPage, "scores", record_scores)
    return recorded


def test_upper_bounds_prune_nearly_all_vectors(reads):
    vectors = np.random.default_rng(0).normal(size=(4000, 32))
    _, page = tile = make_single_tile(vectors, 50)
    assert len(page["cells"][0].as_py()) == vectors.size * 6 // 8
    list(cells.scan_tiles(5, True, tile))
    assert all(score <= bound for bound, score in reads)
    assert 0 < len(reads) < 0.02 * 50 * 4000


def test_dense_cluster_is_scanned_in_bound_order_and_returns_k_rows_per_query(reads):
    vectors = np.random.default_rng(0).integers(-60, 60, (4000, 64))
    vectors[:3000] = vectors[0] + vectors[:3000] % 2
    (result,) = cells.scan_tiles(1500, False, make_single_tile(vectors, 1))
    assert (
        result["vec_id"] == np.argsort(-vectors @ vectors[0], stable=True)[:1500]
    ).all()
    assert 1500 <= len(reads) < 3000
    assert (np.diff([bound for bound, _ in reads]) < 1e-6).all()
    assert (
        sum(map(len, cells.scan_tiles(5, True, make_single_tile(vectors, 300))))
        == 5 * 300
    )


def test_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        list(cells.scan_tiles(1, False, make_single_tile(np.full((2, 2), 2**31), 1)))
